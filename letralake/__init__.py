"""letralake: a Spark lakehouse for student literacy assessments.

Batch tables and JSON event files move through Bronze (landed as delivered),
Silver (cleaned, de-duplicated and decoded) and Gold (a star schema of
literacy counts and rates rolled up municipality, state and nation, beside
yearly targets).  Profiling, reconciliation and run metrics are tables too.
Everything is expressed with the DataFrame API and Structured Streaming.
"""

__version__ = "0.1.0"
