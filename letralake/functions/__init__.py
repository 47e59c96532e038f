"""Column expressions shared by the operators: text, numbers and event parsing."""

from letralake.functions.events import EVENT_FIELDS, EVENT_SCHEMA, is_single_json_object, parse_event
from letralake.functions.numbers import at_or_above, nan_to_null, percentage, round_half_even, whole_number
from letralake.functions.text import UNICODE_WHITESPACE, standard_name, strip

__all__ = [
    "EVENT_FIELDS",
    "EVENT_SCHEMA",
    "UNICODE_WHITESPACE",
    "at_or_above",
    "is_single_json_object",
    "nan_to_null",
    "parse_event",
    "percentage",
    "round_half_even",
    "standard_name",
    "strip",
    "whole_number",
]
