"""Readers of source tables, code tables, Parquet folders and the layered lake."""
