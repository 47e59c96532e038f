"""Structured Streaming jobs over folders of student event files."""
