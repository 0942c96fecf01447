"""Test data, single-machine reference parsers and row comparison helpers."""
