"""Daybook: daily snapshots and reports for meter readings, bank customers and code repositories."""

__version__ = "0.1.0"
