"""Meter readings: ingestion, reporting and time series analysis."""
