"""Extraction of repository records from fetched listing pages."""
