"""Data sources and sinks: tables, files, databases and the data lake."""
