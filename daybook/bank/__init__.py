"""Bank customer ingestion, reporting and daily churn analysis."""
