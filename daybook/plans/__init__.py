"""End-to-end jobs: source-to-bronze ingestion, bronze-to-silver transformation and snapshot maintenance."""
