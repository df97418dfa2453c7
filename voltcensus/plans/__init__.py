"""Report definitions, ingest and report jobs, and the end-to-end pipeline."""
