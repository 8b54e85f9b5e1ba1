"""End-to-end jobs: ingest, refresh, report, series and advice."""
