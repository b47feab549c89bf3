"""End-to-end jobs: quote ingestion, replays, curated tables, warehouse loads."""
