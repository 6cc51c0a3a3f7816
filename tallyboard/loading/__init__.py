"""Jobs that ingest data into stored tables, keep it up to date and remove it."""
