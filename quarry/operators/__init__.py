"""DataFrame-to-DataFrame operators: ingest, typing, summaries, quality checks and joins."""
