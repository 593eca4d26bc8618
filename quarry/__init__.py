"""quarry: load staged CSV files into typed tables and keep charge and rating summaries current.

The package turns CSV files whose columns are only known from their header into raw key/value
records, casts them to fixed schemas, cleans and deduplicates them, computes grouped minimum and
maximum summaries, publishes every layer as a versioned Parquet table and keeps the summaries fresh
with Structured Streaming. All row work runs as Spark DataFrame plans.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
