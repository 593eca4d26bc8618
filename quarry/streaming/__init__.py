"""Structured Streaming jobs that keep the typed tables and summaries current as data arrives."""
