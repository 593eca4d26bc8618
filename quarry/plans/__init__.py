"""Pipelines and jobs: each job reads its source tables, writes its layers and returns a result."""
