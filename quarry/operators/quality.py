"""Data-quality gates and run reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_counts(tables: list[tuple[str, DataFrame]], label: str = "table_name") -> DataFrame:
    """One row per named table with its row count; evaluated as a single Spark job."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(label), "row_count") for name, df in tables]
    return reduce(DataFrame.unionByName, parts)


def check_not_empty(counts: DataFrame, order: list[str], label: str = "table_name") -> DataFrame:
    """Raise ValueError naming the first empty table in ``order``; returns the counts otherwise.

    The counts are computed once and collected as one small row per table; the returned table
    holds those values as literals, so reading it runs no count again.
    """
    found = [(r[label], r["row_count"]) for r in counts.collect()]
    by_name = dict(found)
    for name in order:
        if by_name.get(name, 0) == 0:
            raise ValueError(f"{name} is empty")
    spark = counts.sparkSession
    rows = [spark.range(1).select(F.lit(name).alias(label), F.lit(n).cast("long").alias("row_count")) for name, n in found]
    return reduce(DataFrame.unionByName, rows)
