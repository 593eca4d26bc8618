"""Both pipelines from a user's own CSV files to their summaries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import games, insurance
from quarry.sources.stage import read_stage_files, stage_files
from quarry.sources.tables import TableStore

#: Columns of the summaries of both datasets.
SUMMARY_COLUMNS = {
    "summary": "string",
    "group_key": "string",
    "min_charges": "decimal(7,2)",
    "max_charges": "decimal(7,2)",
    "max_mr": "bigint",
    "max_rr": "bigint",
}


def as_summary(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows with all SUMMARY_COLUMNS, NULL where they lack one, behind the columns to ``keep``."""
    return rows.select(*keep, *[(F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c) for c, t in SUMMARY_COLUMNS.items()])


def ratings_summary(ratings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The best ratings per year as a summary named 'year'."""
    return as_summary(ratings.withColumns({"summary": F.lit("year"), "group_key": F.col("year").cast("string")}), keep)


def run_from_files(spark: SparkSession, sources: list[str], root: str) -> DataFrame:
    """Stage the CSV files of each source folder in turn, then run both pipelines over the stage.

    A file takes the place of one with the same path in an earlier folder. The stage and the tables lie under
    ``root``. Raises ValueError, after everything is written, if an insurance summary is empty.
    """
    stage = f"{root.rstrip('/')}/stage"
    for source in sources:
        stage_files(spark, source, stage)
    ratings = games.run_pipeline(spark, read_stage_files(spark, stage, "steam"), f"{root}/tables")
    charges = insurance.run_pipeline(spark, read_stage_files(spark, stage, "insurance"), f"{root}/tables")
    return reduce(DataFrame.unionByName, [as_summary(charges), ratings_summary(ratings)])
