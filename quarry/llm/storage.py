"""Reading corpus tables and keeping intermediate tables where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.workspace import new_workspace


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One Parquet table of a source folder, ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    Cuts the lineage, so costly steps behind it run once and survive the loss of an executor.
    """
    path = new_workspace(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, *names: str) -> tuple[DataFrame, ...]:
    """``docs`` with numbers for column names, which no helper column can clash with, and the new ``names``.

    ``toDF(*docs.columns)`` gives the columns their names back.
    """
    new = [f"column {at}" for at in range(len(docs.columns))]
    return docs.toDF(*new), *(new[docs.columns.index(name)] for name in names)
