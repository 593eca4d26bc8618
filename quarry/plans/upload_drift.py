"""Staged files whose numbers are unlike those of the other files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.casts import TEXT, number_or_null
from quarry.operators import distributions, ingest, typed
from quarry.sources.stage import read_line_table
from quarry.sources.tables import TableStore
from quarry.sources.workspace import new_workspace

#: Holds the values of all numeric columns exactly.
_NUMBER = "decimal(38,15)"


def number_fields(records: DataFrame) -> DataFrame:
    """The numbers of raw records of both datasets: path, column_name, value (NULL for text that is no number).

    Game ids are left out: they name a game and measure nothing.
    """
    fields = {
        dataset: [
            F.struct(F.lit(name).alias("column_name"), number_or_null(F.try_element_at("record", F.lit(name.upper())), kind).cast(_NUMBER).alias("value"))
            for name, kind in columns
            if kind is not TEXT and name != "id"
        ]
        for dataset, columns in (("insurance", typed.POLICY_COLUMNS), ("steam", typed.GAME_COLUMNS))
    }
    of_dataset = F.when(F.col("dataset") == "insurance", F.array(*fields["insurance"])).otherwise(F.array(*fields["steam"]))
    return records.select("path", F.inline(of_dataset))


def upload_drift(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """How far each file's numbers are from those of its dataset's other files: path, column_name, n_values, drift.

    A drift of 0 means the same distribution; 1 means that no value of the file lies among the others, as with charges
    in another unit. The two datasets share no column of numbers, so a column is compared within its dataset.
    """
    lines = read_line_table(spark, f"{source_dir.rstrip('/')}/stage_lines.parquet")
    store = TableStore(spark, root or new_workspace(spark, "upload-drift"))
    records = store.replace("records", ingest.parse_records(lines))
    return distributions.drift_from_others(number_fields(records), "path", "column_name", "value")
