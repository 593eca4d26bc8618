"""Where the lowest and highest charges of the insurance summaries come from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import summaries, typed
from quarry.operators.joins import join_side_table
from quarry.plans import insurance
from quarry.sources.stage import read_line_table
from quarry.sources.tables import TableStore
from quarry.sources.workspace import new_workspace

PLACE = ("path", "staged_at", "line_no")


def bound_records(records: DataFrame) -> DataFrame:
    """The records that hold a bound of their group: summary, group_key, bound, charges and the place in the stage.

    Repeated records all count, and one that is both the lowest and the highest of its group is there twice.
    """
    tagged = summaries.tagged_charges(typed.charged_policies(typed.policy_text(records, PLACE), PLACE), PLACE)
    # Joins skip null keys, so the group without a key gets a name that no other has.
    tagged = tagged.withColumn("group", F.concat("summary", F.coalesce(F.concat(F.lit("="), "group_key"), F.lit(""))))
    ranges = tagged.groupBy("group").agg(F.min("charges").alias("lowest"), F.max("charges").alias("highest"))
    bounds = F.array(
        F.when(F.col("charges") == F.col("lowest"), F.lit("min")), F.when(F.col("charges") == F.col("highest"), F.lit("max"))
    )
    found = join_side_table(tagged, ranges, ["group"]).withColumn("bound", F.explode(F.array_compact(bounds)))
    return found.select("summary", "group_key", "bound", "charges", *PLACE)


def summary_sources(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The staged lines behind every bound of the three summaries: summary, group_key, bound, charges, path, line_no, line.

    The line is as it was staged, with its carriage return if it has one.
    """
    lines = read_line_table(spark, f"{source_dir.rstrip('/')}/stage_lines.parquet")
    raw = insurance.load_raw(TableStore(spark, root or new_workspace(spark, "summary-sources")), lines)
    found = join_side_table(lines.select(*PLACE, "line"), bound_records(raw), list(PLACE))
    return found.select("summary", "group_key", "bound", "charges", "path", "line_no", "line")
