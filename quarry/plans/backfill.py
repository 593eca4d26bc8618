"""The insurance summaries as they stood on each day on which files landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import history, ingest, summaries, typed
from quarry.sources.stage import DEFAULT_PATTERN, matches_dataset, read_line_table
from quarry.sources.tables import TableStore
from quarry.sources.workspace import new_workspace

UPLOAD = ("path", "staged_at")


def upload_days(lines: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Insurance uploads with the days on which loads read them: path, staged_at, header_line_no, landed, replaced.

    An upload is read from the day it landed until before the day on which another one takes its place; one
    replaced on its own day is never read, and ``replaced`` is NULL for one that still is.
    """
    uploads = ingest.upload_stats(lines.where(matches_dataset(["insurance"], pattern)))
    by_path = Window.partitionBy("path").orderBy("staged_at")
    return uploads.select(
        "path",
        "staged_at",
        "header_line_no",
        history.day_number(F.col("staged_at")).alias("landed"),
        history.day_number(F.lead("staged_at").over(by_path)).alias("replaced"),
    )


def upload_ranges(records: DataFrame) -> DataFrame:
    """The three charge summaries of each upload by itself."""
    return summaries.charge_summaries(typed.charged_policies(typed.policy_text(records, UPLOAD), UPLOAD), per=UPLOAD)


def ranges_on_days(held: DataFrame, days: DataFrame) -> DataFrame:
    """Extremes on each day (``day``, a day number) of the ranges that hold then: run_date, summary, group_key, min_charges, max_charges.

    A row of ``held`` counts from first_day to before ``behind``.
    """
    found = held.select(F.inline(history.blocks(F.col("first_day"), F.col("behind"))), "summary", "group_key", "min_charges", "max_charges")
    of_blocks = summaries.merged_ranges(found, ["level", "block", "summary", "group_key"])
    dates = days.select("day", F.inline(history.blocks_of_day(F.col("day"))))
    on_days = dates.join(of_blocks, ["level", "block"]).withColumn("run_date", F.date_from_unix_date("day"))
    return summaries.merged_ranges(on_days, ["run_date", "summary", "group_key"])


def backfill(store: TableStore, lines: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Charge summaries for every landing date: run_date, summary, group_key, min_charges, max_charges.

    All uploads are parsed once and summarized one by one. Each small summary then counts for the blocks of days
    that its upload was read on, and each date takes the extremes of the blocks that hold it. The work thus grows
    with the lines and with the days, not with their product.
    """
    uploads = upload_days(lines, pattern).checkpoint(eager=True)
    days = uploads.select(F.col("landed").alias("day")).distinct()
    last = days.agg(F.max("day")).first()[0] or 0
    read = uploads.withColumn("behind", F.coalesce("replaced", F.lit(last + 1))).where(F.col("landed") < F.col("behind"))
    headers = ingest.file_headers(lines, ["insurance"], pattern, uploads=read.select("path", "staged_at", "header_line_no"))
    records = store.replace("insurance_uploads", ingest.parse_records(lines, ["insurance"], pattern, headers=headers))

    upload = ("path", "staged_at")
    ranges = upload_ranges(records)
    held = ranges.join(read.select(*UPLOAD, F.col("landed").alias("first_day"), "behind"), list(UPLOAD))
    return ranges_on_days(held, days)


def insurance_backfill(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The three charge summaries of every day on which insurance files landed, from the stage as it stood then."""
    lines = read_line_table(spark, f"{source_dir.rstrip('/')}/stage_lines.parquet")
    store = TableStore(spark, root or new_workspace(spark, "insurance-backfill"))
    return store.replace("insurance_backfill", backfill(store, lines))
