"""Insurance summaries kept current upload by upload, with a log of every change.

Each upload's own small summary is stored when it lands. A refresh parses only the uploads that landed since the last
one and touches only the groups that these hold or take away. The published range of a group stands for all earlier
uploads; their stored summaries are read again only where an upload that held one of the group's bounds was replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators import history, ingest, summaries
from quarry.plans.backfill import UPLOAD, ranges_on_days, upload_days, upload_ranges
from quarry.plans.insurance import SUMMARY_ORDER
from quarry.sources.stage import DEFAULT_PATTERN
from quarry.sources.tables import TableStore

CHANGES = "summary_changes"
#: All published ranges in one table, beside the three summary tables cut from it.
PUBLISHED = "published_ranges"
#: The upload of each path that counts now, and the refresh that read it.
CURRENT = "current_uploads"
BY_UPLOAD = "ranges_by_upload"

_GROUP = "summary string, group_key string"
_RANGE = "min_charges decimal(7,2), max_charges decimal(7,2)"
_SCHEMAS = {
    CHANGES: f"run_date date, {_GROUP}, old_min decimal(7,2), old_max decimal(7,2), new_min decimal(7,2), new_max decimal(7,2)",
    PUBLISHED: f"{_GROUP}, {_RANGE}",
    CURRENT: "path string, staged_at timestamp, refresh long",
}


def _same_group(left: DataFrame, right: DataFrame):
    """The group without a key is a group like any other."""
    return (left["summary"] == right["summary"]) & left["group_key"].eqNullSafe(right["group_key"])


def _changes(ranges: DataFrame, last: int) -> DataFrame:
    """Differences between each group's ranges on days numbered 0 to ``last``; on a day without a row it has none."""
    by_day = Window.partitionBy("summary", "group_key").orderBy("n")
    now = F.struct("min_charges", "max_charges")
    none = F.lit(None).cast(f"struct<{_RANGE.replace(' decimal', ':decimal')}>")
    before = F.when(F.lag("n").over(by_day) == F.col("n") - 1, F.lag(now).over(by_day))
    gone = (F.col("n") < last) & (F.coalesce(F.lead("n").over(by_day), F.lit(last + 1)) > F.col("n") + 1)
    steps = ranges.select("summary", "group_key", "n", now.alias("now"), before.alias("before"), gone.alias("gone"))
    changed = (F.col("n") > 0) & ~F.col("now").eqNullSafe(F.col("before"))
    found = F.array(
        F.when(changed, F.struct(F.col("n").alias("n"), F.col("before").alias("old"), F.col("now").alias("new"))),
        F.when(F.col("gone"), F.struct((F.col("n") + 1).alias("n"), F.col("now").alias("old"), none.alias("new"))),
    )
    rows = steps.select("summary", "group_key", F.inline(F.filter(found, lambda step: step.isNotNull())))
    bounds = [F.col(f"{at}.{bound}_charges").alias(f"{at}_{bound}") for at in ("old", "new") for bound in ("min", "max")]
    return rows.select("n", "summary", "group_key", *bounds)


def refresh(store: TableStore, lines: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Bring the three summaries up to date with a line table and return the log of their changes.

    The log has a row for each landing date and group whose range differs from that on the landing date before:
    run_date, summary, group_key, old_min, old_max, new_min, new_max (NULL where the group has no range). If more
    files land on a date that is in the log already, its rows are revised. Uploads must be whole when a refresh
    sees them, and later ones have a later staged_at. Without new uploads nothing changes.
    """
    spark = store.spark
    store.ensure_all({name: spark.createDataFrame([], schema).schema for name, schema in _SCHEMAS.items()})
    current, published, log = store.read(CURRENT), store.read(PUBLISHED), store.read(CHANGES)
    since, number = current.agg(F.max(F.unix_micros("staged_at")), F.coalesce(F.max("refresh"), F.lit(0)) + 1).first()
    if since is not None:
        lines = lines.where(F.col("staged_at") > F.timestamp_micros(F.lit(since)))
    uploads = upload_days(lines, pattern).checkpoint(eager=True)
    first_day, last_day = uploads.agg(F.min("landed"), F.max("landed")).first()
    if first_day is None:
        store.replace_all(_summary_tables(published))
        return log

    # What landed: parsed and summarized once.
    headers = ingest.file_headers(lines, ["insurance"], pattern, uploads=uploads.select(*UPLOAD, "header_line_no"))
    records = store.replace("new_records", ingest.parse_records(lines, ["insurance"], pattern, headers=headers))
    behind = F.coalesce("replaced", F.lit(last_day + 1)).alias("behind")
    counted = uploads.select(*UPLOAD, F.col("landed").alias("first_day"), behind).where("first_day < behind")
    fresh = upload_ranges(records.join(counted.select(*UPLOAD), list(UPLOAD), "left_semi")).checkpoint(eager=True)

    # What it takes the place of, and the groups that either of them holds.
    replaced = uploads.groupBy("path").agg(F.min("landed").alias("behind"))
    stored = _stored_ranges(store, current) if store.exists(BY_UPLOAD) else fresh.limit(0)
    leaving = stored.join(replaced, "path").checkpoint(eager=True)
    touched = fresh.select("summary", "group_key").union(leaving.select("summary", "group_key")).distinct().checkpoint(eager=True)
    known = published.join(touched, _same_group(published, touched), "left_semi").checkpoint(eager=True)

    # A published range holds for the earlier uploads unless one that leaves has a bound of it.
    at_bound = (leaving["min_charges"] == known["min_charges"]) | (leaving["max_charges"] == known["max_charges"])
    open_groups = known.join(leaving, _same_group(known, leaving) & at_bound, "left_semi").select("summary", "group_key").checkpoint(eager=True)
    closed = known.join(open_groups, _same_group(known, open_groups), "left_anti").withColumn("behind", F.lit(last_day + 1))
    reopened = stored.join(open_groups, _same_group(stored, open_groups), "left_semi").join(replaced, "path", "left")
    reopened = reopened.withColumn("behind", F.coalesce("behind", F.lit(last_day + 1)))
    columns = ["summary", "group_key", "min_charges", "max_charges", "first_day", "behind"]
    earlier = closed.unionByName(reopened.drop(*UPLOAD)).withColumn("first_day", F.lit(first_day)).where("first_day < behind")
    held = earlier.select(columns).unionByName(fresh.join(counted, list(UPLOAD)).select(columns))
    days = uploads.select(F.col("landed").alias("day")).distinct()
    ranges = ranges_on_days(held, days).checkpoint(eager=True)

    # Compare each date with the one before; the first of them with what the log says held before it.
    numbered = days.select(F.date_from_unix_date("day").alias("run_date"), F.row_number().over(Window.orderBy("day")).alias("n"))
    numbered = numbered.checkpoint(eager=True)
    n_days = numbered.count()
    revised = log.where(F.col("run_date") == F.date_from_unix_date(F.lit(first_day)))
    revised = revised.join(touched, _same_group(revised, touched), "left_semi").checkpoint(eager=True)
    was = revised.where("old_min IS NOT NULL").select("summary", "group_key", F.col("old_min").alias("min_charges"), F.col("old_max").alias("max_charges"))
    was = was.unionByName(known.join(revised, _same_group(known, revised), "left_anti")).withColumn("n", F.lit(0))
    steps = ranges.join(numbered, "run_date").drop("run_date").unionByName(was)
    changes = _changes(steps, n_days).join(numbered, "n").select(log.columns)
    kept = log.join(revised, _same_group(log, revised) & (log["run_date"] == revised["run_date"]), "left_anti")

    now = ranges.where(F.col("run_date") == F.date_from_unix_date(F.lit(last_day))).drop("run_date")
    now = now.unionByName(published.join(touched, _same_group(published, touched), "left_anti")).checkpoint(eager=True)
    latest = ingest.latest_uploads(current.unionByName(uploads.select(*UPLOAD, F.lit(number).cast("long").alias("refresh"))))
    by_upload = fresh.withColumn("refresh", F.lit(number).cast("long"))
    store.ensure_batches(BY_UPLOAD, by_upload.schema)
    store.insert_batch(BY_UPLOAD, by_upload, number, stream=f"until-{_last_upload(uploads)}")
    store.replace_all({**_summary_tables(now), PUBLISHED: now, CHANGES: kept.unionByName(changes), CURRENT: latest})
    return store.read(CHANGES)


def _last_upload(uploads: DataFrame) -> int:
    """When the latest upload landed, in microseconds."""
    return uploads.agg(F.max(F.unix_micros("staged_at"))).first()[0]


def _stored_ranges(store: TableStore, current: DataFrame) -> DataFrame:
    """The stored summaries of the uploads that count now; those of a refresh that failed later on may be there twice."""
    return store.read(BY_UPLOAD).join(current, [*UPLOAD, "refresh"], "left_semi").drop("refresh").distinct()


def _summary_tables(ranges: DataFrame) -> dict[str, DataFrame]:
    return {summaries.INSURANCE_SUMMARIES[label][0]: summaries.split_summary(ranges, label) for label in SUMMARY_ORDER}
