"""Both datasets' summaries from CSV files as they land, also when a file is replaced.

Files land in delivery folders, ``<landing>/<delivery>/<dataset>/...``. What follows the delivery is a file's path; a
later delivery of a path takes the place of the earlier one. Each file is read once: its records, its typed rows and
its own small summary are stored with its path and time. The published summaries are the extremes of the summaries of
the files that count now, so a replaced file costs no second look at any record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import ingest, summaries, typed
from quarry.plans.files import as_summary, ratings_summary
from quarry.sources.stage import DATASETS, DEFAULT_PATTERN, file_lines, matches_dataset, path_below, text_reader
from quarry.sources.tables import TableStore
from quarry.streaming.jobs import _start, _stream_id

SUMMARIES = "file_summaries"
UPLOAD = ("path", "staged_at")


def landed_files(spark: SparkSession, landing: str) -> DataFrame:
    """A stream of the text of all files under a landing folder."""
    return text_reader(spark.readStream).text(landing).select("value", "_metadata")


def _of_current_files(store: TableStore) -> DataFrame:
    """The summaries of the latest file of each path, merged."""
    current = ingest.latest_uploads(store.read("landed_files")).select(*UPLOAD)
    ranges = store.read("summaries_by_file").join(current, list(UPLOAD))
    return ranges.groupBy("summary", "group_key").agg(
        F.min("min_charges").alias("min_charges"), *[F.max(c).alias(c) for c in ("max_charges", "max_mr", "max_rr")]
    )


def csv_files_stream(files: DataFrame, landing: str, root: str, checkpoint: str, pattern: str = DEFAULT_PATTERN, trigger: dict | None = None) -> StreamingQuery:
    """Keep the summaries of both datasets current from the stream that ``landed_files`` gives.

    A number that cannot be cast stops the stream before its file changes a summary.
    """
    spark = files.sparkSession
    store = TableStore(spark, root)

    def append(name: str, rows: DataFrame, batch_id: int) -> DataFrame:
        store.ensure_batches(name, rows.schema)
        return store.insert_batch(name, rows, batch_id, stream=_stream_id(spark, checkpoint))

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id and not store.exists("landed_files"):
            raise RuntimeError(f"the tables of this stream are not in the session's catalog: {store.database}")
        path = F.regexp_replace(path_below(spark, landing), "^[^/]*/", "")
        lines = file_lines(batch, path).where(matches_dataset(DATASETS, pattern))
        uploads = ingest.upload_stats(lines).select(*UPLOAD, "header_line_no").checkpoint()
        headers = ingest.file_headers(lines, DATASETS, pattern, uploads=uploads)
        records = append("records", ingest.parse_records(lines, DATASETS, pattern, headers=headers), batch_id)

        policies = typed.type_policies(typed.with_charges(typed.policy_text(records.where("dataset = 'insurance'"), UPLOAD)), UPLOAD)
        policies = append("policies", policies, batch_id)
        games = append("games", typed.type_games(typed.game_text(records.where("dataset = 'steam'"), UPLOAD), UPLOAD), batch_id)

        charges = summaries.charge_summaries(policies, per=UPLOAD)
        ratings = games.groupBy(*UPLOAD, "year").agg(F.max("metacritic_rating").alias("max_mr"), F.max("reviewer_rating").alias("max_rr"))
        ranges = as_summary(charges, UPLOAD).unionByName(ratings_summary(ratings, UPLOAD))
        append("summaries_by_file", ranges, batch_id)
        append("landed_files", uploads.select(*UPLOAD), batch_id)
        store.replace(SUMMARIES, _of_current_files(store))

    return _start(files.writeStream.foreachBatch(run_batch), checkpoint, trigger)
