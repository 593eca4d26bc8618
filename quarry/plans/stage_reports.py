"""Reports over the stage: which files a load reads, their headers, fields, sizes and keys.

All jobs read ``<source_dir>/stage_lines.parquet`` and cover both datasets with the default file
pattern, reading only the latest upload of each path (except ``staged_upload_versions``, which
audits every upload).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import csv
from quarry.operators import ingest, typed
from quarry.sources.stage import DATASETS, DEFAULT_PATTERN, LINE_COLUMNS, MAX_FIELD_CHARS, dataset_of, matches_dataset, read_line_table


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_line_table(spark, f"{source_dir.rstrip('/')}/stage_lines.parquet")


def stage_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files the insurance and games loads read, with line and blank-line counts."""
    return ingest.stage_scan(_lines(spark, source_dir))


def file_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header line number and upper-cased names of every file a load reads."""
    return ingest.file_headers(_lines(spark, source_dir)).select("path", "header_line_no", "names")


def split_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """CSV fields of every data line; text behind a closing quote belongs to its field."""
    return ingest.split_data_lines(_lines(spark, source_dir), split=csv.split_lenient)


def record_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every non-empty key/value pair of every staged record of both datasets, with fields as ``split_fields`` has them."""
    return ingest.record_fields(ingest.parse_records(_lines(spark, source_dir), split=csv.split_lenient))


# Above every line number: a length times this, less the line number, orders by length, then by line.
LINE_NUMBERS = 10**19


def field_size_check(spark: SparkSession, source_dir: str, max_field_chars: int = MAX_FIELD_CHARS) -> DataFrame:
    """Longest field per file (header included); the job fails naming a file over the limit."""
    lines = _lines(spark, source_dir)
    headers = ingest.file_headers(lines)
    p = ingest.prepared_lines(lines.where(matches_dataset(DATASETS, DEFAULT_PATTERN)))
    joined = ingest.join_side_table(p, headers, ["path", "staged_at"]).where(
        (F.col("line_no") >= F.col("header_line_no")) & ~F.col("blank")
    )
    text = F.when(F.col("line_no") == F.col("header_line_no"), csv.strip_byte_order_mark(F.col("text"))).otherwise(F.col("text"))
    sized = joined.select("path", "line_no", csv.longest_field(csv.split_lenient(text)).alias("chars"))
    # In a filter, so the limit holds whichever columns are read.
    too_long = F.raise_error(F.concat(F.lit(f"field longer than {max_field_chars} characters in "), F.col("path")))
    sized = sized.where(F.when(F.col("chars") > max_field_chars, too_long.cast("boolean")).otherwise(F.lit(True)))
    # A fixed-width aggregation buffer keeps this a hash aggregate over every line (a struct would sort them).
    packed = F.expr(f"cast(chars as decimal(10,0)) * {LINE_NUMBERS} - cast(line_no as decimal(19,0))")
    longest = sized.groupBy("path").agg(F.max(packed.cast("decimal(38,0)")).alias("m"))
    longest = longest.withColumn("chars", F.expr(f"cast(ceil(m / {LINE_NUMBERS}) as decimal(10,0))"))
    return longest.select(
        "path",
        F.col("chars").cast("int").alias("max_field_chars"),
        F.expr(f"cast(chars * {LINE_NUMBERS} - m as bigint)").alias("longest_line_no"),
    )


def header_layouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct header layouts per dataset with their file counts and first path."""
    headers = ingest.file_headers(_lines(spark, source_dir))
    return headers.groupBy(dataset_of("path").alias("dataset"), "names").agg(
        F.count(F.lit(1)).alias("n_files"), F.min("path").alias("first_path")
    )


def staged_upload_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every upload of a path uploaded more than once, its version number and whether loads read it."""
    uploads = _lines(spark, source_dir).groupBy("path", "staged_at").agg(F.count(F.lit(1)).alias("n_lines"))
    by_path = Window.partitionBy("path")
    ranked = uploads.select(
        "path",
        "staged_at",
        "n_lines",
        F.row_number().over(by_path.orderBy("staged_at")).cast("int").alias("version"),
        F.count(F.lit(1)).over(by_path).alias("n_uploads"),
    )
    return ranked.where(F.col("n_uploads") > 1).select(
        "path", "staged_at", "n_lines", "version", (F.col("version") == F.col("n_uploads")).alias("is_read")
    )


# Record keys the typed tables read, per dataset.
KNOWN_KEYS = {"insurance": typed.POLICY_KEYS, "steam": typed.GAME_KEYS}


def unused_record_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Record keys no typed table reads, with the number of records and files holding them."""
    pairs = record_fields(spark, source_dir)
    known = None
    for dataset, keys in KNOWN_KEYS.items():
        test = (F.col("dataset") == dataset) & F.col("key").isin(keys)
        known = test if known is None else known | test
    return pairs.where(~known).groupBy("dataset", "key").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_distinct("path").alias("n_files")
    )


def key_fill_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dataset and key: records holding a non-empty value, and the dataset's record count."""
    records = ingest.parse_records(_lines(spark, source_dir)).select("dataset", "record")
    # Each record contributes its keys plus one NULL key (a map key is never NULL), so a single
    # pass over the records counts both the keys and the records of every dataset.
    keys = F.concat(F.array(F.lit(None).cast("string")), F.map_keys("record"))
    # The counts (one row per dataset and key) are checkpointed so both uses share that one pass;
    # the totals hold at most one row per dataset of DATASETS, a proven bound for the broadcast.
    counts = (
        records.select("dataset", F.explode(keys).alias("key"))
        .groupBy("dataset", "key")
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint(eager=True)
    )
    present = counts.where(F.col("key").isNotNull()).withColumnRenamed("n", "n_present")
    totals = counts.where(F.col("key").isNull()).select("dataset", F.col("n").alias("n_records"))
    return present.join(F.broadcast(totals), "dataset").select("dataset", "key", "n_present", "n_records")


def _utc_date(column: str):
    """Calendar day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(column) / 86_400_000_000).cast("int"))


def late_upload_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files a load reads that landed after the batch date in their path, or whose path date is
    not a calendar date: dataset, path, path_date, staged_at, delay_days (NULL for a bad date)."""
    files = ingest.stage_scan(_lines(spark, source_dir))
    parts = F.split(F.col("path"), "/")
    text = F.concat_ws("-", F.get(parts, 1), F.get(parts, 2), F.get(parts, 3))
    dated = files.select(
        "dataset", "path", F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd"))).alias("path_date"), "staged_at"
    ).withColumn("delay_days", F.datediff(_utc_date("staged_at"), F.col("path_date")))
    return dated.where(F.col("path_date").isNull() | (F.col("delay_days") > 0))


# -- compatibility parse: the header is the first line of each scan partition ---------------------
def parse_by_partition(scan: DataFrame, datasets=DATASETS, pattern: str = DEFAULT_PATTERN, delimiter: str = ",", quote: str = '"') -> DataFrame:
    """Records of the files a load reads, with the first non-blank line of each partition as its header.

    ``scan`` is a line table with ``partition_id`` and ``row``, the line's place in that partition. A large
    file spread over several partitions gets a "header" in each, as with a table function that keeps its
    header per partition. Text after a closing quote belongs to the field. Only the place of each header
    is aggregated; lines are joined with it where they are.
    """
    matching = scan.where(matches_dataset(datasets, pattern))
    files = ingest.latest_uploads(ingest.upload_stats(matching)).select("path", "staged_at")
    lines = ingest.prepared_lines(ingest.join_side_table(matching, files, ["path", "staged_at"])).where(~F.col("blank"))
    lines = lines.withColumn("dataset", dataset_of("path"))
    keys = ["dataset", "partition_id"]
    first = lines.groupBy(*keys).agg(F.min("row").alias("row"))
    names = F.transform(csv.split_lenient(csv.strip_byte_order_mark(F.col("text")), delimiter, quote), lambda f: F.upper(f))
    headers = ingest.join_side_table(lines, first, [*keys, "row"]).select(
        *keys, F.col("row").alias("header_row"), F.col("path").alias("header_path"), names.alias("names")
    )
    headers = headers.withColumn("positions", csv.last_positions(F.col("names")))
    records = ingest.join_side_table(lines, headers, keys).where(F.col("row") > F.col("header_row"))
    record = csv.zip_record(F.col("names"), F.col("positions"), csv.split_lenient(F.col("text"), delimiter, quote))
    return records.select("dataset", "partition_id", "header_path", "path", "line_no", record.alias("record"))


def partition_header_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse each dataset's scan with a header per file block, the unit in which a scan is dealt out."""
    lines = spark.read.parquet(f"{source_dir.rstrip('/')}/stage_lines.parquet").select(
        *LINE_COLUMNS,
        F.concat_ws(":", "_metadata.file_name", "_metadata.file_block_start").alias("partition_id"),
        F.col("_metadata.row_index").alias("row"),
    )
    return parse_by_partition(lines)


# -- equivalent SQL (DuckDB dialect) over the source table stage_lines ----------------------------
# Only the reports that need no CSV parsing have one; tests compare each with its job.
_LATEST_UPLOADS = r"""
WITH m AS (
  SELECT * FROM stage_lines
  WHERE (starts_with(path, 'insurance/') OR starts_with(path, 'steam/')) AND regexp_full_match(path, '.*\.csv\.gz')),
u AS (
  SELECT path, staged_at, count(*) AS n_lines,
         count(*) FILTER (WHERE trim(regexp_replace(line, '\r$', ''), ' ') = '') AS n_blank
  FROM m GROUP BY path, staged_at),
l AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY staged_at DESC) AS rn FROM u)
"""
STAGE_SCAN_SQL = _LATEST_UPLOADS + "SELECT split_part(path, '/', 1) AS dataset, path, staged_at, n_lines, n_blank FROM l WHERE rn = 1"
LATE_UPLOAD_REPORT_SQL = _LATEST_UPLOADS + r""",
d AS (
  SELECT split_part(path, '/', 1) AS dataset, path,
         CAST(try_strptime(split_part(path, '/', 2) || '-' || split_part(path, '/', 3) || '-' || split_part(path, '/', 4), '%Y-%m-%d') AS DATE) AS path_date,
         staged_at
  FROM l WHERE rn = 1)
SELECT dataset, path, path_date, staged_at, CAST(CAST(staged_at AS DATE) - path_date AS INTEGER) AS delay_days
FROM d WHERE path_date IS NULL OR CAST(staged_at AS DATE) > path_date"""
STAGED_UPLOAD_VERSIONS_SQL = """
WITH u AS (SELECT path, staged_at, count(*) AS n_lines FROM stage_lines GROUP BY path, staged_at),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY path ORDER BY staged_at) AS INTEGER) AS version,
             count(*) OVER (PARTITION BY path) AS n_uploads FROM u)
SELECT path, staged_at, n_lines, version, version = n_uploads AS is_read FROM r WHERE n_uploads > 1"""
