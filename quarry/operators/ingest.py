"""Ingest: from a line table of staged CSV files to raw key/value records.

A file's header is its first non-blank line (by ``line_no``, after dropping a trailing CR); every
later non-blank line is one record. Only the latest upload of each path is read, and a file's lines are
never moved to one task:

1. one hash aggregation per upload (partial aggregation before the shuffle, so a huge file costs no
   more than a small one) finds the number of its header line;
2. a map-only join picks each upload's header text from lines up to the last header line;
3. a map-only pass joins every line with its upload's header and builds the record. Uploads carry only
   a layout number; the few distinct layouts with their names are a table of their own.

The small per-upload tables are checkpointed and broadcast only when measured below a bound.

Publish (or checkpoint) the records before typing them: in one fused plan the optimizer may push a
failing cast of a typed column into the header join, ahead of the test that drops header lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import csv
from quarry.operators.joins import join_side_table
from quarry.sources.stage import DATASETS, DEFAULT_PATTERN, MAX_FIELD_CHARS, dataset_of, matches_dataset


def prepared_lines(lines: DataFrame) -> DataFrame:
    """Add ``text`` (line without a trailing CR) and ``blank`` to a line table."""
    text = csv.strip_line_end(F.col("line"))
    return lines.withColumn("text", text).withColumn("blank", csv.is_blank(text))


def upload_stats(lines: DataFrame) -> DataFrame:
    """One row per upload (path, staged_at): line counts and the line number of its header.

    Only fixed-width values are aggregated, so Spark uses a hash aggregate with partial
    aggregation before the shuffle; no line is sorted or moved.
    """
    p = prepared_lines(lines)
    return p.groupBy("path", "staged_at").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("blank"), True)).alias("n_blank"),
        F.min(F.when(~F.col("blank"), F.col("line_no"))).alias("header_line_no"),
    )


def with_header_text(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Add each file's header text, picked from the lines by (path, staged_at, header_line_no).

    Only lines up to the latest header line number of any file can be headers; that bound is pushed
    into the scan, so Parquet skips row groups holding only the bodies of large files.
    """
    keyed = files.where(F.col("header_line_no").isNotNull()).checkpoint(eager=True)
    last = keyed.agg(F.max("header_line_no")).first()[0] or 0
    candidates = prepared_lines(lines.where(F.col("line_no") <= F.lit(last)))
    return join_side_table(
        candidates.select("path", "staged_at", F.col("line_no").alias("header_line_no"), F.col("text").alias("header_text")),
        keyed,
        ["path", "staged_at", "header_line_no"],
        checkpointed=True,
    )


def latest_uploads(uploads: DataFrame) -> DataFrame:
    """Keep, per path, only the upload with the latest ``staged_at`` (the one loads read)."""
    cols = [c for c in uploads.columns if c != "path"]
    latest = uploads.groupBy("path").agg(F.max_by(F.struct(*cols), "staged_at").alias("u"))
    return latest.select("path", *[F.col(f"u.{c}").alias(c) for c in cols])


def stage_scan(lines: DataFrame, datasets=DATASETS, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """The files a load reads: latest upload of every matching path with its line counts."""
    files = latest_uploads(upload_stats(lines.where(matches_dataset(datasets, pattern))))
    return files.select(dataset_of("path").alias("dataset"), "path", "staged_at", "n_lines", "n_blank")


def file_headers(
    lines: DataFrame,
    datasets=DATASETS,
    pattern: str = DEFAULT_PATTERN,
    delimiter: str = ",",
    quote: str = '"',
    latest_only: bool = True,
    uploads: DataFrame | None = None,
) -> DataFrame:
    """Header of every file a load reads: path, staged_at, header_line_no, names, positions.

    ``names`` are the upper-cased header fields; ``positions`` are those that build records (the
    last occurrence of each name). Header-less (all blank) files are left out. With
    ``latest_only`` false every upload of a path is kept, each read by its own header. ``uploads``
    (rows of ``upload_stats``) names the uploads to read instead.
    """
    matching = lines.where(matches_dataset(datasets, pattern))
    files = upload_stats(matching) if uploads is None else uploads
    if latest_only and uploads is None:
        files = latest_uploads(files.select("path", "staged_at", "header_line_no"))
    names = csv.header_names(F.col("header_text"), delimiter, quote)
    return (
        with_header_text(matching, files.select("path", "staged_at", "header_line_no"))
        .withColumn("names", names)
        .select("path", "staged_at", "header_line_no", "names", csv.last_positions(F.col("names")).alias("positions"))
    )


def data_lines(lines: DataFrame, headers: DataFrame, datasets=DATASETS, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Every non-blank line after its file's header, joined with that header."""
    p = prepared_lines(lines.where(matches_dataset(datasets, pattern)))
    headers = headers.withColumn("layout", F.xxhash64("names", "positions")).checkpoint(eager=True)
    uploads = headers.select("path", "staged_at", "header_line_no", "layout")
    joined = join_side_table(p, uploads, ["path", "staged_at"], checkpointed=True)
    joined = join_side_table(joined, headers.select("layout", "names", "positions").distinct(), ["layout"])
    return joined.where((F.col("line_no") > F.col("header_line_no")) & ~F.col("blank"))


def split_data_lines(
    lines: DataFrame, datasets=DATASETS, pattern: str = DEFAULT_PATTERN, delimiter: str = ",", quote: str = '"', split=csv.split_fields
) -> DataFrame:
    """Fields of every data line, as ``split`` finds them: path, line_no, fields."""
    headers = file_headers(lines, datasets, pattern, delimiter, quote)
    d = data_lines(lines, headers, datasets, pattern)
    return d.select("path", "line_no", split(F.col("text"), delimiter, quote).alias("fields"))


def parse_records(
    lines: DataFrame,
    datasets=DATASETS,
    pattern: str = DEFAULT_PATTERN,
    delimiter: str = ",",
    quote: str = '"',
    max_field_chars: int | None = MAX_FIELD_CHARS,
    latest_only: bool = True,
    headers: DataFrame | None = None,
    split=csv.split_fields,
) -> DataFrame:
    """Raw records: dataset, path, staged_at, line_no, record (map of kept names to non-empty text).

    ``headers`` (as ``file_headers`` returns them) are looked for in the lines unless given; ``split`` finds
    the fields of a line.

    An all-empty line gives an empty map; header-only files give no rows. With ``max_field_chars``
    set, a longer field fails the load, naming its file.
    """
    if headers is None:
        headers = file_headers(lines, datasets, pattern, delimiter, quote, latest_only)
    d = data_lines(lines, headers, datasets, pattern)
    d = d.withColumn("fields", split(F.col("text"), delimiter, quote))
    record = csv.zip_record(F.col("names"), F.col("positions"), F.col("fields"))
    if max_field_chars is not None:
        # Checked once per line, around the record (not inside its per-key lookups).
        record = F.when(
            csv.longest_field(F.col("fields")) > max_field_chars,
            F.raise_error(F.concat(F.lit(f"field longer than {max_field_chars} characters in "), F.col("path"))),
        ).otherwise(record)
    return d.select(dataset_of("path").alias("dataset"), "path", "staged_at", "line_no", record.alias("record"))


def record_fields(records: DataFrame) -> DataFrame:
    """One row per non-empty (key, value) pair of each record."""
    return records.select("dataset", "path", "line_no", F.explode("record").alias("key", "value"))


def record_values(records: DataFrame, keys: list[str], names: list[str] | None = None) -> DataFrame:
    """Look keys up exactly in ``record``; an absent key gives NULL."""
    names = names or [k.lower() for k in keys]
    return records.select(*[F.try_element_at("record", F.lit(k)).alias(n) for k, n in zip(keys, names)])
