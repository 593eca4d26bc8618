"""The stage: uploaded CSV files, seen as a table of lines.

A stage holds one folder per dataset (``insurance/``, ``steam/``), each with gzip CSV files. Loads
work on a line table with columns ``path`` (relative to the stage, first segment the dataset),
``staged_at`` (when that upload landed), ``line_no`` (1-based position in the upload) and ``line``
(text without its ``\\n``). Such a table can come from a catalog (``read_line_table``) or from the
files themselves (``read_stage_files``). ``stage_csv`` writes a dataset into a stage; ``stage_file`` and
``stage_files`` upload files that exist already.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.joins import ensure_parallelism, join_side_table

DEFAULT_PATTERN = r".*\.csv\.gz"
DATASETS = ("insurance", "steam")
LINE_COLUMNS = ("path", "staged_at", "line_no", "line")

# Scheme of a local file's address, which Spark writes with one slash or three.
_SCHEME = "(?:file:/*(?=/))?"

# Folders that stage_csv writes.
WRITTEN = "staged-[0-9]+-[0-9a-f]{8}"
# Folders that stage_files writes: the time in microseconds, and a random part.
UPLOADED = "uploaded-([0-9]+)-[0-9a-f]{8}"

# Largest field the loader accepts, in characters; a longer field fails the load.
MAX_FIELD_CHARS = 16_777_216


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored line table (Parquet) with the columns of LINE_COLUMNS."""
    return ensure_parallelism(spark.read.parquet(path).select(*LINE_COLUMNS))


def dataset_of(path_col: str = "path"):
    """The dataset an object belongs to: the first segment of its stage path."""
    return F.substring_index(F.col(path_col), "/", 1)


def matches_dataset(datasets: tuple[str, ...] | list[str], pattern: str = DEFAULT_PATTERN):
    """Predicate on ``path``: under one of the dataset prefixes and matching the whole pattern.

    The prefix test is a plain ``startswith`` so Parquet scans can skip row groups with it.
    """
    prefix = None
    for d in datasets:
        test = F.col("path").startswith(f"{d}/")
        prefix = test if prefix is None else prefix | test
    return prefix & F.col("path").rlike(f"^(?:{pattern})$")


def current_staging(spark: SparkSession, stage_root: str, dataset: str) -> str | None:
    """Folder of the dataset's latest complete ``stage_csv`` staging, or None if it was never staged that way.

    Spark marks a folder that it has written to the end; the names of stagings follow their time.
    """
    folders = spark._jvm.org.apache.hadoop.fs.Path(f"{stage_root.rstrip('/')}/{dataset}/staged-*-*/_SUCCESS")
    found = folders.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(folders)
    names = sorted(status.getPath().getParent().getName() for status in found or [])
    names = [name for name in names if re.fullmatch(WRITTEN, name)]
    return f"{stage_root.rstrip('/')}/{dataset}/{names[-1]}" if names else None


def file_lines(files: DataFrame, path: Column, staged_at: Column | None = None) -> DataFrame:
    """Numbered lines of text files, as a line table.

    ``files`` comes from Spark's text reader. ``path`` and ``staged_at`` are made from the columns ``file`` (its full
    name) and ``staged_at`` (its modification time), which is kept if none is given. Line numbers are exact even when a
    large plain file is split over several tasks: each split's line count is summed over the splits before it, a
    per-split table (one row per file block) that is checkpointed and joined back, broadcast only when measured small,
    so the lines themselves are never shuffled for it.

    Paths are made in that small table too. Filter the result, not ``files``: a condition on ``file`` would be worked
    out for every line.
    """
    scan = files.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("staged_at"),
        F.monotonically_increasing_id().alias("rid"),
        F.col("value").alias("line"),
    )
    splits = scan.groupBy("file", "block").agg(F.min("staged_at").alias("staged_at"), F.min("rid").alias("first_rid"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("lines_before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    staged_at = F.col("staged_at") if staged_at is None else staged_at
    splits = splits.select("file", "block", path.alias("path"), staged_at.alias("staged_at"), "first_rid", "lines_before")
    numbered = join_side_table(scan.drop("staged_at"), splits, ["file", "block"])
    line_no = F.col("lines_before") + F.col("rid") - F.col("first_rid") + 1
    return numbered.withColumn("line_no", line_no).select(*LINE_COLUMNS)


def text_reader(reader):
    """A batch or stream reader set up for staged files: all folders, lines that end at line feeds only."""
    return reader.option("recursiveFileLookup", "true").option("lineSep", "\n")


def path_below(spark: SparkSession, folder: str) -> Column:
    """The part of ``file`` behind a folder, as Spark names files."""
    java_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    prefix = java_path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(java_path).toUri().toString()
    return F.regexp_replace("file", f"^{_SCHEME}{re.escape(re.sub(_SCHEME, '', prefix))}/", "")


def read_stage_files(spark: SparkSession, stage_root: str, dataset: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Read the files of one dataset folder of a stage into a line table.

    Every file under ``<stage_root>/<dataset>/`` is read, but for the folders of ``stage_csv`` that a later
    staging replaced. ``staged_at`` is the file's modification time; files of ``stage_files`` have the path and
    the time of their staging.
    """
    folder = f"{stage_root.rstrip('/')}/{dataset}"
    staging = (current_staging(spark, stage_root, dataset) or "").rsplit("/", 1)[-1]
    written = F.col("path").rlike(f"^{re.escape(dataset)}/{WRITTEN}/")
    current = ~written | F.col("path").startswith(f"{dataset}/{staging}/")
    found = F.concat(F.lit(f"{dataset}/"), path_below(spark, folder))
    upload = f"^{re.escape(dataset)}/{UPLOADED}/file=([^/]*)/[^/]*$"
    is_upload = found.rlike(upload)
    # The name was escaped once as a folder and once as part of an address; neither escapes a plus sign.
    name = F.replace(F.regexp_extract(found, upload, 2), F.lit("+"), F.lit("%2B"))
    name = F.url_decode(F.replace(F.url_decode(name), F.lit("+"), F.lit("%2B")))
    path = F.when(is_upload, F.concat(F.lit(f"{dataset}/"), name)).otherwise(found)
    staged_at = F.when(is_upload, F.timestamp_micros(F.regexp_extract(found, upload, 1).try_cast("bigint"))).otherwise(F.col("staged_at"))
    return file_lines(text_reader(spark.read).text(folder), path, staged_at).where(matches_dataset([dataset], pattern) & current)


def stage_files(spark: SparkSession, source: str, stage_root: str) -> None:
    """Stage all plain CSV files under ``source``, whose columns nobody needs to know, as gzip files.

    The first folder of a file's path is its dataset. Executors read and compress the files, each in one piece (at most
    2 GB), and no character changes; a last line without a line feed gets one. Files appear together when all are
    written, and take the place of earlier ones with the same path.
    """
    root, name = stage_root.rstrip("/"), f"{time.time_ns() // 1000}-{uuid.uuid4().hex[:8]}"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").load(source)
    path = F.url_decode(F.replace(path_below(spark, source), F.lit("+"), F.lit("%2B")))
    files = files.select(F.col("_metadata.file_path").alias("file"), F.col("content").cast("string").alias("text"))
    # The writer ends every text with a line feed.
    unended = F.when(F.endswith("text", F.lit("\n")), F.expr("left(text, length(text) - 1)")).otherwise(F.col("text"))
    files = files.select(path.alias("path"), unended.alias("text"))
    rows = files.select(F.substring_index("path", "/", 1).alias("dataset"), F.concat(F.regexp_replace("path", "^[^/]*/", ""), F.lit(".gz")).alias("file"), "text")
    hidden = f"{root}/.upload-{name}"
    rows.write.partitionBy("dataset", "file").option("compression", "gzip").text(hidden)
    hadoop = spark._jvm.org.apache.hadoop.fs
    stage = hadoop.Path(hidden).getFileSystem(spark._jsc.hadoopConfiguration())
    for status in stage.globStatus(hadoop.Path(f"{hidden}/dataset=*")):
        folder = hadoop.Path(f"{root}/{status.getPath().getName().removeprefix('dataset=')}")
        stage.mkdirs(folder)
        if not stage.rename(status.getPath(), hadoop.Path(folder, f"uploaded-{name}")):
            raise OSError(f"cannot name the staged files in {folder.toString()}")


def stage_file(spark: SparkSession, source: str, stage_root: str, dataset: str) -> str:
    """Upload an existing CSV file, whose columns nobody needs to know yet, to ``<stage_root>/<dataset>/``.

    The text stays as it is; a file that is not gzip yet is compressed on the way, as loads expect. It is
    copied in small pieces. A name that the dataset already holds is refused, never overwritten.
    Returns the path of the staged file.
    """
    hadoop = spark._jvm.org.apache.hadoop
    conf = spark._jsc.hadoopConfiguration()
    old = hadoop.fs.Path(source)
    packed = source.endswith(".gz")
    new = hadoop.fs.Path(f"{stage_root.rstrip('/')}/{dataset}/{old.getName()}{'' if packed else '.gz'}")
    files = new.getFileSystem(conf)
    if files.exists(new):
        raise FileExistsError(f"{new.toString()} already exists")
    # Loads skip names with a leading dot, so nobody reads a file before it is complete.
    hidden = hadoop.fs.Path(new.getParent(), f".{new.getName()}.{uuid.uuid4().hex}")
    text = old.getFileSystem(conf).open(old)
    staged = files.create(hidden, False)
    if not packed:
        staged = hadoop.io.compress.CompressionCodecFactory(conf).getCodecByName("gzip").createOutputStream(staged)
    hadoop.io.IOUtils.copyBytes(text, staged, conf, True)
    if not files.rename(hidden, new):
        raise OSError(f"cannot name the staged file {new.toString()}")
    return new.toString()


def stage_csv(
    df: DataFrame,
    stage_root: str,
    dataset: str,
    columns: list[str],
    rows_per_file: int = 500_000,
    min_files: int = 8,
) -> str:
    """Write ``columns`` of ``df`` as gzip CSV files with a header under ``<stage_root>/<dataset>/``.

    Values are written exactly (no trimming); NULL becomes an empty field; quotes are doubled.
    A value holding a line break is refused, because a staged record must fit on one line.
    Each staging is written to a new folder ``<stage_root>/<dataset>/staged-<seq>-<id>/``. Loads read the latest
    complete one, so staging again replaces the files a load reads without deleting anything, and a failed
    staging leaves the previous one in place. The output is
    spread over at least ``min_files`` files of at most ``rows_per_file`` rows, so loads of it read
    in parallel (gzip cannot be split). Returns the new folder.
    """
    checked = df.select(
        [
            F.when(F.col(c).rlike("[\r\n]"), F.raise_error(F.lit(f"line break in staged column {c}")))
            .otherwise(F.col(c).cast("string"))
            .alias(c)
            for c in columns
        ]
    )
    if checked.rdd.getNumPartitions() < min_files:
        checked = checked.repartition(min_files)
    root = stage_root.rstrip("/")
    folder = f"{root}/{dataset}/staged-{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    (
        checked.write.mode("errorifexists")
        .option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("compression", "gzip")
        .option("lineSep", "\n")
        .option("maxRecordsPerFile", rows_per_file)
        .csv(folder)
    )
    return folder
