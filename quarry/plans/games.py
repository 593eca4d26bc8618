"""Games pipeline: staged CSV -> raw records -> typed catalog -> best ratings per year.

Each layer is reloaded (truncate, then insert) as one publication in a TableStore, so reruns never
accumulate rows and readers never see a half-written table. There is no non-empty gate in the
pipeline itself; ``games_nonempty_gate`` is a separate check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, MapType, StringType, StructField, StructType, TimestampType

from quarry.operators import ingest, summaries, typed
from quarry.operators.quality import check_not_empty, row_counts
from quarry.sources.stage import DEFAULT_PATTERN, read_line_table
from quarry.sources.tables import TableStore
from quarry.sources.workspace import new_workspace, read_source_table

RAW_TABLE = "games_raw"
TYPED_TABLE = "games_typed"
RATINGS_TABLE = "ratings_by_year"

RAW_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("line_no", LongType()),
        StructField("record", MapType(StringType(), StringType())),
        StructField("staged_at", TimestampType()),
    ]
)
RATINGS_SCHEMA = StructType(
    [StructField("year", LongType()), StructField("max_mr", LongType()), StructField("max_rr", LongType())]
)


def create_tables(store: TableStore) -> None:
    """Setup: the three games tables must exist before the pipeline truncates and fills them."""
    store.ensure_all({RAW_TABLE: RAW_SCHEMA, TYPED_TABLE: typed.GAME_SCHEMA, RATINGS_TABLE: RATINGS_SCHEMA})


def load_raw(store: TableStore, lines: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Truncate the raw games table, then insert the records of the staged game files."""
    records = ingest.parse_records(lines, ["steam"], pattern).select("path", "line_no", "record", "staged_at")
    return store.reload(RAW_TABLE, records, by="columns", columns=["path", "line_no", "record", "staged_at"])


def write_typed(store: TableStore, game_text: DataFrame) -> DataFrame:
    """Truncate the typed table, then insert every record cast to the eleven columns, by name."""
    return store.reload(TYPED_TABLE, typed.type_games(game_text), by="name")


def write_ratings(store: TableStore) -> DataFrame:
    """Truncate the ratings table, then insert best ratings per year from the stored typed table, by position."""
    return store.reload(RATINGS_TABLE, summaries.ratings_by_year(store.read(TYPED_TABLE)), by="position")


def run_pipeline(spark: SparkSession, lines: DataFrame, root: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Whole games job over a line table; returns the ratings table."""
    store = TableStore(spark, root)
    create_tables(store)
    raw = load_raw(store, lines, pattern)
    write_typed(store, typed.game_text(raw))
    return write_ratings(store)


# -- jobs --------------------------------------------------------------------------------------
def _games(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source_table(spark, source_dir, "game_records")


def _typed_store(spark: SparkSession, source_dir: str, root: str | None, purpose: str) -> TableStore:
    store = TableStore(spark, root or new_workspace(spark, purpose))
    create_tables(store)
    write_typed(store, _games(spark, source_dir))
    return store


def games_raw_load(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Raw game records of the staged files: path, line_no, record."""
    store = TableStore(spark, root or new_workspace(spark, "games-raw"))
    create_tables(store)
    raw = load_raw(store, read_line_table(spark, f"{source_dir.rstrip('/')}/stage_lines.parquet"))
    return raw.select("path", "line_no", "record")


def games_typed(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Typed game catalog over game_records: one row per input row."""
    return _typed_store(spark, source_dir, root, "games-typed").read(TYPED_TABLE)


def ratings_by_year(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Best critic and reviewer rating per release year."""
    return write_ratings(_typed_store(spark, source_dir, root, "games-ratings"))


def games_run(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Whole games job over the stage_lines table of ``source_dir``."""
    lines = read_line_table(spark, f"{source_dir.rstrip('/')}/stage_lines.parquet")
    return run_pipeline(spark, lines, root or new_workspace(spark, "games-run"))


def games_nonempty_gate(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write the typed and ratings tables, count them and fail naming the first empty one."""
    store = _typed_store(spark, source_dir, root, "games-gate")
    write_ratings(store)
    counts = row_counts([(TYPED_TABLE, store.read(TYPED_TABLE)), (RATINGS_TABLE, store.read(RATINGS_TABLE))])
    return check_not_empty(counts, [TYPED_TABLE, RATINGS_TABLE])


def distinct_games(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Typed catalog with exact repeated rows removed (rows equal after rounding merge)."""
    return _typed_store(spark, source_dir, root, "games-distinct").read(TYPED_TABLE).distinct()


def _year_job(purpose: str, aggregates):
    def job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
        games = _typed_store(spark, source_dir, root, purpose).read(TYPED_TABLE)
        return games.groupBy("year").agg(*aggregates())

    return job


def _play_times():
    return [
        F.max("to_beat_main").alias("max_main"),
        F.max("to_beat_extra").alias("max_extra"),
        F.max("to_beat_completionist").alias("max_completionist"),
    ]


def _positivity():
    return [F.min("positivity_ratio").alias("min_positivity"), F.max("positivity_ratio").alias("max_positivity")]


def _rating_range():
    return [
        F.min("metacritic_rating").alias("min_mr"),
        F.max("metacritic_rating").alias("max_mr"),
        F.min("reviewer_rating").alias("min_rr"),
        F.max("reviewer_rating").alias("max_rr"),
    ]


def _counts():
    return [F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_ids")]


def play_times_by_year(spark, source_dir, root=None):
    """Longest main, extra and completionist play times per year."""
    return _year_job("play-times", _play_times)(spark, source_dir, root)


def positivity_range_by_year(spark, source_dir, root=None):
    """Lowest and highest positivity ratio per year."""
    return _year_job("positivity", _positivity)(spark, source_dir, root)


def rating_range_by_year(spark, source_dir, root=None):
    """Lowest and highest critic and reviewer ratings per year."""
    return _year_job("rating-range", _rating_range)(spark, source_dir, root)


def games_per_year(spark, source_dir, root=None):
    """Catalog rows and distinct non-NULL ids per year."""
    return _year_job("per-year", _counts)(spark, source_dir, root)


def repeated_game_ids(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Game ids carried by more than one distinct typed row, with their reviewer-rating spread.

    Columns: id, n_rows (catalog rows), n_versions (distinct typed rows), min_rr, max_rr. Such ids
    are why the typed catalog keeps every row and why per-year counts separate rows from ids. Two
    aggregations, each partially aggregated before its shuffle: first per distinct row, then per
    id, so neither a heavily repeated row nor an id with many rows lands whole in one task.
    """
    games = _typed_store(spark, source_dir, root, "repeated-ids").read(TYPED_TABLE)
    versions = games.groupBy(*[n for n, _ in typed.GAME_COLUMNS]).agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy("id").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min("reviewer_rating").alias("min_rr"),
        F.max("reviewer_rating").alias("max_rr"),
    )
    return per_id.where(F.col("n_versions") > 1)


def game_cast_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every numeric game field whose text cannot be cast; reports without failing."""
    return typed.bad_numbers(_games(spark, source_dir), typed.GAME_COLUMNS, ["load_file", "load_line", "loaded_at"])


# -- equivalent SQL (DuckDB dialect) over the source table game_records ---------------------------
# Each statement states what the job of the same name returns; tests compare the two.
TYPED_GAMES = """
WITH typed AS (
  SELECT CAST(CAST(id AS DECIMAL(38,0)) AS BIGINT) AS id, name,
         CAST(CAST(year AS DECIMAL(38,0)) AS BIGINT) AS year,
         CAST(CAST(metacritic_rating AS DECIMAL(38,0)) AS BIGINT) AS metacritic_rating,
         CAST(CAST(reviewer_rating AS DECIMAL(38,0)) AS BIGINT) AS reviewer_rating,
         CAST(positivity_ratio AS DECIMAL(20,15)) AS positivity_ratio,
         CAST(to_beat_main AS DECIMAL(7,2)) AS to_beat_main,
         CAST(to_beat_extra AS DECIMAL(7,2)) AS to_beat_extra,
         CAST(to_beat_completionist AS DECIMAL(7,2)) AS to_beat_completionist,
         CAST(extra_content_length AS DECIMAL(20,15)) AS extra_content_length, tags
  FROM game_records)
"""
GAMES_TYPED_SQL = TYPED_GAMES + "SELECT * FROM typed"
DISTINCT_GAMES_SQL = TYPED_GAMES + "SELECT DISTINCT * FROM typed"
RATINGS_BY_YEAR_SQL = TYPED_GAMES + (
    "SELECT year, max(metacritic_rating) AS max_mr, max(reviewer_rating) AS max_rr FROM typed GROUP BY year"
)
PLAY_TIMES_BY_YEAR_SQL = TYPED_GAMES + (
    "SELECT year, max(to_beat_main) AS max_main, max(to_beat_extra) AS max_extra, "
    "max(to_beat_completionist) AS max_completionist FROM typed GROUP BY year"
)
POSITIVITY_RANGE_BY_YEAR_SQL = TYPED_GAMES + (
    "SELECT year, min(positivity_ratio) AS min_positivity, max(positivity_ratio) AS max_positivity FROM typed GROUP BY year"
)
RATING_RANGE_BY_YEAR_SQL = TYPED_GAMES + (
    "SELECT year, min(metacritic_rating) AS min_mr, max(metacritic_rating) AS max_mr, "
    "min(reviewer_rating) AS min_rr, max(reviewer_rating) AS max_rr FROM typed GROUP BY year"
)
GAMES_PER_YEAR_SQL = TYPED_GAMES + "SELECT year, count(*) AS n_rows, count(DISTINCT id) AS n_ids FROM typed GROUP BY year"
REPEATED_GAME_IDS_SQL = TYPED_GAMES + """,
versions AS (SELECT id, reviewer_rating, count(*) AS n FROM typed
             GROUP BY id, name, year, metacritic_rating, reviewer_rating, positivity_ratio, to_beat_main,
                      to_beat_extra, to_beat_completionist, extra_content_length, tags)
SELECT id, sum(n) AS n_rows, count(*) AS n_versions, min(reviewer_rating) AS min_rr, max(reviewer_rating) AS max_rr
FROM versions GROUP BY id HAVING count(*) > 1"""
GAMES_NONEMPTY_GATE_SQL = TYPED_GAMES + """
SELECT 'games_typed' AS table_name, count(*) AS row_count FROM typed
UNION ALL SELECT 'ratings_by_year', count(DISTINCT coalesce(CAST(year AS VARCHAR), 'null-year')) FROM typed"""
_BAD = (
    "SELECT load_file, load_line, loaded_at, '{c}' AS column_name, {c} AS value FROM game_records "
    "WHERE {c} IS NOT NULL AND (NOT regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "OR TRY_CAST({c} AS {t}) IS NULL)"
)
GAME_CAST_CHECK_SQL = "\nUNION ALL\n".join(
    _BAD.format(c=c, t=t)
    for c, t in [
        ("id", "DECIMAL(38,0)"),
        ("year", "DECIMAL(38,0)"),
        ("metacritic_rating", "DECIMAL(38,0)"),
        ("reviewer_rating", "DECIMAL(38,0)"),
        ("positivity_ratio", "DECIMAL(20,15)"),
        ("to_beat_main", "DECIMAL(7,2)"),
        ("to_beat_extra", "DECIMAL(7,2)"),
        ("to_beat_completionist", "DECIMAL(7,2)"),
        ("extra_content_length", "DECIMAL(20,15)"),
    ]
)
