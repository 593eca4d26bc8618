"""The game catalog over time, and reports on the games as they are listed now."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import history, typed
from quarry.plans.games import TYPED_GAMES
from quarry.sources.workspace import read_source_table


def game_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every game: its typed values with valid_from and valid_to (NULL for the current entry).

    Of several rows of an id in one load the one last in file and line order counts. Values that return after a
    change are a new version.
    """
    rows = typed.type_games(read_source_table(spark, source_dir, "game_records"), keep=("load_file", "load_line", "loaded_at"))
    return history.versions(rows, "id", "loaded_at", ["load_file", "load_line"])


def current_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current entry of every game."""
    return history.current(game_history(spark, source_dir)).drop("valid_from", "valid_to")


def tag_set(tags: Column) -> Column:
    """The distinct tags of a comma-joined list, exactly as written; NULL has none."""
    return F.array_distinct(F.filter(F.split(F.coalesce(tags, F.lit("")), ",", -1), lambda tag: tag != ""))


def tag_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per tag and release year: games with the tag, their share of the year's tagged games, mean positivity.

    Every tagged game counts once more without a tag, which gives the year's total in the same pass.
    """
    games = current_games(spark, source_dir).select("year", "positivity_ratio", tag_set(F.col("tags")).alias("tags"))
    with_total = F.concat(F.array(F.lit(None).cast("string")), F.col("tags"))
    counts = (
        games.where(F.size("tags") > 0)
        .select("year", "positivity_ratio", F.explode(with_total).alias("tag"))
        .groupBy("year", "tag")
        .agg(F.count(F.lit(1)).alias("n_games"), F.avg("positivity_ratio").cast("double").alias("mean_positivity"))
        .checkpoint(eager=True)
    )
    totals = counts.where(F.col("tag").isNull()).select(F.col("year").alias("total_year"), F.col("n_games").alias("total"))
    tags = counts.where(F.col("tag").isNotNull()).join(totals, F.col("year").eqNullSafe(F.col("total_year")))
    return tags.select("tag", "year", "n_games", (F.col("n_games") / F.col("total")).alias("year_share"), "mean_positivity")


# -- equivalent SQL (DuckDB dialect) over the source table game_records ---------------------------
_HISTORY = TYPED_GAMES.replace("SELECT CAST", "SELECT load_file, load_line, loaded_at, CAST", 1) + """,
last_rows AS (
  SELECT * FROM typed WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, loaded_at ORDER BY load_file DESC, load_line DESC) = 1),
marked AS (
  SELECT *, row(name, year, metacritic_rating, reviewer_rating, positivity_ratio, to_beat_main, to_beat_extra,
                to_beat_completionist, extra_content_length, tags) AS v FROM last_rows),
starts AS (
  SELECT * FROM marked
  WINDOW by_time AS (PARTITION BY id ORDER BY loaded_at)
  QUALIFY row_number() OVER by_time = 1 OR v IS DISTINCT FROM lag(v) OVER by_time),
history AS (
  SELECT id, name, year, metacritic_rating, reviewer_rating, positivity_ratio, to_beat_main, to_beat_extra,
         to_beat_completionist, extra_content_length, tags, loaded_at AS valid_from,
         lead(loaded_at) OVER (PARTITION BY id ORDER BY loaded_at) AS valid_to
  FROM starts)
"""
GAME_HISTORY_SQL = _HISTORY + "SELECT * FROM history"
TAG_TRENDS_SQL = _HISTORY + """,
tagged AS (
  SELECT id, year, positivity_ratio, list_distinct(list_filter(string_split(tags, ','), lambda t: t <> '')) AS tags
  FROM history WHERE valid_to IS NULL AND tags IS NOT NULL),
years AS (SELECT year, count(*) AS total FROM tagged WHERE len(tags) > 0 GROUP BY year),
pairs AS (SELECT unnest(tags) AS tag, year, positivity_ratio FROM tagged)
SELECT tag, pairs.year, count(*) AS n_games, count(*) / any_value(total) AS year_share,
       avg(positivity_ratio) AS mean_positivity
FROM pairs JOIN years ON pairs.year IS NOT DISTINCT FROM years.year GROUP BY tag, pairs.year"""
