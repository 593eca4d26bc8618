"""Both pipelines in one run that sets bad records aside instead of stopping at them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.casts import TEXT, is_bad_number
from quarry.operators import ingest, typed
from quarry.plans import games, insurance
from quarry.sources.stage import DEFAULT_PATTERN, read_line_table
from quarry.sources.tables import TableStore
from quarry.sources.workspace import new_workspace

RECORDS = "checked_records"
QUARANTINE = "quarantined_records"


def bad_columns(columns: list[tuple[str, object]]) -> Column:
    """Names, in order, of the numeric columns whose text in ``record`` would fail its cast."""
    checks = [
        F.when(is_bad_number(F.try_element_at("record", F.lit(name.upper())), kind), F.lit(name))
        for name, kind in sorted(columns)
        if kind is not TEXT
    ]
    return F.filter(F.array(*checks), lambda name: name.isNotNull())


def checked(records: DataFrame) -> DataFrame:
    """Raw records with their bad_columns and status: quarantined, dropped (no charge) or typed."""
    is_policy = F.col("dataset") == "insurance"
    found = F.when(is_policy, bad_columns(typed.POLICY_COLUMNS)).otherwise(bad_columns(typed.GAME_COLUMNS))
    uncharged = is_policy & F.try_element_at("record", F.lit("CHARGES")).isNull()
    status = F.when(F.size("bad_columns") > 0, "quarantined").when(uncharged, "dropped").otherwise("typed")
    return records.withColumn("bad_columns", found).withColumn("status", status)


def run(store: TableStore, lines: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Load both datasets from one parse and return the checked records.

    Writes every record with its status, the quarantined ones with all their fields, the clean insurance table, the
    typed games and the four summaries. Only typed records reach the tables behind; empty summaries are fine.
    """
    records = store.replace(RECORDS, checked(ingest.parse_records(lines, pattern=pattern)))
    store.replace(QUARANTINE, records.where("status = 'quarantined'").drop("status"))
    good = records.where("status = 'typed'")
    insurance.write_clean(store, typed.policy_text(good.where("dataset = 'insurance'")))
    insurance.write_summaries(store)
    games.create_tables(store)
    games.write_typed(store, typed.game_text(good.where("dataset = 'steam'")))
    games.write_ratings(store)
    return records


def quarantine_run(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """What became of every staged record: dataset, path, line_no, status, bad_columns."""
    lines = read_line_table(spark, f"{source_dir.rstrip('/')}/stage_lines.parquet")
    records = run(TableStore(spark, root or new_workspace(spark, "quarantine")), lines)
    return records.select("dataset", "path", "line_no", "status", "bad_columns")
