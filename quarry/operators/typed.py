"""Typed layers: fixed schemas for insurance policies and the game catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from quarry.functions.casts import INTEGER, TEXT, decimal, is_bad_number, typed_projection

# Typed insurance columns, in table order.
POLICY_COLUMNS = [
    ("age", INTEGER),
    ("sex", TEXT),
    ("bmi", decimal(5, 2)),
    ("children", INTEGER),
    ("smoker", TEXT),
    ("region", TEXT),
    ("charges", decimal(7, 2)),
]

# Typed game-catalog columns, in table order.
GAME_COLUMNS = [
    ("id", INTEGER),
    ("name", TEXT),
    ("year", INTEGER),
    ("metacritic_rating", INTEGER),
    ("reviewer_rating", INTEGER),
    ("positivity_ratio", decimal(20, 15)),
    ("to_beat_main", decimal(7, 2)),
    ("to_beat_extra", decimal(7, 2)),
    ("to_beat_completionist", decimal(7, 2)),
    ("extra_content_length", decimal(20, 15)),
    ("tags", TEXT),
]

POLICY_SCHEMA = StructType([StructField(n, t) for n, t in POLICY_COLUMNS])
GAME_SCHEMA = StructType([StructField(n, t) for n, t in GAME_COLUMNS])

# Record keys are the upper-cased header names.
POLICY_KEYS = [n.upper() for n, _ in POLICY_COLUMNS]
GAME_KEYS = [n.upper() for n, _ in GAME_COLUMNS]


def type_policies(text: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cast the seven insurance text columns; of the others only those of ``keep`` are carried."""
    return text.select(*keep, *typed_projection(POLICY_COLUMNS, {n: F.col(n) for n, _ in POLICY_COLUMNS}))


def type_games(text: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cast the eleven game text columns, one typed row per input row; ``keep`` names others to carry."""
    return text.select(*keep, *typed_projection(GAME_COLUMNS, {n: F.col(n) for n, _ in GAME_COLUMNS}))


def policy_text(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Insurance text columns looked up in raw records by their upper-case keys, behind the columns to ``keep``."""
    return records.select(*keep, *[F.try_element_at("record", F.lit(n.upper())).alias(n) for n, _ in POLICY_COLUMNS])


def game_text(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Game text columns looked up in raw records by their upper-case keys, behind the columns to ``keep``."""
    return records.select(*keep, *[F.try_element_at("record", F.lit(n.upper())).alias(n) for n, _ in GAME_COLUMNS])


def with_charges(typed: DataFrame) -> DataFrame:
    """Typed policies that carry a charge."""
    return typed.where(F.col("charges").isNotNull())


def charged_policies(text: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed policies that carry a charge, repeated rows included, for minima and maxima.

    Every number of a charged row is checked in a filter, so bad text fails a report even where the
    report reads no such column.
    """
    checks = [
        F.when(is_bad_number(F.col(n), t), F.raise_error(F.concat(F.lit(f"cannot cast {n} value '"), F.col(n), F.lit("'"))).cast("boolean"))
        for n, t in POLICY_COLUMNS
        if t is not TEXT
    ]
    charged = text.where(F.col("charges").isNotNull())
    for check in checks:
        charged = charged.where(check.otherwise(F.lit(True)))
    return type_policies(charged, keep)


def clean_policies(typed: DataFrame) -> DataFrame:
    """Policies with a charge, one row per distinct typed row (NULLs compare equal).

    ``distinct`` aggregates partially before its shuffle, so repeated rows collapse map-side and a
    heavily repeated row does not overload one task.
    """
    return with_charges(typed).distinct()


def bad_numbers(text: DataFrame, columns: list[tuple[str, object]], keep: list[str]) -> DataFrame:
    """One row per numeric text field that would fail its cast: ``keep`` columns, column_name, value."""
    checks = [
        F.when(is_bad_number(F.col(n), t), F.struct(F.lit(n).alias("column_name"), F.col(n).alias("value")))
        for n, t in columns
        if t is not TEXT
    ]
    flagged = text.select(*keep, F.filter(F.array(*checks), lambda s: s.isNotNull()).alias("bad"))
    return flagged.where(F.size("bad") > 0).select(*keep, F.inline("bad"))
