"""Grouped minimum/maximum summaries of the typed tables.

Every grouping has a single key, so Spark computes partial minima and maxima in each task and
shuffles only one row per group and task; a group holding a third of all rows costs nothing extra.
A NULL key is a group of its own, and empty input gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SMOKER_VALUE = "yes"
OBESITY_BMI = 30


def is_smoker() -> Column:
    """smoker equals 'yes' exactly: no trimming or case folding, NULL does not pass."""
    return F.col("smoker") == F.lit(SMOKER_VALUE)


def is_obese() -> Column:
    """Typed bmi (two decimals) strictly above 30; NULL does not pass."""
    return F.col("bmi") > F.lit(OBESITY_BMI)


def age_band(width: int = 10) -> Column:
    """First age of the ``width``-year band holding ``age`` (0 for 0-9, 10 for 10-19, -10 for -10..-1).

    Exact integer arithmetic: ``pmod`` is the non-negative remainder, so bands below zero are
    floored too. NULL stays NULL and forms its own group.
    """
    return F.col("age") - F.pmod(F.col("age"), F.lit(width))


def group_min_max(df: DataFrame, keys: list[str], measure: str, out_min: str, out_max: str) -> DataFrame:
    """min and max of ``measure`` per key."""
    return df.groupBy(*keys).agg(F.min(measure).alias(out_min), F.max(measure).alias(out_max))


def group_max(df: DataFrame, key: str, measures: dict[str, str]) -> DataFrame:
    """Independent maxima per key: {output name: measure}."""
    return df.groupBy(key).agg(*[F.max(m).alias(out) for out, m in measures.items()])


def charge_range(df: DataFrame, keys: list[str]) -> DataFrame:
    """Lowest and highest charge per key."""
    return group_min_max(df, keys, "charges", "min_charges", "max_charges")


def merged_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """The range that spans all charge ranges of a key."""
    return ranges.groupBy(*keys).agg(F.min("min_charges").alias("min_charges"), F.max("max_charges").alias("max_charges"))


def tagged_charges(clean: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each policy once for every insurance summary it belongs to: summary, group_key, charges and ``keep``."""
    tags = []
    for label, (_, key, passes) in INSURANCE_SUMMARIES.items():
        tag = F.struct(F.lit(label).alias("summary"), F.col(key).cast("string").alias("group_key"))
        tags.append(tag if passes is None else F.when(passes(), tag))
    return clean.select(F.inline(F.filter(F.array(*tags), lambda t: t.isNotNull())), "charges", *keep)


def smoker_charges_by_region(clean: DataFrame) -> DataFrame:
    return charge_range(clean.where(is_smoker()), ["region"])


def obesity_charges_by_region(clean: DataFrame) -> DataFrame:
    return charge_range(clean.where(is_obese()), ["region"])


def charges_by_age(clean: DataFrame) -> DataFrame:
    return charge_range(clean, ["age"])


# The three published insurance summaries: label -> (table, key column, row filter or None).
INSURANCE_SUMMARIES = {
    "smoker": ("smoker_charges_by_region", "region", is_smoker),
    "obesity": ("obesity_charges_by_region", "region", is_obese),
    "age": ("charges_by_age", "age", None),
}


def charge_summaries(clean: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """All three insurance summaries in one pass: summary, group_key, min_charges, max_charges.

    Each clean row is tagged with every summary it belongs to and the tagged rows are aggregated
    once, so the clean table is scanned once instead of three times. ``group_key`` is the region
    text, or the age as integer text. With ``per``, the summaries are made for each value of those columns.
    """
    return charge_range(tagged_charges(clean, per), [*per, "summary", "group_key"])


def split_summary(combined: DataFrame, label: str) -> DataFrame:
    """One summary table out of ``charge_summaries``, with its key column typed back."""
    _, key, _ = INSURANCE_SUMMARIES[label]
    key_col = F.col("group_key").cast("bigint") if key == "age" else F.col("group_key")
    return combined.where(F.col("summary") == label).select(key_col.alias(key), "min_charges", "max_charges")


def ratings_by_year(games: DataFrame) -> DataFrame:
    """Best critic and best reviewer rating per year, independent of each other."""
    return group_max(games, "year", {"max_mr": "metacritic_rating", "max_rr": "reviewer_rating"})
