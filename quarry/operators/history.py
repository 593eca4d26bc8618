"""What held when: versions of rows over time, and values of intervals on each of many days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: 2 to this power days is longer than any interval.
DAY_LEVELS = 24


def versions(rows: DataFrame, key: str, at: str, order: list[str]) -> DataFrame:
    """One row per version of each key: its values with valid_from and valid_to.

    Rows without a key are left out. Of a key's rows at one time only the last by ``order`` counts; repeated rows
    merge before the shuffle, so a key then has at most one row for each time. A row whose values all equal those of
    the row before (nulls compare equal) continues its version. The last version has no valid_to.
    """
    values = [c for c in rows.columns if c not in (key, at, *order)]
    value = F.struct(*values)
    last = rows.where(F.col(key).isNotNull()).groupBy(key, at).agg(F.max_by(value, F.struct(*order)).alias("value"))
    in_time = Window.partitionBy(key).orderBy(at)
    first = F.lag(at).over(in_time).isNull() | ~F.lag("value").over(in_time).eqNullSafe(F.col("value"))
    starts = last.withColumn("starts", first).where("starts")
    return starts.select(
        key, *[F.col(f"value.{c}").alias(c) for c in values], F.col(at).alias("valid_from"), F.lead(at).over(in_time).alias("valid_to")
    )


def current(history: DataFrame) -> DataFrame:
    """The entries of ``versions`` that hold now."""
    return history.where(F.col("valid_to").isNull())


def day_number(time: Column) -> Column:
    """Days from 1970-01-01 to a time, in UTC whatever the session's time zone."""
    return F.floor(F.unix_seconds(time) / 86400).cast("int")


def blocks(first_day: Column, behind: Column) -> Column:
    """The days from first_day to before ``behind`` as few aligned blocks: array<struct<level, block>>.

    Block b of level k holds the days from b * 2^k to before (b + 1) * 2^k. An interval takes at most two blocks of
    each level, so values of any number of intervals meet in a number of blocks that depends on the days alone.
    """

    taken = []
    for level in range(DAY_LEVELS + 1):
        left = F.ceil(first_day / (1 << level)).cast("int")
        right = F.floor(behind / (1 << level)).cast("int")
        # Where the block beside it is in the interval too, the level above holds both.
        taken.append(F.when((left < right) & (left % 2 != 0), _block(level, left)))
        taken.append(F.when((left < right) & (right % 2 != 0), _block(level, right - 1)))
    return F.filter(F.array(*taken), lambda block: block.isNotNull())


def blocks_of_day(day: Column) -> Column:
    """All blocks that hold a day."""
    return F.array(*[_block(level, F.floor(day / (1 << level)).cast("int")) for level in range(DAY_LEVELS + 1)])


def _block(level: int, block: Column) -> Column:
    return F.struct(F.lit(level).alias("level"), block.alias("block"))
