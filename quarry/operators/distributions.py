"""How the values of one group are distributed beside those of all others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_counts(counts: DataFrame, keys: list[str], value: str, n: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``n`` over the rows of the same keys with this value or a smaller one.

    ``counts`` has a row for each keys and value. Rows are dealt out by ranges of keys and value, so a key with any
    number of values is summed by many tasks; only one sum per key and range is carried from range to range.
    """
    ordered = counts.repartitionByRange(*keys, value).withColumn("range", F.spark_partition_id()).checkpoint(eager=True)
    before = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ordered.groupBy(*keys, "range").agg(F.sum(n).alias("in_range"))
    ranges = ranges.select(*keys, "range", F.coalesce(F.sum("in_range").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy(*keys, "range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    summed = ordered.withColumn("within", F.sum(n).over(within)).join(ranges, [*keys, "range"])
    return summed.withColumn(out, F.col("before") + F.col("within")).drop("range", "before", "within")


def drift_from_others(values: DataFrame, group: str, measure: str, value: str) -> DataFrame:
    """Greatest distance between a group's cumulative distribution and that of all other groups together.

    This is the two-sample Kolmogorov-Smirnov statistic, for each ``measure`` by itself: group, measure, n_values and
    drift. Nulls are left out, and so are groups that alone have values of a measure.

    Between two values of a group only the share of the others grows, so the distance is greatest at one of the
    group's own values or just below it. Both follow from running counts of distinct values.
    """
    own = values.where(F.col(value).isNotNull()).groupBy(measure, group, value).agg(F.count(F.lit(1)).alias("n"))
    own = running_counts(own, [measure, group], value, "n", "up_to").checkpoint(eager=True)
    every = own.groupBy(measure, value).agg(F.sum("n").alias("n_all"))
    every = running_counts(every, [measure], value, "n_all", "all_up_to")
    sizes = own.groupBy(measure, group).agg(F.sum("n").alias("n_values"))
    totals = sizes.groupBy(measure).agg(F.sum("n_values").alias("n_total"))
    sizes = sizes.join(totals, measure).where("n_values < n_total")

    def distance(up_to, all_up_to):
        return F.abs(up_to / F.col("n_values") - (all_up_to - up_to) / (F.col("n_total") - F.col("n_values")))

    at = distance(F.col("up_to"), F.col("all_up_to"))
    below = distance(F.col("up_to") - F.col("n"), F.col("all_up_to") - F.col("n_all"))
    found = own.join(every, [measure, value]).join(sizes, [measure, group])
    return found.groupBy(group, measure).agg(F.first("n_values").alias("n_values"), F.max(F.greatest(at, below)).alias("drift"))
