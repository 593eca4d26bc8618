"""Joining a large table with a per-file side table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A per-file table is broadcast only up to this many bytes (the measured JSON size of its rows);
# beyond it the join shuffles both sides and adaptive execution splits skewed keys (one huge file).
BROADCAST_MAX_BYTES = 64 * 1024 * 1024

# Inputs below this estimated size are spread over the cores before CPU-heavy parsing.
SPREAD_MAX_BYTES = 256 * 1024 * 1024


def measured_bytes(df: DataFrame) -> int:
    """Total JSON size in bytes of a (small, checkpointed) DataFrame."""
    row = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]))
    return df.agg(F.coalesce(F.sum(F.octet_length(row)), F.lit(0))).first()[0]


def join_side_table(
    big: DataFrame,
    side: DataFrame,
    on: list[str],
    max_broadcast_bytes: int | None = None,
    checkpointed: bool = False,
) -> DataFrame:
    """Inner-join ``big`` with a small, derived ``side`` table.

    ``side`` is checkpointed first (unless the caller already did): that cuts its lineage (it is
    an aggregate over the whole line table), keeps it stable if executors are lost, and makes
    measuring it cheap. It is broadcast only when its measured bytes prove it small (the bound
    defaults to the module's ``BROADCAST_MAX_BYTES``).
    """
    if max_broadcast_bytes is None:
        max_broadcast_bytes = BROADCAST_MAX_BYTES
    if not checkpointed:
        side = side.checkpoint(eager=True)
    if measured_bytes(side) <= max_broadcast_bytes:
        side = F.broadcast(side)
    return big.join(side, on)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Spread a small input that has fewer partitions than the cluster has cores.

    A small source (one Parquet row group, one gzip file) is read by a single task, which would
    then also do all the CPU-heavy parsing and casting. An input that Spark estimates at
    ``SPREAD_MAX_BYTES`` or more is returned unchanged, so big data is never shuffled for it.
    """
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    target = df.sparkSession.sparkContext.defaultParallelism
    if size < SPREAD_MAX_BYTES and df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
