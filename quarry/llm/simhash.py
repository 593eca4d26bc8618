"""Near-duplicate documents by SimHash fingerprints, found with anchors of a covering code.

A fingerprint is 64 bits long. If two fingerprints differ in at most three bits, one of their 32-bit
halves differs in at most one. The anchors of a half are the codewords of the perfect [31, 26] Hamming
code, each with either value of the last bit: every half has one anchor within one bit (its home). A
fingerprint is therefore sent to its homes and to every anchor within that covering radius plus the one
bit that may differ; a linked pair then always meets at one of the homes. No link is missed.

Equal fingerprints are one row throughout. Within an anchor only a spanning forest of the links leaves
the task, so a large group of near copies costs as many rows as it has members, not their square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.storage import numbered, read_table, stored

#: The widest distance that halves with at most one differing bit can cover.
MAX_DISTANCE = 3
SHINGLE_SEED = 42
#: Home fingerprints of an anchor that one task compares at a time; busier anchors are split.
HOMES_PER_TASK = 20_000
_HASHES_AT_ONCE = 1 << 16
_CELLS_AT_ONCE = 1 << 22


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of the ``words``-word shingles of a text, repeats included; 0 without any word."""
    # On bytes, lower() changes A-Z only and split() splits at ASCII white space only.
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    if len(tokens) < words:
        tokens, words = [b" ".join(tokens)], 1
    n = len(tokens) - words + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _HASHES_AT_ONCE):
        part = tokens[at : min(at + _HASHES_AT_ONCE, n) + words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(words)), strict=False))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SHINGLE_SEED) for s in shingles), ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, words: int, text_col: str = "text", to: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each text as a signed 64-bit column."""

    @F.pandas_udf("long")
    def of_text(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return docs.withColumn(to, of_text(docs[text_col]))


def home_anchors(halves: np.ndarray) -> np.ndarray:
    """The codeword within one bit of each 32-bit half; bit 31 is carried along."""
    syndrome = np.zeros(len(halves), np.int64)
    for position in range(1, 32):
        syndrome ^= np.where(halves >> (position - 1) & 1, position, 0)
    return np.where(syndrome, halves ^ (1 << np.maximum(syndrome - 1, 0)), halves)


def near_anchors(halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All anchors within two bits of each half, as (row number, anchor)."""
    homes = home_anchors(halves)
    moved = halves ^ homes
    syndrome = np.where(moved, np.log2(np.maximum(moved, 1)).astype(np.int64) + 1, 0)
    rows = np.arange(len(halves))
    found = [(rows, homes), (rows, homes ^ (1 << 31))]
    for i in range(1, 32):
        j = syndrome ^ i
        other = (syndrome != 0) & (i < j)
        found.append((rows[other], halves[other] ^ (1 << (i - 1)) ^ (1 << (j[other] - 1))))
    return np.concatenate([r for r, _ in found]), np.concatenate([a for _, a in found])


def _to_homes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        for half in (0, 1):
            yield pa.RecordBatch.from_arrays([pa.array(home_anchors(_half(bits, half)) | half << 32)], names=["anchor"])


def _half(bits: np.ndarray, half: int) -> np.ndarray:
    return (bits >> np.uint64(32 * half) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each fingerprint at its home anchors (home: true) and at all near ones (false)."""
    for batch in batches:
        for at in range(0, batch.num_rows, 20_000):
            values = batch.column(0).slice(at, 20_000).to_numpy(zero_copy_only=False)
            bits = values.view(np.uint64)
            for half in (0, 1):
                parts = _half(bits, half)
                rows, near = near_anchors(parts)
                anchors = np.concatenate([home_anchors(parts), near]) | half << 32
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchors),
                        pa.array(np.arange(len(anchors)) < len(parts)),
                        pa.array(np.concatenate([values, values[rows]])),
                    ],
                    names=["anchor", "home", "fingerprint"],
                )


class _Forest:
    """Union-find over the fingerprints of one anchor."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def find(self, x: int) -> int:
        parent = self.parent
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    def join(self, a: int, b: int) -> bool:
        a, b = self.find(a), self.find(b)
        self.parent[max(a, b)] = min(a, b)
        return a != b


def _links_within(distance: int):
    """Compares what an anchor receives with its homes, in sorted partitions whose homes come first."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, homes, forest = None, np.empty(0, np.int64), _Forest()
        for batch in batches:
            anchors, parts, home, values = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            starts = np.flatnonzero((np.diff(anchors) != 0) | (np.diff(parts) != 0)) + 1
            found: list[tuple[int, int]] = []
            for start, end in zip([0, *starts], [*starts, len(anchors)], strict=True):
                if start == end:
                    continue
                if group != (key := (anchors[start], parts[start])):
                    group, homes, forest = key, np.empty(0, np.int64), _Forest()
                split = start + int(home[start:end].sum())
                if split > start:
                    homes = np.concatenate([homes, values[start:split]])
                if len(homes) and split < end:
                    found += _pairs(homes, values[split:end], distance, forest)
            yield pa.RecordBatch.from_arrays(
                [pa.array([pair[i] for pair in found], pa.int64()) for i in (0, 1)], names=["a", "b"]
            )

    return links


def _pairs(homes: np.ndarray, near: np.ndarray, distance: int, forest: _Forest) -> list[tuple[int, int]]:
    """Links between ``near`` and ``homes`` that join parts of the forest which were apart."""
    found = []
    step = max(1, _CELLS_AT_ONCE // len(homes))
    for at in range(0, len(near), step):
        some = near[at : at + step]
        apart = np.bitwise_count((some[:, None] ^ homes[None, :]).view(np.uint64))
        rows, columns = np.nonzero((apart <= distance) & (apart > 0))
        for a, b in zip(some[rows].tolist(), homes[columns].tolist(), strict=True):
            if forest.join(a, b):
                found.append((a, b))
    return found


def near_links(fingerprints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect whatever differs in at most ``distance`` bits.

    ``fingerprints`` has one distinct signed 64-bit column. Pairs that are connected through the
    returned links already are left out; no connection is lost.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must be between 0 and {MAX_DISTANCE}")
    rows = fingerprints.mapInArrow(_to_anchors, "anchor long, home boolean, fingerprint long")
    busy = stored(
        fingerprints.mapInArrow(_to_homes, "anchor long")
        .groupBy("anchor")
        .agg(F.ceil(F.count("*") / HOMES_PER_TASK).cast("int").alias("parts"))
        .filter("parts > 1"),
        "busy-anchors",
    )
    if busy.isEmpty():
        rows = rows.withColumn("part", F.lit(0))
    else:
        # A home goes to one part of a busy anchor; what is compared with the homes goes to every part.
        one = F.array(F.pmod(F.xxhash64("fingerprint"), F.coalesce("parts", F.lit(1))).cast("int"))
        every = F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)
        rows = rows.join(busy, "anchor", "left").withColumn("part", F.explode(F.when(F.col("home"), one).otherwise(every)))
    return (
        rows.select("anchor", "part", "home", "fingerprint")
        .repartition("anchor", "part")
        .sortWithinPartitions("anchor", "part", F.desc("home"))
        .mapInArrow(_links_within(distance), "a long, b long")
    )


def _linked(docs: DataFrame, words: int, distance: int, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """Each document's doc_id and fingerprint; and each fingerprint's low_id and the root of its component."""
    rows = stored(
        with_fingerprints(docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text")), words).drop("text"),
        "fingerprints",
    )
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("low_id"))
    roots = connected_components(near_links(distinct.select("fingerprint"), distance))
    return rows, distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "low_id", F.coalesce("root", "fingerprint").alias("root")
    )


def group_near_copies(
    docs: DataFrame, words: int = 3, distance: int = MAX_DISTANCE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    component_id is the smallest id among all documents that can be reached over links of at most
    ``distance`` bits. Null and empty texts have fingerprint zero and link like any other. Ids that are
    null never name a component unless it has no other. An empty table gives an empty result.
    """
    rows, labelled = _linked(docs, words, distance, id_col, text_col)
    lowest = labelled.groupBy("root").agg(F.min("low_id").alias("component_id"))
    groups = labelled.join(lowest, "root").select("fingerprint", "component_id")
    return rows.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(
    docs: DataFrame, words: int = 3, distance: int = MAX_DISTANCE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one row of each group of near copies: the one with the smallest id.

    A row without an id stays only if no row of its group has one. Of rows that share the smallest id, one
    with the smallest fingerprint stays.
    """
    names = docs.columns
    docs, id_col, text_col = numbered(docs, id_col, text_col)
    rows, labelled = _linked(docs, words, distance, id_col, text_col)
    first = F.min(F.struct(F.col("low_id").isNull().alias("no_id"), "low_id", "fingerprint")).alias("first")
    kept = labelled.groupBy("root").agg(first).select(
        F.col("first.low_id").alias("_kept_id"), F.col("first.fingerprint").alias("_kept_fingerprint")
    )
    # Both grow with the corpus: a sort-merge join at every size, never a broadcast.
    kept = stored(kept, "kept-documents").hint("merge")
    if rows.groupBy("doc_id").count().filter("doc_id is null or count > 1").isEmpty():
        return docs.join(kept, docs[id_col] == kept["_kept_id"], "left_semi").toDF(*names)
    # An id does not tell these rows apart; a fingerprint belongs to one group only.
    marked = with_fingerprints(docs, words, text_col, to="_fingerprint")
    marked = marked.join(kept, marked["_fingerprint"] == kept["_kept_fingerprint"])
    marked = marked.filter(F.col(id_col).eqNullSafe(F.col("_kept_id")))
    return marked.dropDuplicates(["_fingerprint"]).select(*docs.columns).toDF(*names)


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose three-word-shingle fingerprints are linked by at most three bits."""
    return group_near_copies(read_table(spark, source_dir, "documents"), words=3, distance=3)
