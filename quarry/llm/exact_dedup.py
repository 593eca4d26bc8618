"""Exact deduplication: every distinct text gets one owner, the row with the smallest id.

Texts are equal when they are the same after each run of ASCII white space became one space. The
texts are dealt out by length and digest and inserted in full into Patricia tries, whose terminal
nodes keep the smallest id. Each map task first merges its own copies, so a text that a third of all
rows share reaches the shuffle once per task, not once per row.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.patricia import Owner, OwnerTrie, SpillingTrie
from quarry.llm.storage import numbered, read_table, stored

DIGEST_BYTES = 32
COMBINE_BYTES = 32 << 20
SPILL_BYTES = 128 << 20

_ENTRIES = "n_bytes long, digest binary, body binary, keep_id long, ties long, copies long"
_OWNERS = "digest binary, keep_id long, ties long, copies long"


def normalised(text: Column) -> Column:
    """The text that is compared: white-space runs as one space, null as empty."""
    return F.coalesce(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "), F.lit(""))


def _merge_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry for each distinct text that the task holds at a time."""
    trie = OwnerTrie()
    for batch in batches:
        for doc_id, digest, body in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            trie.insert(digest + body, Owner(doc_id, 1, 1))
            if trie.held > COMBINE_BYTES:
                yield from _entries(trie)
    yield from _entries(trie)


def _entries(trie: OwnerTrie) -> Iterator[pa.RecordBatch]:
    for first in list(trie.root.children):
        rows = list(trie.pop(first))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([len(key) - DIGEST_BYTES for key, _ in rows], pa.int64()),
                pa.array([key[:DIGEST_BYTES] for key, _ in rows], pa.binary()),
                pa.array([key[DIGEST_BYTES:] for key, _ in rows], pa.binary()),
                *(pa.array([owner[i] for _, owner in rows], pa.int64()) for i in range(3)),
            ],
            names=["n_bytes", "digest", "body", "keep_id", "ties", "copies"],
        )


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The owner of each distinct text in a partition that holds all entries of its texts."""
    trie = SpillingTrie(SPILL_BYTES)
    for batch in batches:
        columns = (batch.column(name).to_pylist() for name in ("digest", "body", "keep_id", "ties", "copies"))
        for digest, body, *owner in zip(*columns, strict=True):
            trie.insert(digest + body, Owner(*owner))
    rows: list[tuple] = []
    last = None
    for key, owner in trie.drain():
        digest = key[:DIGEST_BYTES]
        if digest == last:
            raise ValueError(f"two different texts share the digest {digest.hex()}")
        last = digest
        rows.append((digest, *owner))
        if len(rows) == 10_000:
            yield _owner_batch(rows)
            rows = []
    yield _owner_batch(rows)


def _owner_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays(
        [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)],
        names=["digest", "keep_id", "ties", "copies"],
    )


def text_owners(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per distinct text: digest, keep_id (smallest id), ties (rows with that id), copies."""
    body = normalised(docs[text_col])
    rows = docs.select(
        docs[id_col].cast("long").alias("doc_id"),
        F.unhex(F.sha2(body, 256)).alias("digest"),
        body.cast("binary").alias("body"),
    )
    entries = rows.mapInArrow(_merge_in_task, _ENTRIES)
    return entries.repartition("n_bytes", "digest").mapInArrow(_own, _OWNERS)


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256 (of the compared text).

    Rows without an id are kept only if no copy has one. Rows that repeat both id and text are the
    same document and are marked alike. An empty table gives an empty result.
    """
    owners = text_owners(docs, id_col, text_col)
    rows = docs.select(
        docs[id_col].alias("doc_id"), F.unhex(F.sha2(normalised(docs[text_col]), 256)).alias("digest")
    )
    return rows.join(owners, "digest").select(
        "doc_id",
        "keep_id",
        F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each distinct text: the one with the smallest id, all columns kept.

    Null and empty texts are one text. A text whose rows have no id keeps one of them, as does one whose smallest id
    is repeated.
    """
    names, key = docs.columns, "_text_digest"
    docs, id_col, text_col = numbered(docs, id_col, text_col)
    owners = stored(text_owners(docs, id_col, text_col), "text-owners")
    owners = owners.select(F.col("digest").alias(key), F.col("keep_id").alias("_keep_id"), F.col("ties").alias("_ties"))
    marked = docs.withColumn(key, F.unhex(F.sha2(normalised(docs[text_col]), 256))).join(owners, key)
    marked = marked.filter(F.col(id_col).eqNullSafe(F.col("_keep_id")))
    if owners.filter("_ties > 1").isEmpty():
        return marked.select(*docs.columns).toDF(*names)
    repeated = marked.filter("_ties > 1").dropDuplicates([key])
    return marked.filter("_ties = 1").unionByName(repeated).select(*docs.columns).toDF(*names)


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents are exact copies, and which row of each group stays."""
    return mark_copies(read_table(spark, source_dir, "documents"))
