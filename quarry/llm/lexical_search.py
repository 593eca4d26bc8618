"""Ranked lexical search over bit-sliced Bloom signatures.

The index holds blocks of documents with about as many terms each. A block is a table of bits with a column per
document and a row per Bloom slot, so the documents that may hold a term are the bits that its rows have in common.
Terms that occur more than once are entered once more for each step of FREQUENCIES that they reach. Such bits can be
set by chance, but are never missing: summed with the weights of an item's terms they give each document an upper
bound of its score. The best bounds are scored exactly first; every document whose bound reaches the last place of
those is then scored exactly as well. No other document can be among the best.

A term is a run of digits, letters or non-ASCII characters; A-Z count as a-z. A term's weight falls with the number of
documents that hold it; its occurrences count less the more there are, and less in longer documents.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from quarry.llm.storage import read_table, stored
from quarry.llm.words import split_words, text_chunks, translated
from quarry.operators.joins import join_side_table

TOP = 10
#: Steps of a term's occurrences in a document that the index tells apart.
FREQUENCIES = (1, 2, 3, 4, 6, 9, 14, 22, 40)
#: Rows of a block that each entry sets, and rows for each entry of its largest document.
ENTRY_ROWS = 3
SPARSITY = 16
#: A block has at most this many rows, and this many bits in all.
MAX_ROWS = 1 << 21
BLOCK_BITS = 1 << 23
#: Items that are looked up in a block together, and groups of them that are sent to the executors at once.
GROUP_ITEMS = 64
GROUPS_AT_ONCE = 64

_FOLD = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(256))
_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms_of(text: Column) -> Column:
    """All terms of a text in order; null has none."""
    folded = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(folded, F.lit(_TERM), 0)


def _rows(terms: np.ndarray, step: int, n_rows: int) -> np.ndarray:
    """The rows of a block for terms, given as 64-bit hashes, that reach a step of frequency."""
    mixed = (terms ^ np.uint64(step * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(29)
    shifts = np.arange(ENTRY_ROWS, dtype=np.uint64) * np.uint64(64 // ENTRY_ROWS)
    return (mixed[:, None] >> shifts & np.uint64(n_rows - 1)).astype(np.int64)


def _entries(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of each text as (text, hash, occurrences), sorted by text, and all terms with repeats per text."""
    flat, offsets = split_words(translated(texts, _FOLD))
    coded = flat.dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(term, 42) for term in coded.dictionary.cast(pa.binary()).to_pylist()], np.uint64)
    lengths = np.diff(offsets)
    n_hashes = max(1, len(hashes))
    pairs = np.repeat(np.arange(len(lengths)), lengths) * n_hashes + coded.indices.to_numpy()
    pairs, counts = np.unique(pairs, return_counts=True)
    return pairs // n_hashes, hashes[pairs % n_hashes] if len(hashes) else hashes, counts, lengths


class _Block:
    """Documents of one size on their way into a block."""

    def __init__(self, n_rows: int):
        self.n_rows = n_rows
        self.columns: list[tuple[np.ndarray, np.ndarray]] = []
        self.rows: list[pa.RecordBatch] = []

    def add(self, row: pa.RecordBatch, terms: np.ndarray, counts: np.ndarray) -> bool:
        """Whether the block is full with this document."""
        self.columns.append((terms, counts))
        self.rows.append(row)
        return len(self.rows) * self.n_rows >= BLOCK_BITS

    def batch(self) -> pa.RecordBatch:
        bits = np.zeros((self.n_rows, -(-len(self.rows) // 8) * 8), np.uint8)
        terms, counts = (np.concatenate(part) for part in zip(*self.columns, strict=True))
        column = np.repeat(np.arange(len(self.rows)), [len(terms) for terms, _ in self.columns])
        for step, least in enumerate(FREQUENCIES):
            some = counts >= least
            bits[_rows(terms[some], step, self.n_rows), column[some][:, None]] = 1
        table = pa.Table.from_batches(self.rows).combine_chunks()
        lists = [pa.ListArray.from_arrays([0, table.num_rows], c.combine_chunks()) for c in table.columns]
        rows = pa.array([np.packbits(bits, axis=1).tobytes()], pa.binary())
        return pa.RecordBatch.from_arrays([*lists, rows], names=["ids", "texts", "n_terms", "bits"])


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks: dict[int, _Block] = {}
    for batch in batches:
        for chunk in text_chunks(batch.column(2)):
            part = batch.slice(*chunk)
            text, terms, counts, lengths = _entries(part.column(2))
            entries = np.searchsorted(FREQUENCIES, counts, side="right")
            first = np.searchsorted(text, np.arange(len(lengths) + 1))
            size = np.diff(np.r_[0, np.cumsum(entries)][first])
            known = pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(lengths, pa.int64())], names=["id", "text", "n"])
            # Copied, so that a document on its way into a block does not keep its whole batch in memory.
            known = known.take(pa.array(np.arange(len(lengths))))
            for at in np.flatnonzero(size):
                n_rows = min(MAX_ROWS, SPARSITY << int(size[at] - 1).bit_length())
                block = blocks.setdefault(n_rows, _Block(n_rows))
                span = slice(first[at], first[at + 1])
                if block.add(known.slice(at, 1), terms[span], counts[span]):
                    yield blocks.pop(n_rows).batch()
    for block in blocks.values():
        yield block.batch()


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Blocks of documents with their signatures: ids, texts (digests), n_terms, bits.

    Documents without terms, null and empty texts among them, are left out.
    """
    id_type = docs.schema[id_col].dataType
    schema = StructType.fromDDL("texts array<binary>, n_terms array<long>, bits binary")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.unhex(F.md5(text)).alias("digest"), text.alias("text"))
    return rows.mapInArrow(_indexed, StructType([StructField("ids", ArrayType(id_type)), *schema.fields]))


def _length_factors(n_terms: np.ndarray, n_docs: int, all_terms: int) -> np.ndarray:
    """How a document's length counts against its terms, in per cent of the mean length's."""
    return np.array([25 + 75 * n * n_docs // all_terms for n in n_terms.tolist()], np.int64)


def score_bounds(bits: np.ndarray, n_terms: np.ndarray, factors: np.ndarray, items: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Upper bounds of the scores of a block's documents for items, given as (hashes of terms, weights)."""
    terms, place = np.unique(np.concatenate([terms for terms, _ in items]), return_inverse=True)
    ends = np.cumsum([len(terms) for terms, _ in items])
    bounds = np.zeros((len(items), len(n_terms)))
    present, before = None, 0
    for step, _ in enumerate(FREQUENCIES):
        rows = _rows(terms, step, len(bits))
        some = np.bitwise_and.reduce(bits[rows], axis=1)
        present = some if present is None else present & some
        if not present.any():
            break
        most = FREQUENCIES[step + 1] - 1 if step + 1 < len(FREQUENCIES) else np.iinfo(np.int32).max
        occurrences = np.minimum(n_terms, most)
        value = 1_000_000_000 * occurrences // (1000 * occurrences + 8 * factors)
        unpacked = np.unpackbits(present, axis=1, count=len(n_terms)).astype(np.float64)
        live = present.any(axis=1)
        for at, (end, (_, weights)) in enumerate(zip(ends, items, strict=True)):
            own = place[end - len(weights) : end]
            alive = live[own]
            if alive.any():
                bounds[at] += (weights[alive] @ unpacked[own[alive]]) * (value - before)
        before = value
    return bounds


def _bounded(n_docs: int, all_terms: int, top: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each block: an item's documents whose bounds reach its least score, or the best ones if it has none yet."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                ids, texts, n_terms = (batch.column(c)[at].values for c in ("ids", "texts", "n_terms"))
                lengths = n_terms.to_numpy()
                bits = np.frombuffer(batch.column("bits")[at].as_buffer(), np.uint8).reshape(-1, -(-len(ids) // 8))
                items = batch.column("items")[at].as_py()
                terms = [(np.array(i["terms"], np.int64).view(np.uint64), np.array(i["weights"], np.float64)) for i in items]
                bounds = score_bounds(bits, lengths, _length_factors(lengths, n_docs, all_terms), terms)
                least = np.array([i["least"] or 1 for i in items], np.float64)
                for row, item in enumerate(items):
                    if top and len(ids) > top:
                        least[row] = max(1, np.partition(bounds[row], -top)[-top])
                item, doc = np.nonzero(bounds >= least[:, None])
                keys = np.array([i["item"] for i in items], np.int64)[item]
                doc = pa.array(doc)
                found = [pa.array(keys), ids.take(doc), texts.take(doc), n_terms.take(doc), pa.array(bounds[item, doc].astype(np.int64))]
                yield pa.RecordBatch.from_arrays(found, names=["item", "id", "digest", "n_terms", "bound"])

    return search


def _candidates(index: DataFrame, terms: DataFrame, least: DataFrame | None, totals: tuple[int, int], top: int | None) -> DataFrame:
    """(item, id, digest, n_terms, bound) of the documents that may be among an item's best."""
    items = terms.groupBy("item").agg(F.collect_list(F.struct(F.xxhash64("term").alias("term"), "weight")).alias("t"))
    items = items.join(least, "item", "left") if least is not None else items.withColumn("least", F.lit(None).cast("long"))
    n_groups = -(-items.count() // GROUP_ITEMS)
    entry = F.struct("item", "least", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights"))
    groups = items.groupBy(F.pmod(F.xxhash64("item"), F.lit(max(1, n_groups))).cast("int").alias("g")).agg(F.collect_list(entry).alias("items"))
    groups = stored(groups, "search-items")
    found = None
    schema = StructType([StructField("item", LongType()), StructField("id", index.schema["ids"].dataType.elementType)])
    schema = StructType([*schema.fields, *StructType.fromDDL("digest binary, n_terms long, bound long").fields])
    for first in range(0, max(1, n_groups), GROUPS_AT_ONCE):
        some = groups.where(F.col("g").between(first, first + GROUPS_AT_ONCE - 1))
        blocks = index.withColumn("g", F.explode(F.sequence(F.lit(first), F.lit(min(n_groups, first + GROUPS_AT_ONCE) - 1 if n_groups else 0))))
        part = join_side_table(blocks, some, ["g"]).mapInArrow(_bounded(*totals, top), schema)
        found = part if found is None else found.unionByName(part)
    return found


def _first(scores: DataFrame, by: list[Column], n: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("item").orderBy(*by))
    return scores.withColumn("rank", place).where(F.col("rank") <= n)


def _exact(candidates: DataFrame, docs: DataFrame, terms: DataFrame, totals: tuple[int, int]) -> DataFrame:
    """The candidates with their scores, from the documents' texts; each distinct text is read once."""
    n_docs, all_terms = totals
    digests = candidates.select("digest").distinct()
    texts = join_side_table(docs, digests, ["digest"]).groupBy("digest").agg(F.any_value("text").alias("text"))
    counts = texts.select("digest", F.explode(terms_of(F.col("text"))).alias("term")).groupBy("digest", "term").agg(F.count("*").alias("tf"))
    pairs = candidates.select("item", "digest", "n_terms").distinct().join(terms, "item")
    factor = F.expr(f"25 + cast(75 * cast(n_terms as decimal(19,0)) * {n_docs} div {all_terms} as bigint)")
    scores = (
        pairs.join(counts, ["digest", "term"])
        .withColumn("factor", factor)
        .groupBy("item", "digest")
        .agg(F.sum(F.expr("weight * (1000000000 * tf div (1000 * tf + 8 * factor))")).alias("score"))
    )
    return candidates.join(scores, ["item", "digest"]).where(F.col("score") > 0)


def search(
    docs: DataFrame,
    items: DataFrame,
    top: int = TOP,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The ``top`` best documents of each item: item_col, rank (from 1), id_col, score.

    Equal scores are ordered by id. Documents that share no telling term with an item are not listed, so an item
    may have fewer results, or none if it has no terms. Every row is a document, and every row of ``items`` is an item
    of its own: repeated rows are ranked side by side, and rows without an id are ranked like others (a null id
    comes first among equals). Other columns are ignored.
    """
    texts = docs.select(F.unhex(F.md5(F.coalesce(F.col(text_col), F.lit("")))).alias("digest"), F.col(text_col).alias("text"))
    index = stored(build_index(docs, id_col, text_col), "search-index")
    sizes = index.select(F.explode("n_terms").alias("n")).agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
    totals = (sizes.docs, sizes.terms or 1)

    items = stored(items.select(F.monotonically_increasing_id().alias("item"), F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")), "search-queries")
    terms = stored(items.select("item", F.explode(terms_of(F.col("text"))).alias("term")).groupBy("item", "term").agg(F.count("*").alias("n")), "search-terms")
    held = docs.select(F.explode(F.array_distinct(terms_of(F.col(text_col)))).alias("term"))
    holders = join_side_table(held, terms.select("term").distinct(), ["term"]).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * totals[0] + 2) / (2 * F.col("df") + 1))).cast("long")
    weighted = terms.join(holders, "term").select("item", "term", (F.col("n") * weight).alias("weight")).where(F.col("weight") > 0)
    weighted = stored(weighted, "search-weights")

    by_score = [F.desc("score"), F.asc("id")]
    bounds = _candidates(index, weighted, None, totals, 3 * top)
    likely = stored(_first(bounds, [F.desc("bound"), F.asc("id")], 3 * top).drop("rank"), "search-likely")
    last = _first(_exact(likely, texts, weighted, totals), by_score, top).where(F.col("rank") == top)
    possible = stored(_candidates(index, weighted, last.select("item", F.col("score").alias("least")), totals, None), "search-possible")
    best = _first(_exact(possible, texts, weighted, totals), by_score, top)
    return best.join(items.select("item", "item_id"), "item").select(
        F.col("item_id").alias(item_col), F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_col), "score"
    )


def ranked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return search(docs, read_table(spark, source_dir, "benchmark"))
