"""Cross-entropy difference: how much more a text resembles a target corpus than the corpus at large.

Two bigram models, one of the target documents and one of all documents, give each word's chance after the word
before it. They count every word and pair by itself; nothing is left out or merged, whatever the size of the corpus.
Both know the words of the whole corpus, and counts of the larger one are scaled to the size of the target, so both
models smooth alike. (Moore and Lewis, "Intelligent
Selection of Language Model Training Data", 2010.)

The counts stay spread over the cluster. Documents are dealt out to blocks of bounded size; each block sends
the counts of its distinct n-grams to the parts that own them, and gets the sums over all blocks back in the
same order. Blocks and parts grow in number with the corpus, not in size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import read_table

#: Text in one block of documents, in bytes.
BLOCK_BYTES = 16 << 20
#: How often a word must have been seen before what followed it counts as much as how frequent each word is.
PRIOR = 2.0

_WORDS_AT_ONCE = 1 << 20
_MARK = 1  # stands before and behind each text
_SPREAD = np.uint64(0x9E3779B97F4A7C15)  # 2**64 over the golden ratio, for multiplicative hashing
_PAIR = np.uint64(1)  # the lowest bit of an n-gram's number: set for pairs, clear for words
_LARGE = 255  # counts from here on do not fit a byte and are sent apart

_COUNTS = "block int, part int, seen binary, seen_large binary, target binary, target_large binary"
_REQUESTS = f"{_COUNTS}, ngrams binary"
_TOTALS = ("n_words", "n_target_words", "distinct_words")
_ANSWERS = ", ".join([_COUNTS, *(f"{name} long" for name in _TOTALS)])


def _portions(texts: pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Word hashes of consecutive texts, with a mark before each text and behind the last."""
    held: list[int] = []
    for text in texts:
        held.append(_MARK)
        words = (text.as_py() or "").encode("utf-8", "surrogatepass").lower().split()
        held += map(xxhash.xxh64_intdigest, words)
        if len(held) > _WORDS_AT_ONCE:
            yield np.array(held, np.uint64)
            held = []
    yield np.array([*held, _MARK], np.uint64)


def _ngrams(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all words, then of the pairs that end at them; and for each word, which text it is from.

    The mark behind a text is its last word, so a model also knows where texts end.
    """
    hashes = np.concatenate(list(_portions(texts)))
    pairs = (hashes[:-1] * _SPREAD + hashes[1:]) | _PAIR
    return np.concatenate([hashes[1:] & ~_PAIR, pairs]), np.cumsum(hashes[:-1] == _MARK) - 1


def _cells(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """``values`` cut at ``edges`` into binary cells."""
    offsets = (edges * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def _values(cells: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(cells.to_pylist()), kind)


def _count_cells(name: str, counts: np.ndarray, edges: np.ndarray) -> dict[str, pa.Array]:
    """Counts in a byte each; the few that need more follow in a column of their own."""
    large = counts >= _LARGE
    before = np.concatenate([[0], np.cumsum(large)])
    small = np.minimum(counts, _LARGE).astype(np.uint8)
    return {name: _cells(small, edges), f"{name}_large": _cells(counts[large], before[edges])}


def _counts(table: pa.Table, name: str) -> np.ndarray:
    counts = _values(table[name], np.uint8).astype(np.int64)
    counts[counts == _LARGE] = _values(table[f"{name}_large"], np.int64)
    return counts


def _documents(rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The documents of a block, and which of them are in the target."""
    docs, marks = rows.filter(pc.invert(rows["is_mark"])), rows.filter(rows["is_mark"])
    return docs, pc.is_in(docs["doc_id"], value_set=marks["doc_id"].combine_chunks()).to_numpy()


def _request(n_parts: int):
    """The n-grams of a block and their counts in it, a row for each part."""
    bounds = np.array([(part << 64) // n_parts for part in range(1, n_parts)], np.uint64)

    def request(rows: pa.Table) -> pa.Table:
        docs, in_target = _documents(rows)
        ngrams, text_of = _ngrams(docs["text"])
        distinct, seen = np.unique(ngrams, return_counts=True)
        found, n = np.unique(ngrams[np.tile(in_target[text_of], 2)], return_counts=True)
        target = np.zeros(len(distinct), np.int64)
        target[np.searchsorted(distinct, found)] = n
        edges = np.concatenate([[0], np.searchsorted(distinct, bounds), [len(distinct)]])
        return pa.table(
            {
                "block": pa.array(np.full(n_parts, rows["block"][0].as_py(), np.int32)),
                "part": pa.array(np.arange(n_parts, dtype=np.int32)),
                **_count_cells("seen", seen, edges),
                **_count_cells("target", target, edges),
                "ngrams": _cells(distinct, edges),
            }
        )

    return request


def _answer(requests: pa.Table) -> pa.Table:
    """The sums over all blocks for the n-grams of one part, to each block in the order it asked."""
    edges = np.concatenate([[0], np.cumsum(pc.binary_length(requests["ngrams"]).to_numpy() // 8)])
    distinct, at = np.unique(_values(requests["ngrams"], np.uint64), return_inverse=True)
    seen, target = (
        np.bincount(at, _counts(requests, name), len(distinct)).astype(np.int64) for name in ("seen", "target")
    )
    words = distinct & _PAIR == 0
    totals = (seen[words].sum(), target[words].sum(), words.sum())
    return pa.table(
        {
            "block": requests["block"],
            "part": requests["part"],
            **_count_cells("seen", seen[at], edges),
            **_count_cells("target", target[at], edges),
            **{name: pa.array(np.full(len(requests), n, np.int64)) for name, n in zip(_TOTALS, totals, strict=True)},
        }
    )


def chance(pair, word, before, total, vocabulary):
    """Chance of a word after another one, from counts of the pair, the word, the one before it and all words.

    Over all words of the vocabulary the chances after one word sum to one.
    """
    return (pair + PRIOR * (word + 1) / (total + vocabulary)) / (before + PRIOR)


def _in_text(ngrams: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """For each n-gram, how often its text has it."""
    _, at, n = np.unique(text_of * (ngrams.max(initial=0) + 1) + ngrams, return_inverse=True, return_counts=True)
    return n[at]


def _score(rows: pa.Table, answers: pa.Table) -> pa.Table:
    """Losses of a block's documents in nats per word, the end of the text included; null without words.

    Both leave out the document's own counts, else the models would know it by heart.
    """
    docs, in_target = _documents(rows)
    ngrams, text_of = _ngrams(docs["text"])
    distinct, at = np.unique(ngrams, return_inverse=True)
    answers = answers.sort_by("part")
    seen, target = _counts(answers, "seen"), _counts(answers, "target")
    if len(seen) != len(distinct):
        raise ValueError("the documents changed while they were scored")
    n_words, n_target_words, vocabulary = (pc.sum(answers[name]).as_py() or 0 for name in _TOTALS)

    words, pairs = np.split(at, 2)
    own_words, own_pairs = _in_text(words, text_of), _in_text(pairs, text_of)
    length = np.bincount(text_of, minlength=len(docs))
    # Before the first word of a text stands the mark that also ends it.
    before, ends = np.arange(len(words)) - 1, np.cumsum(length) - 1
    before[ends - length + 1] = ends

    def loss(counts: np.ndarray, is_counted: np.ndarray, scale: np.ndarray, total: np.ndarray) -> np.ndarray:
        counted, scale = is_counted[text_of], scale[text_of]
        word = (counts[words] - own_words * counted) * scale
        pair = (counts[pairs] - own_pairs * counted) * scale
        chances = chance(pair, word, word[before], total[text_of], vocabulary)
        return -np.bincount(text_of, np.log(chances), len(docs)) / length

    n_target, n_others = n_target_words - length * in_target, n_words - length
    scale = n_target / np.maximum(1, n_others)
    target_loss = loss(target, in_target, np.ones(len(docs)), n_target)
    background_loss = loss(seen, np.ones(len(docs), bool), scale, n_others * scale)
    losses = {
        "target_loss": target_loss,
        "background_loss": background_loss,
        "loss_difference": target_loss - background_loss,
    }
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_words": pa.array(length.astype(np.int64) - 1),
            **{name: pa.array(values, mask=length == 1) for name, values in losses.items()},
        }
    )


def score_against_target(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """One row per document (doc_id, text): n_words, target_loss, background_loss and loss_difference.

    ``targets`` has the ids (doc_id) of the target documents. A lower difference is closer to them.
    """
    spark = docs.sparkSession
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_bytes // BLOCK_BYTES))
    kind = docs.schema["doc_id"].dataType

    marks = targets.select(F.col("doc_id").cast(kind).alias("doc_id")).filter("doc_id is not null").distinct()
    rows = docs.select("doc_id", "text", F.lit(False).alias("is_mark")).unionByName(
        marks.select("doc_id", F.lit(None).cast("string").alias("text"), F.lit(True).alias("is_mark"))
    )
    # A document meets the mark of its id in one block; documents without an id are dealt out by their text.
    key = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    rows = rows.withColumn("block", F.pmod(key, F.lit(n_blocks)).cast("int"))
    requests = rows.groupBy("block").applyInArrow(_request(n_blocks), _REQUESTS)
    answers = requests.groupBy("part").applyInArrow(_answer, _ANSWERS)
    return (
        rows.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(
            _score,
            f"doc_id {kind.simpleString()}, n_words long, target_loss double, background_loss double, "
            "loss_difference double",
        )
    )


def target_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How close every document is to those labelled as good."""
    good = read_table(spark, source_dir, "labels").filter("quality = 1")
    return score_against_target(read_table(spark, source_dir, "documents"), good)
