"""Benchmark decontamination: find test questions and answers inside training documents.

A word is a run of digits, letters or non-ASCII characters; A-Z count as a-z. Every run of 13
consecutive words of a benchmark item (or the whole item if it is shorter) goes into one Aho-Corasick
automaton; a large benchmark takes several, each of which scans many documents before the next is built.
What matches is mapped back to the original text.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import numbered, read_table

WINDOW_WORDS = 13
#: Text of all windows in one automaton, in bytes, each of which takes some 32 bytes of memory. A larger
#: benchmark takes several automata, one in memory at a time.
BLOCK_BYTES = 4 << 20
#: Characters of documents that are held while one automaton after the other scans them.
HELD_CHARS = 32 << 20

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: How each UTF-8 byte is compared: A-Z as a-z, other ASCII outside of words as a space.
_FOLD = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(256))

_FOUND = "n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>"


def folded_words(text: str | None) -> list[bytes]:
    """The words of a text as they are compared."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


def _joined(words: list[bytes]) -> str:
    """Words between single spaces, a character for each byte."""
    return f" {b' '.join(words).decode('latin-1')} "


class Matcher:
    """The windows of some benchmark items, given as (item_id, text), in one automaton."""

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        self.ids: list[set[str]] = []
        self.lengths: list[int] = []
        self.automaton = ahocorasick.Automaton()
        for item_id, text in items:
            words = folded_words(text)
            for at in range(max(1, len(words) - window + 1) if words else 0):
                part = words[at : at + window]
                number = self.automaton.get(key := _joined(part), None)
                if number is None:
                    number = len(self.ids)
                    self.automaton.add_word(key, number)
                    self.ids.append(set())
                    self.lengths.append(len(part))
                self.ids[number].add(item_id)
        self.automaton.make_automaton()

    def find(self, text: str) -> tuple[np.ndarray, np.ndarray, set[str]] | None:
        """First word of each window found in joined words, the word behind it, and the items found."""
        found = [(end, number) for end, number in self.automaton.iter(text)] if self.ids else []
        if not found:
            return None
        word_ends = np.flatnonzero(np.frombuffer(text.encode("latin-1"), np.uint8) == 0x20)[1:]
        behind = np.searchsorted(word_ends, np.fromiter((end for end, _ in found), np.int64, len(found))) + 1
        numbers = np.fromiter((number for _, number in found), np.int64, len(found))
        items = set().union(*(self.ids[number] for number in np.unique(numbers)))
        return behind - np.asarray(self.lengths)[numbers], behind, items


def _spans(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Runs of hit words as code points of the original text."""
    spans: list[dict[str, int]] = []
    before = False
    for word, now in zip(_WORD.finditer(text), hit, strict=True):
        if now and before:
            spans[-1]["end"] = word.end()
        elif now:
            spans.append({"start": word.start(), "end": word.end()})
        before = now
    return spans


def find_items(
    texts: list[str | None], matchers: Iterable[Matcher]
) -> list[tuple[int, int, list[str], list[dict[str, int]]]]:
    """Words, words inside any matching window, items found, and the matching spans of each text.

    Each matcher scans all texts before the next one is asked for.
    """
    joined, n_words = [], []
    for text in texts:
        words = folded_words(text)
        joined.append(_joined(words))
        n_words.append(len(words))
    hits: dict[int, np.ndarray] = {}
    items: dict[int, set[str]] = {}
    for matcher in matchers:
        for at, text in enumerate(joined):
            if found := matcher.find(text):
                first, behind, ids = found
                hit = hits.setdefault(at, np.zeros(n_words[at] + 1, np.int64))
                np.add.at(hit, first, 1)
                np.add.at(hit, behind, -1)
                items.setdefault(at, set()).update(ids)
        del matcher  # before the next one is built
    rows = []
    for at, n in enumerate(n_words):
        if at in hits:
            inside = np.cumsum(hits[at])[:-1] > 0
            rows.append((n, int(inside.sum()), sorted(items[at]), _spans(texts[at], inside)))
        else:
            rows.append((n, 0, [], []))
    return rows


_matcher_in_use: dict[str, Matcher] = {}


def _matcher(name: str, items: Broadcast, window: int) -> Matcher:
    """A worker's automaton for a block of items; the one before it is let go."""
    if name not in _matcher_in_use:
        _matcher_in_use.clear()
        _matcher_in_use[name] = Matcher(items.value, window)
    return _matcher_in_use[name]


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, window: int) -> list[tuple[str, Broadcast]]:
    """The benchmark as broadcast blocks for automata of bounded size, read one row at a time.

    An item may go on in the next block; no window is cut.
    """
    def share(rows):
        return uuid.uuid4().hex, benchmark.sparkSession.sparkContext.broadcast(rows)

    def part(words):
        return b" ".join(words).decode("utf-8", "surrogatepass")

    blocks, rows, size = [], [], 0
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")), F.col(text_col))
    for item_id, text in items.toLocalIterator():
        words, start = folded_words(text), 0
        n_windows = max(1, len(words) - window + 1) if words else 0
        for at in range(n_windows):
            size += sum(map(len, words[at : at + window])) + window + 1
            if size > BLOCK_BYTES:
                blocks.append(share([*rows, (item_id, part(words[start : at + window]))]))
                rows, size, start = [], 0, at + 1
        if start < n_windows:
            rows.append((item_id, part(words[start:])))
    return [*blocks, share(rows)] if rows else blocks


def _scan(batches: Iterator[pd.Series], blocks: list[tuple[str, Broadcast]], window: int) -> Iterator[pd.DataFrame]:
    """What is found in the texts of a task; with several blocks, many texts are held for each of them."""
    def found(texts: list[str | None]) -> pd.DataFrame:
        if len(blocks) > 1:
            rows = find_items(texts, (_matcher(*block, window) for block in blocks))
        else:
            matchers = [_matcher(*block, window) for block in blocks]
            rows = [row for text in texts for row in find_items([text], matchers)]
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "spans"])

    held, size = [], 0
    for texts in batches:
        for text in texts:
            held.append(text)
            size += len(text or "")
            if size >= HELD_CHARS:
                yield found(held)
                held, size = [], 0
        if held and len(blocks) <= 1:
            yield found(held)
            held, size = [], 0
    if held:
        yield found(held)


def with_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    to: str = "hits",
) -> DataFrame:
    """``docs`` with a struct column: n_words, n_hit, items (ids found, sorted), spans (start, end).

    Null and empty texts have no words and match nothing; items without words are never found. Items
    without an id are reported as the empty string.
    """
    blocks = _blocks(benchmark, item_col, item_text_col, window)

    @F.pandas_udf(_FOUND)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        yield from _scan(batches, blocks, window)

    return docs.withColumn(to, scan(docs[text_col]))


def is_contaminated(hits: Column, least_share: float = 0.05) -> Column:
    """Whether at least this share of a document's words, and at least one, is benchmark text."""
    return (hits["n_hit"] > 0) & (hits["n_hit"] >= hits["n_words"] * F.lit(least_share).cast("decimal(10,9)"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold benchmark text; all columns kept."""
    rows, text = numbered(docs, "text")
    clean = with_benchmark_hits(rows, benchmark, text_col=text).filter(~is_contaminated(F.col("hits")))
    return clean.select(*rows.columns).toDF(*docs.columns)


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document is benchmark text, from which items, and where."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    hits = F.col("hits")
    return with_benchmark_hits(docs, read_table(spark, source_dir, "benchmark")).select(
        "doc_id",
        hits["n_words"].alias("n_words"),
        hits["n_hit"].alias("n_hit"),
        F.size(hits["items"]).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", hits["items"]), 256).alias("items_sha256"),
        is_contaminated(hits).alias("contaminated"),
        hits["spans"].alias("spans"),
    )
