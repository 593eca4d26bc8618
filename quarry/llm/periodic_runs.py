"""Periodic runs: stretches of words that repeat a shorter sequence three times or more.

A run is found by its own repetition. For each scale of periods every window of words is represented by the
smallest hash of the word sequences that begin in it. Inside a run the windows repeat at the distance of the
period, and so do their minima; two equal minima at such a distance are a seed, which is extended word by word as
far as the period holds. Scales follow each other closely enough that each run has a seed. Periods that are too
short for windows are found by comparing every word with the one a few places on.

Texts are worked on many at a time as one sequence of numbered words, with a separator after each text that equals
nothing else, the longest texts first: long periods then concern only the beginning of the sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import split_words, text_chunks

#: A run has at least this many words and repeats its period at least this many times.
LEAST_WORDS = 24
LEAST_REPEATS = 3
#: Periods up to this one are found by direct comparison.
DIRECT_PERIODS = 16

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = "runs array<struct<start:long,length:long,period:long>>, collapsed string"


def least_length(period: int) -> int:
    """How many words a run of this period has at least."""
    return max(LEAST_WORDS, LEAST_REPEATS * period)


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of each pair."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def direct_runs(words: np.ndarray, period: int) -> np.ndarray:
    """Maximal runs of one short period as rows (start, length, period).

    Every run holds eight neighbouring words, beginning at a multiple of eight, that equal those a period later.
    """
    n = len(words) - period
    if n < 8:
        return np.empty((0, 3), np.int64)
    equal = np.zeros((n // 8 + 3) * 8, bool)
    equal[8 : 8 + n] = words[:-period] == words[period:]
    eights = equal.reshape(-1, 8)
    whole = np.flatnonzero(equal.view(np.uint64) == np.uint64(0x0101010101010101))
    if not len(whole):
        return np.empty((0, 3), np.int64)
    breaks = np.flatnonzero(np.diff(whole) != 1)
    first, last = whole[np.r_[0, breaks + 1]], whole[np.r_[breaks, len(whole) - 1]]
    start = first * 8 - 8 - np.argmin(eights[first - 1][:, ::-1], axis=1)
    end = last * 8 + np.argmin(eights[last + 1], axis=1)
    length = end - start + period
    found = np.stack([start, length, np.full(len(start), period)], axis=1)
    return found[length >= least_length(period)]


def _minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest hash of each window; of equal ones the first."""
    bits = len(hashes).bit_length()
    least = hashes >> np.uint64(bits) << np.uint64(bits) | np.arange(len(hashes), dtype=np.uint64)
    size = 1
    while size * 2 <= window:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < window:
        least = np.minimum(least[: size - window], least[window - size :])
    places = (least & np.uint64((1 << bits) - 1)).astype(np.int64)
    return places[np.r_[True, places[1:] != places[:-1]]]


def _seeds(hashes: np.ndarray, window: int, shortest: int, longest: int) -> np.ndarray:
    """Rows (period, place) of neighbouring equal minimizers at a distance from shortest to longest."""
    places = _minimizers(hashes, window)
    values = hashes[places]
    order = np.argsort(values, kind="stable")
    places, values = places[order], values[order]
    distance = np.diff(places)
    seed = (values[1:] == values[:-1]) & (distance >= shortest) & (distance <= longest)
    seeds = np.stack([distance[seed], places[:-1][seed]], axis=1)
    return seeds[np.lexsort((seeds[:, 1], seeds[:, 0]))]


def _agreement(left: np.ndarray, right: np.ndarray) -> int:
    """How many first words of two sequences are equal."""
    n, at, step = min(len(left), len(right)), 0, 64
    while at < n:
        differ = left[at : min(n, at + step)] != right[at : min(n, at + step)]
        if differ.any():
            return at + int(differ.argmax())
        at += step
        step *= 2
    return n


def _extended(words: np.ndarray, seeds: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """The maximal runs around seeds, each once."""
    at = 0
    while at < len(seeds):
        period, place = map(int, seeds[at])
        end = place + period + _agreement(words[place:], words[place + period :])
        start = place - _agreement(words[:place][::-1], words[: place + period][::-1])
        if end - start >= least_length(period):
            yield start, end - start, period
        # The next seed of another period, or behind all that this one has shown.
        behind = np.searchsorted(seeds[at:, 0], period, side="right")
        at += max(1, int(np.searchsorted(seeds[at : at + behind, 1], end - period, side="left")))


def find_runs(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All runs of a sequence of numbered words as rows (start, length, period), by start, then period.

    ``words`` holds the texts one after the other, longest first, each with a separator behind it that equals no
    other number; ``lengths`` are their numbers of words.
    """
    if not len(lengths):
        return np.empty((0, 3), np.int64)
    ends = np.cumsum(lengths + 1)

    def reach(period: int) -> np.ndarray:
        """The texts that are long enough for a run of this period."""
        n = int(np.searchsorted(-lengths, -least_length(period), side="right"))
        return words[: ends[n - 1]] if n else words[:0]

    found = [direct_runs(reach(period), period) for period in range(1, DIRECT_PERIODS + 1)]
    shortest, size = DIRECT_PERIODS + 1, 1
    hashes = _mixed(words.astype(np.uint64), np.uint64(1))
    while len(part := reach(shortest)):
        # A sequence of `longest` words or more tells the places of a run apart that are less than a period from each
        # other. Two windows of such sequences, a period apart, must fit into three periods of the shortest length.
        longest = shortest * 4 // 3
        window = 2 * shortest - longest + 1
        hashes = hashes[: len(part)]
        while size * 2 <= longest:
            hashes = _mixed(hashes[:-size], hashes[size:])
            size *= 2
        if len(part) >= longest + window:
            sequences = _mixed(hashes[: len(part) - longest + 1], hashes[longest - size :][: len(part) - longest + 1])
            runs = list(_extended(part, _seeds(sequences, window, shortest, longest)))
            found.append(np.array(runs, np.int64).reshape(-1, 3))
        shortest = longest + 1
    runs = np.concatenate(found)
    # A run of a period is one of its multiples too; the smallest stays.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _repeated(runs: np.ndarray, n: int) -> np.ndarray:
    """Which words lie in a run behind its first period."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change)[:-1] > 0


def collapsed_runs(texts: pa.Array) -> pa.StructArray:
    """Runs of each text, and its words without those that only repeat, joined by single spaces."""
    flat, offsets = split_words(texts)
    numbers = flat.dictionary_encode().indices.to_numpy().astype(np.int64)

    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    starts = np.cumsum(np.r_[0, lengths[order] + 1])[:-1]
    # Where each word stands in the sequence of all texts, longest first.
    shift = np.empty(len(lengths), np.int64)
    shift[order] = starts
    places = np.arange(len(numbers)) + np.repeat(shift - offsets[:-1], lengths)
    words = np.arange(len(numbers), len(numbers) + len(numbers) + len(lengths))
    words[places] = numbers
    runs = find_runs(words, lengths[order])

    text = order[np.searchsorted(starts, runs[:, 0], side="right") - 1] if len(runs) else np.empty(0, np.int64)
    kept = ~_repeated(runs, len(words))[places]
    by_text = np.argsort(text, kind="stable")
    runs, text = runs[by_text], text[by_text]
    first = np.searchsorted(text, np.arange(len(lengths) + 1)).astype(np.int32)
    columns = [runs[:, 0] - shift[text], runs[:, 1], runs[:, 2]]
    run_lists = pa.ListArray.from_arrays(first, pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(_RUN)))
    kept_offsets = np.r_[0, np.cumsum(kept)][offsets].astype(np.int32)
    collapsed = pc.binary_join(pa.ListArray.from_arrays(kept_offsets, flat.filter(pa.array(kept))), " ")
    return pa.StructArray.from_arrays([run_lists, collapsed], names=["runs", "collapsed"])


def with_periodic_runs(docs: DataFrame, text_col: str = "text", to: str = "periodic") -> DataFrame:
    """``docs`` with a struct column: runs (start, length, period in words) and the collapsed text.

    A run is a longest stretch of words in which words a period apart are equal, for the smallest such period. Words
    lie between white space (space, tab, line breaks). ``collapsed`` keeps the first period of each run and all words
    outside of runs. Null and empty texts have no run and collapse to ''. Rows are independent of each other, so
    repeated ones give repeated results; an existing column named ``to`` is replaced.
    """

    @F.arrow_udf(_FOUND)
    def find(texts: pa.Array) -> pa.Array:
        parts = [collapsed_runs(texts.slice(*chunk)) for chunk in text_chunks(texts)]
        return pa.concat_arrays(parts) if parts else collapsed_runs(texts)

    return docs.withColumn(to, find(docs[text_col]))


def strongest_run(runs: Column) -> Column:
    """The run that repeats its period most often; of equal ones the first. Null if there is none."""
    nothing = F.lit(None).cast("struct<start:long,length:long,period:long>")
    return F.reduce(
        runs,
        nothing,
        lambda best, run: F.when(
            best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run
        ).otherwise(best),
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    runs, best = F.col("periodic.runs"), F.col("best")
    line = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = with_periodic_runs(docs.select("doc_id", "text")).withColumn("best", strongest_run(runs))
    return found.select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        best["start"].alias("start"),
        best["length"].alias("length"),
        best["period"].alias("period"),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("periodic.collapsed", 256).alias("collapsed_sha256"),
    )
