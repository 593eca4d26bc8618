import random
import re

import pyarrow as pa

from quarry.llm import periodic_runs
from quarry.llm import words as word_arrays
from quarry.llm.periodic_runs import collapsed_runs, least_length, with_periodic_runs


def brute_force(text):
    """Runs and collapsed text by comparing all words for every period."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    smallest, n = {}, len(words)
    for period in range(1, n // 3 + 1):
        at = 0
        while at < n - period:
            end = at
            while end < n - period and words[end] == words[end + period]:
                end += 1
            if end + period - at >= least_length(period):
                smallest.setdefault((at, end + period - at), period)
            at = end + 1
    runs = sorted((start, period, length) for (start, length), period in smallest.items())
    gone = {i for start, period, length in runs for i in range(start + period, start + length)}
    kept = " ".join(word for i, word in enumerate(words) if i not in gone)
    return [{"start": s, "length": length, "period": p} for s, p, length in runs], kept


def repetitive_text(rng):
    """Random words with repeated stretches of many periods, some of them nested or touching."""
    words = []
    for _ in range(rng.randrange(6)):
        part = [rng.choice("abcdefgh"[: rng.randrange(1, 9)]) for _ in range(rng.choice([1, 2, 5, 9, 17, 23, 40, 70]))]
        if rng.random() < 0.3:
            part = part * 4 + ["x"]
        length = int(len(part) * rng.choice([0.5, 2.9, 3, 3.3, 7]))
        words += (part * 8)[:length]
    return "".join(word + rng.choice([" ", "\n", " \t "]) for word in words)


def test_runs_as_by_brute_force():
    rng = random.Random(5)
    texts = [repetitive_text(rng) for _ in range(300)] + [None, "", " \n", "one", "é x " * 30]
    for text, found in zip(texts, collapsed_runs(pa.array(texts)).to_pylist(), strict=True):
        runs, kept = brute_force(text)
        assert found == {"runs": runs, "collapsed": kept}


def test_whole_long_text():
    rng = random.Random(7)
    period = [str(rng.randrange(10**6)) for _ in range(40_000)]
    before = ["before"] * 5
    text = " ".join([*before, *period * 4, "behind"])
    (found,) = collapsed_runs(pa.array([text])).to_pylist()
    assert found["runs"] == [{"start": 5, "length": 160_000, "period": 40_000}]
    assert found["collapsed"].split() == [*before, *period, "behind"]


def test_table_with_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(word_arrays, "CHUNK_CHARS", 100)
    rows = [(1, "a b " * 20, "x"), (1, "a b " * 20, "x"), (None, None, None), (2, "", "y"), (3, "w" * 500, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, best string")
    found = with_periodic_runs(docs, to="best").collect()
    assert [row.best.collapsed for row in found] == ["a b", "a b", "", "", "w" * 500]
    digests = periodic_runs.run_digests(docs.withColumn("periodic", docs.text)).collect()
    assert [(r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in digests[:3]] == [
        (1, 0, 40, 2, 20000),
        (1, 0, 40, 2, 20000),
        (0, None, None, None, None),
    ]
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0
