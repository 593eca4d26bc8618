import random
import re

import pandas as pd
import pytest

from quarry.llm import decontamination as dc

DOCS, ITEMS = "doc_id long, text string, hits string", "item_id long, text string"


def words(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def brute_force(text, items, size=13):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        parts = words(item)
        for i in range(len(parts) - min(size, len(parts)) + 1) if parts else ():
            window = parts[i : i + size]
            for at in range(len(own) - len(window) + 1):
                if own[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add("" if item_id is None else str(item_id))
    return len(own), len(hit), sorted(found)


def made_up_case():
    """Invented items and documents; some documents repeat parts of items."""
    rng = random.Random(7)
    vocabulary = ["the", "The", "été", "x1", "7", "a-b", "naïve", "Z", "no", "yes"]
    items = [(i, " ".join(rng.choices(vocabulary, k=n))) for i, n in enumerate([20, 13, 12, 5, 1, 30])]
    items += [(20, None), (21, ""), (22, "?!"), (None, "lost words here")]
    texts = [None, "", "...", "THE", "lost  Words\nhere!"]
    for _ in range(80):
        parts = [" ".join(rng.choices([*vocabulary, "other", "more"], k=rng.randrange(30)))]
        part = items[rng.randrange(6)][1].split()
        parts.insert(rng.randrange(2), ", ".join(part[rng.randrange(3) :]).upper().replace("É", "é"))
        texts.append("; ".join(parts))
    return items, texts


@pytest.mark.parametrize("block_bytes", [8 << 20, 20])
def test_hits_equal_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(dc, "BLOCK_BYTES", block_bytes)
    items, texts = made_up_case()
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], DOCS)
    got = dc.with_benchmark_hits(docs, spark.createDataFrame(items, ITEMS), to="found").collect()
    for row in got:
        want = brute_force(row.text, items)
        assert (row.found.n_words, row.found.n_hit, row.found.items) == want, row.text
        inside = [w for start, end in row.found.spans for w in words(row.text[start:end])]
        assert len(inside) == row.found.n_hit


def test_large_benchmark_takes_small_automata_each_built_once(spark, monkeypatch):
    monkeypatch.setattr(dc, "BLOCK_BYTES", 20_000)
    text = " ".join(f"word{i}" for i in range(1000))  # one item longer than a block
    blocks = dc._blocks(spark.createDataFrame([(1, text), (2, "a b")], ITEMS), "item_id", "text", 13)
    built = []

    class Counted(dc.Matcher):
        def __init__(self, *args):
            super().__init__(*args)
            built.append(self.automaton.get_stats()["nodes_count"])

    monkeypatch.setattr(dc, "Matcher", Counted)
    batches = [pd.Series([text, None, "a b"]), pd.Series(["other", text])]
    found = pd.concat(dc._scan(iter(batches), blocks, 13))
    assert found.n_hit.tolist() == [1000, 0, 2, 0, 1000]
    assert len(built) == len(blocks) > 1
    assert max(built) < 21_000


def test_only_documents_with_enough_benchmark_text_go(spark):
    item = " ".join(f"q{i}" for i in range(13))
    texts = [item, item + " other" * 247, item + " other" * 248, None, "clean"]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], DOCS)
    kept = dc.drop_contaminated(docs, spark.createDataFrame([(1, item)], ITEMS))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a", "b")], DOCS), spark.createDataFrame([], ITEMS)
    assert dc.drop_contaminated(docs, items).count() == 1
    assert dc.drop_contaminated(docs.limit(0), items).count() == 0
