import math
import random
import re
from collections import Counter

import pytest

from quarry.llm import lexical_search
from quarry.llm.lexical_search import search


def terms_of(text):
    folded = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)


def brute_force(docs, items, top=10):
    """Every document scored for every item."""
    counts = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holders = Counter(term for _, c in counts for term in c)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            score = 0
            for term in terms_of(text):
                if c[term]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[term] + 1)))
                    length = 25 + 75 * c.total() * n_docs // total
                    score += weight * (10**9 * c[term] // (1000 * c[term] + 8 * length))
            if score:
                scores.append((-score, doc_id is not None, doc_id or 0))
        found += [(item_id, rank, i if known else None, -s) for rank, (s, known, i) in enumerate(sorted(scores)[:top], 1)]
    return found


@pytest.mark.parametrize("group_items, block_bits", [(64, 1 << 23), (3, 1 << 14)])
def test_ranking_as_by_brute_force(spark, monkeypatch, group_items, block_bits):
    monkeypatch.setattr(lexical_search, "GROUP_ITEMS", group_items)
    monkeypatch.setattr(lexical_search, "GROUPS_AT_ONCE", 2)
    monkeypatch.setattr(lexical_search, "BLOCK_BITS", block_bits)
    rng = random.Random(3)
    vocabulary = [f"{'wort' if i % 3 else 'É'}{i}" for i in range(400)]

    def text(n):
        return "".join(vocabulary[int(rng.random() ** 3 * 400)] + rng.choice([" ", ", ", "\n--"]) for _ in range(n))

    docs = [(i, text(rng.choice([3, 30, 200]))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)] + [docs[8], docs[8], (None, docs[7][1]), (900, None), (901, " ?! "), (902, text(20_000))]
    items = [(i, text(rng.choice([1, 5, 40]))) for i in range(10)]
    items += [items[0], (None, "wort1 WORT1 É3"), (77, None), (78, "unknown"), (79, docs[7][1])]
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, term string, item long").repartition(3)
    found = search(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert Counter(map(tuple, found)) == Counter(brute_force(docs, items))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(docs.limit(0), items).count() == 0
    assert search(docs, items.limit(0)).count() == 0
    assert [r.doc_id for r in search(docs, items).collect()] == [1]
