import random
import re

import numpy as np
import pytest
import xxhash

from quarry.llm import simhash
from quarry.llm.components import connected_components

SCHEMA = "doc_id long, text string, fingerprint string, component_id string"


def slow_fingerprint(text, k=3):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", low) if w]
    shingles = [" ".join(words[i : i + k]) for i in range(len(words) - k + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    """Smallest reachable node of each, by repeated search."""
    root = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            x = stack.pop()
            if x not in root:
                root[x] = start
                stack += [y for y in nodes if y not in root and linked(x, y)]
    return root


def test_fingerprint_follows_its_definition():
    texts = [None, "", " \n", "One", "a b", "A b C", "a b c d", "É é É é", "x y z   w", "a b c " * 50, "q\x1cr s t"]
    for text in texts:
        assert simhash.fingerprint(text, 3) % 2**64 == slow_fingerprint(text), text


def test_long_text_is_hashed_in_parts(monkeypatch):
    text = " ".join(random.Random(1).choices("abcdefg", k=100))
    monkeypatch.setattr(simhash, "_HASHES_AT_ONCE", 7)
    assert simhash.fingerprint(text, 3) % 2**64 == slow_fingerprint(text)


def test_anchors_cover_and_meet():
    halves = np.array([random.Random(2).getrandbits(32) for _ in range(300)])
    homes = simhash.home_anchors(halves)
    assert max(int(x).bit_count() for x in halves ^ homes) == 1
    for bit in range(32):
        rows, near = simhash.near_anchors(halves ^ (1 << bit))
        assert set(zip(range(300), homes.tolist())) <= set(zip(rows.tolist(), near.tolist()))


@pytest.mark.parametrize("homes_per_task", [20_000, 3])
def test_groups_equal_brute_force(spark, monkeypatch, homes_per_task):
    monkeypatch.setattr(simhash, "HOMES_PER_TASK", homes_per_task)
    rng = random.Random(5)
    base = [" ".join(rng.choices([f"w{i}" for i in range(400)], k=150)) for _ in range(25)]
    texts = [None, "", "Tiny", "tiny"]
    for text in base:  # near copies made for the test: a few words replaced
        for _ in range(8):
            words = text.split()
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, t, "f", "c") for i, t in enumerate(texts)], SCHEMA).repartition(4)
    prints = {i: slow_fingerprint(t) for i, t in enumerate(texts)}
    want = components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert len(set(want.values())) < len(texts) - 50
    got = simhash.group_near_copies(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{prints[i]:016x}", want[i]) for i in prints}
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_one_row_of_each_group_stays_without_clear_ids(spark):
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(40)) for name in ("sea", "sky", "sun", "ice"))
    rows = [(None, one), (None, one), (None, two), (7, two), (3, three), (3, three), (3, four), (2, four)]
    docs = spark.createDataFrame([(i, text, "x", "y") for i, text in rows], SCHEMA)
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted([(one, None), (two, 7), (three, 3), (four, 2)])


def test_chains_and_stars_become_components(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(500, i) for i in range(1, 60)] + [(7, 7), (900, 800)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 141)} | {i: 1 for i in [*range(1, 60), 500]} | {900: 800, 800: 800}


def test_empty_table(spark):
    assert simhash.group_near_copies(spark.createDataFrame([], SCHEMA)).count() == 0
