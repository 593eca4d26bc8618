import hashlib
import random
import re

import pytest

from quarry.llm import exact_dedup, patricia

SCHEMA = "doc_id long, text string, digest string, keep_id string"


def brute_force(rows):
    groups = {}
    for doc_id, text in rows:
        body = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        groups.setdefault(body, []).append(doc_id)
    out = []
    for body, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(body.encode()).hexdigest()
        out += [(i, keep, len(ids), i == keep, digest) for i in ids]
    return sorted(out, key=str)


def made_up_rows():
    """Texts invented for the test: copies, white-space variants, nulls, long and empty texts."""
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["ab", "abc", "é", "x"], k=rng.randrange(6))) for _ in range(150)]
    texts += ["hot text"] * 200 + [None, "", " ", "\t\n", "a b", "a \n b", "a b", "y" * 300_000, "y" * 300_000 + "z"]
    rng.shuffle(texts)
    return [(i, t) for i, t in enumerate(texts)] + [(None, "hot text"), (None, "no id"), (3, texts[3])]


def test_marks_every_row_like_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "d", "k") for r in rows], SCHEMA).repartition(5)
    got = [tuple(r) for r in exact_dedup.mark_copies(docs).collect()]
    assert sorted(got, key=str) == brute_force(rows)


def test_drop_copies_keeps_one_row_per_text_and_all_columns(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "d", "k") for r in rows], SCHEMA).repartition(5)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    owners = {digest: keep for _, keep, _, _, digest in brute_force(rows)}
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted(owners.values(), key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.mark_copies(docs).count() == 0
    assert exact_dedup.drop_copies(docs).count() == 0


@pytest.mark.parametrize("limit", [1, 200, 10**9])
def test_trie_spills_without_losing_owners(limit):
    rng = random.Random(limit)
    keys = [bytes(rng.choices(b"abc", k=rng.randrange(1, 9))) for _ in range(2000)]
    trie, want = patricia.SpillingTrie(limit), {}
    for i, key in enumerate(keys):
        trie.insert(key, patricia.Owner(i % 700, 1, 1))
        want.setdefault(key, []).append(i % 700)
    got = dict(trie.drain())
    assert {k: tuple(v) for k, v in got.items()} == {k: (min(v), v.count(min(v)), len(v)) for k, v in want.items()}
