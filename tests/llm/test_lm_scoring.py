import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import lm_scoring

DOCS = "doc_id long, text string, in_target string, lm string"


def exact_losses(texts, targets):
    """Target and background loss of each text by counting all other texts anew for it."""
    texts = [["", *(text or "").lower().split(), ""] for text in texts]
    pairs = [Counter(zip(words, words[1:], strict=False)) for words in texts]
    vocabulary = {word for words in texts for word in words}
    for i, own in enumerate(texts):
        others = [j for j in range(len(texts)) if j != i]
        models = [sum((pairs[j] for j in chosen), Counter()) for chosen in ([j for j in others if j in targets], others)]
        scale, losses = models[0].total() / models[1].total(), []
        for model, by in zip(models, (1, scale), strict=True):
            words, before = Counter(), Counter()
            for (first, second), n in model.items():
                words[second] += n * by
                before[first] += n * by

            def chance(first, second, model=model, by=by, words=words, before=before):
                return lm_scoring.chance(model[first, second] * by, words[second], before[first], words.total(), len(vocabulary))

            assert sum(chance(own[-2], word) for word in vocabulary) == pytest.approx(1)
            losses.append(-sum(math.log(chance(*pair)) for pair in zip(own, own[1:], strict=False)) / (len(own) - 1))
        yield losses if len(own) > 2 else [None, None]


def test_every_word_and_pair_has_its_own_count(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "_WORDS_AT_ONCE", 7)
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", 300)
    rng = random.Random(3)  # made-up words, most of them rare
    texts = [None, "", "a b", "A b a b", "c " * 700]
    texts += [" ".join(f"w{int(rng.paretovariate(0.5)) % 10**6}" for _ in range(40)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS).repartition(3)
    targets = [3, 4, *range(10, 30)]
    ids = spark.createDataFrame([(i,) for i in [*targets, 3, None]], "doc_id long")
    rows = {r.doc_id: r for r in lm_scoring.score_against_target(docs, ids).collect()}
    assert {i: r.n_words for i, r in rows.items()} == {i: len((t or "").split()) for i, t in enumerate(texts)}
    for i, want in enumerate(exact_losses(texts, targets)):
        assert [rows[i].target_loss, rows[i].background_loss] == (want if want[0] is None else pytest.approx(want)), i


def test_documents_without_an_id_are_scored(spark):
    docs = spark.createDataFrame([(None, "a b", "x", "y"), (None, "b c", "x", "y"), (1, "a b", "x", "y")], DOCS)
    rows = lm_scoring.score_against_target(docs, spark.createDataFrame([(1,), (None,)], "doc_id long")).collect()
    assert sorted((r.doc_id or 0, r.n_words) for r in rows) == [(0, 2), (0, 2), (1, 2)]


def test_texts_like_the_target_score_lower(spark):
    rng = random.Random(6)  # two made-up topics that share some words
    topics = [["the", "of", *(f"{name}{i}" for i in range(60))] for name in ("sea", "sky")]
    docs = [(i, " ".join(rng.choices(topics[i % 2], k=80)), "x", "y") for i in range(400)]
    frame = spark.createDataFrame(docs, DOCS)
    found = lm_scoring.score_against_target(frame, frame.filter("doc_id % 2 = 0 and doc_id < 200")).collect()
    gap = {r.doc_id: r.loss_difference for r in found}
    assert max(v for k, v in gap.items() if k % 2 == 0) < min(v for k, v in gap.items() if k % 2)


def test_held_out_good_documents_rank_lower(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = lm_scoring.score_against_target(docs, labels.filter("quality = 1").filter(~held_out))
    rows = found.join(labels.filter(held_out), "doc_id").filter("loss_difference is not null").collect()
    good, bad = (np.array([r.loss_difference for r in rows if r.quality == q]) for q in (1, 0))
    share = (good[:, None] < bad[None, :]).mean()
    assert share > 0.6, share


def test_all_good_documents_are_the_target(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"word{i} again", "x", "y") for i in range(20)], DOCS)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs.selectExpr("doc_id", "int(doc_id < 15) quality").write.parquet(str(tmp_path / "labels.parquet"))
    found = lm_scoring.target_scores(spark, str(tmp_path)).collect()
    want = lm_scoring.score_against_target(docs, docs.filter("doc_id < 15")).collect()
    assert sorted(found) == sorted(want)


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([], DOCS), spark.createDataFrame([], "doc_id long")
    assert lm_scoring.score_against_target(docs, none).count() == 0
