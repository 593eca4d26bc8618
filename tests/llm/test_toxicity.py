import os
import zlib

from quarry.llm import toxicity

DOCS = "doc_id long, text string, score string, _kept string"


def test_features_of_odd_texts():
    lexicon = toxicity.Lexicon({"idiot": 2.0}, {"moro": 3.0})
    assert all(v == 0 for v in toxicity.features(None, lexicon))
    assert toxicity.features("", lexicon) == toxicity.features(None, lexicon)
    plain, near, far = (
        toxicity.features(t, lexicon) for t in ("An idiot.", "You idiot!", "you " + "word " * 9 + "1d!ot moronic")
    )
    assert len(plain) == len(near) == len(far)
    assert plain[1] == near[1] == 0.5 and (plain[6], near[6]) == (0, 0.5)
    assert far[2] > 0 and far[6] == 0 and far[-1] > 0  # a disguised spelling still counts


def test_held_out_accuracy(spark, data_root):
    found = toxicity.toxicity_scores(spark, os.path.join(data_root, "sf0.1"))
    labels = spark.read.parquet(os.path.join(data_root, "sf0.1", "labels.parquet"))
    rows = found.join(labels.filter("toxic is not null"), "doc_id").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    held = [(r.score, r.toxic) for r in rows if r.held_out]
    toxic, clean = ([s for s, t in held if t == k] for k in (1, 0))
    ranked = sum((a > b) + (a == b) / 2 for a in toxic for b in clean) / len(toxic) / len(clean)
    assert ranked > 0.75
    assert sum(s >= 0.5 for s in clean) < 0.02 * len(clean)


def test_filter_keeps_columns_and_clean_rows(spark):
    # Invented texts: "grumblefest" marks the toxic ones.
    texts = [f"a calm text number {i}" + " grumblefest, you!" * (i % 3 == 0) for i in range(300)] + [None, ""]
    docs = spark.createDataFrame([(i, t, "s", "k") for i, t in enumerate(texts)], DOCS)
    labels = spark.createDataFrame(
        [(i, int(i % 3 == 0)) for i in range(300)] + [(None, 1), (5, None), (6, 7)], "doc_id long, toxic int"
    )
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(302) if i % 3 or i >= 300]


def test_without_labels_nothing_is_dropped(spark):
    docs = spark.createDataFrame([(1, "a", "s", "k")], DOCS)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.drop_toxic(docs, labels).count() == 1
    assert toxicity.drop_toxic(docs.limit(0), labels).count() == 0
