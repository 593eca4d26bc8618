"""Operators that keep all columns, on tables whose columns are named like their own."""

import pytest

from quarry.llm.decontamination import drop_contaminated
from quarry.llm.exact_dedup import drop_copies
from quarry.llm.secret_scan import with_secret_spans
from quarry.llm.simhash import drop_near_copies
from quarry.llm.toxicity import drop_toxic

NAMES = (
    "_keep_id _ties _text_digest digest keep_id _calibrated _toxicity _toxicity_features _tree_score _benchmark_hits hits "
    "_fingerprint _kept_id fingerprint _k1 _k2 _found pos column row"
).split()


@pytest.mark.parametrize("ids", [(1, 2, 3), (None, 2, 2)])
def test_columns_named_like_helpers_stay(spark, ids):
    # Made-up texts: a word list, the same again, and a question of a benchmark.
    texts = ["one two three four five six", "one two three four five six", "what is the name of the longest river"]
    rows = [(doc_id, text, *(f"{name} {at}" for name in NAMES)) for at, (doc_id, text) in enumerate(zip(ids, texts))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{name} string" for name in NAMES))
    benchmark = docs.limit(0).select("doc_id", "text").withColumnRenamed("doc_id", "item_id")
    benchmark = benchmark.union(spark.createDataFrame([(1, texts[2])], benchmark.schema))
    labels = spark.createDataFrame([(i, i % 2) for i in range(1, 3)], "doc_id long, toxic int")
    results = {
        "copies": drop_copies(docs),
        "near": drop_near_copies(docs),
        "benchmark": drop_contaminated(docs, benchmark),
        "toxic": drop_toxic(docs, labels, threshold=1.1),
        "secrets": with_secret_spans(docs).drop("secrets"),
    }
    left = {"copies": 2, "near": 2, "benchmark": 2, "toxic": 3, "secrets": 3}
    for name, result in results.items():
        found = result.collect()
        assert result.columns == docs.columns and len(found) == left[name]
        assert {tuple(row) for row in found} <= set(rows)
