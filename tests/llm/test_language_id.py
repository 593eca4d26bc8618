import os

from quarry.llm.language_id import PART_BYTES, UNKNOWN, encoded_sizes, fit, predicted_languages, with_language

#: Sentences made up for the test.
SENTENCES = {
    "en": "the house by the river was sold to a young family who had been looking for something like this",
    "de": "das haus am fluss wurde an eine junge familie verkauft die schon lange nach so etwas gesucht hatte",
}


def made_up_docs(spark):
    rows = []
    for lang, sentence in SENTENCES.items():
        words = sentence.split()
        rows += [(i, " ".join(words[i % 7 :] + words[: i % 7]), lang, "x") for i in range(50 if lang == "en" else 20)]
    rows += [(1, "the the the", None, "x"), (2, None, "en", "x"), (3, "?", "en", "x"), (4, "", "de", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, h string")


def test_held_out_accuracy(spark, data_root):
    table = os.path.join(data_root, "sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{table}/documents.parquet").collect()}
    found = [r for r in predicted_languages(spark, table).collect() if r.held_out]
    right = [r.lang_pred == truth[r.doc_id] for r in found]
    assert len(found) > 200 and sum(right) >= 0.97 * len(right)
    sure = [r.lang_pred == truth[r.doc_id] for r in found if r.accepted]
    assert len(sure) > 0.9 * len(found) and sum(sure) >= 0.98 * len(sure)


def test_odd_rows(spark):
    docs = made_up_docs(spark)
    languages = fit(docs)
    assert [(language.name, language.n_docs) for language in languages] == [("en", 51), ("de", 21)]
    texts = [None, "", "12 !?", "the young family was looking", "DIE JUNGE FAMILIE, gesucht!", "the river " * 200_000, "the river " * 200_000]
    rows = spark.createDataFrame([(i, t, "y") for i, t in enumerate(texts)], "doc_id long, text string, language string")
    found = [r.language for r in with_language(rows, languages).orderBy("doc_id").collect()]
    assert [r.lang for r in found] == [UNKNOWN] * 3 + ["en", "de", "en", "en"]
    assert all(0 <= r.score <= 1 for r in found) and not found[0].accepted and found[4].accepted
    assert with_language(rows.limit(0), languages).count() == 0
    nothing = fit(docs.limit(0))
    assert nothing == () and {r.language.lang for r in with_language(rows, nothing).collect()} == {UNKNOWN}


def test_every_part_counts(spark):
    languages = fit(made_up_docs(spark))
    text = (SENTENCES["en"] + " ") * 30
    whole = encoded_sizes(text, languages)
    parts = [encoded_sizes(text[at : at + PART_BYTES], languages) for at in range(0, len(text), PART_BYTES)]
    assert (whole == sum(parts)).all()
