import os
import random

import pytest
import sentencepiece

from quarry.llm import sentencepiece_codec as codec


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=codec.model_path())


def made_up_texts():
    """Texts invented for the test: white space of all kinds, markers, control strings, rare characters."""
    rng = random.Random(11)
    parts = [" ", "  ", "   ", "\n", "\t", "▁", "the", "The ", "ing", "é", "é", "漢字", "🙂", "<s>", "</s>", "<0x0A>", "\0", "　", "ﬁ", "a" * 30, " .", "'", "1234", " ", "\x7f"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(3000)]
    return [None, "", " ", "  ", "\n", "▁", " a", "a ", "word " * 20_000, "x" * 20_000, " " * 5_000, *texts]


@pytest.mark.parametrize(("table_chars", "group_chars"), [(codec.TABLE_CHARS, codec.GROUP_CHARS), (50, 200)])
def test_same_ids_as_the_library(library, monkeypatch, table_chars, group_chars):
    monkeypatch.setattr(codec, "TABLE_CHARS", table_chars)
    monkeypatch.setattr(codec, "GROUP_CHARS", group_chars)
    own = codec.ChunkCodec(codec.model_path())
    texts = made_up_texts()
    for text, ids in zip(texts, own.encode(texts), strict=True):
        assert memoryview(ids).cast("i").tolist() == library.encode(text or ""), repr(text)[:200]


def test_columns_round_trip(spark, library):
    texts = made_up_texts()[:400]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, table string")
    got = codec.encode_corpus(docs.repartition(3), codec.model_path()).collect()
    assert len(got) == len(texts)
    for row in got:
        ids = library.encode(row.text or "")
        assert (row.table, row.token_ids, row.n_tokens, row.decoded) == ("own", ids, len(ids), library.decode(ids) if ids else "")


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert codec.encode_corpus(docs, codec.model_path()).count() == 0


def test_model_with_other_rules_is_refused(monkeypatch):
    class Crossing(sentencepiece.SentencePieceProcessor):
        def id_to_piece(self, i):
            return "a▁b"

    monkeypatch.setattr(codec.sentencepiece, "SentencePieceProcessor", Crossing)
    with pytest.raises(ValueError, match="cross white space"):
        codec.ChunkCodec(os.path.join(os.environ["TOKENIZER_DIR"], codec.MODEL_FILE))
