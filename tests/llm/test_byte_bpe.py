import pytest

from quarry.llm import chat_packing
from quarry.llm.byte_bpe import LONG_SPACE, encoder, encoding, ranks_path
from quarry.llm.token_counts import length_histogram


@pytest.mark.parametrize("space", [" ", "\n", "\t\r\n", "\u00a0 ", "\u2003"])
def test_long_white_space_has_the_same_ids(space):
    run = space * (2 * LONG_SPACE)
    encode, model = encoder(ranks_path()), encoding(ranks_path())
    for text in [run, run + "word", "word" + run, f"a{run}1{run}!b{run[1:]}", f"\x1c{run}\x1c{run}\x1f", f"it{run}'s"]:
        assert encode(text) == model.encode_ordinary(text)


def test_texts_that_are_mostly_white_space(spark):
    texts = [" " * 5_000_000 + "x", "\n" * 5_000_000, "x" * 5_000_000, "a \n" * 1_000_000]
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    assert sum(r.n_docs for r in length_histogram(docs, ranks_path()).collect()) == 4
    turns = spark.createDataFrame([(i, 0, "user", text) for i, text in enumerate(texts)], "conv_id long, turn long, role string, text string")
    packs, members = chat_packing.pack_conversations(turns, ranks_path())
    read = {bytes(r.path_id): r.texts for r in chat_packing.read_packs(packs, ranks_path()).collect()}
    assert {r.conv_id: read[bytes(r.path_id)] for r in members.collect()} == {i: [text] for i, text in enumerate(texts)}
