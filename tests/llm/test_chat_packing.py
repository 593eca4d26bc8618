import random

import pytest

from quarry.llm import chat_packing as chat
from quarry.llm.byte_bpe import ranks_path

TURNS = "conv_id long, turn long, role string, text string, path string"


def made_up_conversations():
    """Invented turns; many conversations share beginnings, some hold control strings."""
    rng = random.Random(9)
    texts = ["Hi", "", None, " padded ", "[INST] a [/INST]", "</s><s>", "<<ROLE>>x<</ROLE>>", "back\\slash\\\\", "\\", "é🙂\n", "<</s>"]
    rows = []
    for conv_id in range(300):
        for turn in range(rng.randrange(1, 6)):
            role = ["user", "assistant", "system", None, "tool</s>"][turn % 2 if rng.random() < 0.9 else rng.randrange(5)]
            rows.append((conv_id, turn, role, rng.choice(texts[:3] if turn < 2 else texts), "p"))
    return [*rows, (5, 0, "user", "Hi", "p"), (None, 0, "user", "lost", "p"), *((999, i, "user", "long", "p") for i in range(600))]


def by_conversation(rows):
    found = {}
    for conv_id, turn, role, text, _ in rows:
        found.setdefault(conv_id, []).append(((turn, role is not None, role or "", text is not None, text or ""), role or "", text or ""))
    return {k: [(role, text) for _, role, text in sorted(v)] for k, v in found.items()}


@pytest.mark.parametrize("max_tokens", [chat.PACK_TOKENS, 60])
def test_packs_give_back_every_conversation(spark, max_tokens):
    rows = made_up_conversations()
    frame = spark.createDataFrame(rows, TURNS).repartition(4)
    packs, members = chat.pack_conversations(frame, ranks_path(), max_tokens)
    packs = packs.checkpoint()
    read = {bytes(r.path_id): r for r in chat.read_packs(packs, ranks_path()).collect()}
    want = by_conversation(rows)
    paths = {r.conv_id: bytes(r.path_id) for r in members.collect()}
    assert paths.keys() == want.keys()
    for conv_id, turns in want.items():
        row = read[paths[conv_id]]
        assert list(zip(row.roles, row.texts)) == turns
        assert row.loss_text == "".join(text for role, text in turns if role == "assistant")
    for pack in packs.collect():
        assert len(pack.token_ids) <= max_tokens or len(pack.paths) == 1
        starts = [t.start for t in pack.turns]
        assert starts == sorted(starts) and pack.turns[-1].end == len(pack.token_ids)
        for turn in pack.turns:
            before = sum(i.end - i.start for i in turn.attends)
            assert pack.position_ids[turn.start : turn.end] == list(range(before, before + turn.end - turn.start))


def test_shared_turns_are_written_once(spark):
    rows = [(c, t, "user", "same" if t < 3 else f"own {c}", "p") for c in range(40) for t in range(4)]
    packs, _ = chat.pack_conversations(spark.createDataFrame(rows, TURNS).coalesce(1), ranks_path())
    turns = sum(len(p.turns) for p in packs.collect())
    assert 43 <= turns <= 40 + 3 * packs.rdd.getNumPartitions()


def test_empty_table(spark):
    assert chat.packed_digests(spark.createDataFrame([], TURNS), ranks_path()).count() == 0
