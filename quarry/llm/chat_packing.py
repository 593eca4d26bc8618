"""Chat conversations as training sequences that hold shared beginnings once.

Conversations that begin with the same turns form a prefix tree. Sorted by their path through the tree,
they are written depth-first into packs of bounded length: a turn that follows the same turns as in the
conversation before is not written again. Every token has a position id (its place in its own
conversation) and every turn the intervals of the pack that it may attend to: the turns before it in its
conversation. Equal conversations are one path; a member table leads from conversations to paths.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.byte_bpe import encoder, encoding
from quarry.llm.storage import stored

#: Tokens in a pack; a longer conversation has a pack of its own.
PACK_TOKENS = 8192

_NODE = 16  # bytes of a turn's digest in a path
_CONTROL = re.compile(r"\\|(?<=[\[<])(?=/?(?:INST\]|s>|ROLE>>))")
_TURN = re.compile(r"\[INST\] (.*?) \[/INST\]|<<ROLE>>(.*?)<</ROLE>> (.*?) </s>| (.*?) </s>", re.S)

_INTERVALS = "array<struct<start:int,end:int>>"
PACK_SCHEMA = (
    "token_ids array<int>, position_ids array<int>, loss_mask array<boolean>, "
    f"turns array<struct<start:int,end:int,attends:{_INTERVALS}>>, paths array<struct<path_id:binary,last_turn:int>>"
)


def escape(text: str) -> str:
    """Breaks up the template's control strings with a backslash; backslashes are doubled."""
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def formatted(role: str | None, text: str | None) -> tuple[str, str, str]:
    """A turn as (opening, text, end); the loss is on the text of the assistant."""
    text = escape(text or "")
    if role == "user":
        return "[INST] ", text, " [/INST]"
    if role == "assistant":
        return " ", text, " </s>"
    return f"<<ROLE>>{escape(role or '')}<</ROLE>> ", text, " </s>"


def parsed(conversation: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation; the inverse of ``formatted``."""
    turns, at = [], 0
    while at < len(conversation):
        match = _TURN.match(conversation, at)
        if match is None:
            raise ValueError(f"no turn begins at character {at}")
        user, role, other, assistant = match.groups()
        if role is not None:
            turns.append((unescape(role), unescape(other)))
        else:
            turns.append(("user", unescape(user)) if user is not None else ("assistant", unescape(assistant)))
        at = match.end()
    return turns


def turn_path(roles: list[str | None], texts: list[str | None]) -> bytes:
    """A digest for each turn and all before it, joined; equal beginnings have equal first parts."""
    path, digest = [], b""
    for role, text in zip(roles, texts, strict=True):
        parts = [(value or "").encode("utf-8", "surrogatepass") for value in (role, text)]
        digest = blake2b(digest + len(parts[0]).to_bytes(8) + parts[0] + parts[1], digest_size=_NODE).digest()
        path.append(digest)
    return b"".join(path)


class _Turn(NamedTuple):
    """A turn of the current path: its number, place and position in the pack, and what it may see."""

    number: int
    start: int
    end: int
    position: int
    attends: list[tuple[int, int]]


class Pack:
    """A sequence that grows conversation by conversation, in the order of their paths."""

    def __init__(self) -> None:
        self.token_ids: list[int] = []
        self.position_ids: list[int] = []
        self.loss_mask: list[bool] = []
        self.turns: list[tuple[int, int, list[tuple[int, int]]]] = []
        self.paths: list[tuple[bytes, int]] = []
        self.path = b""
        self.open: list[_Turn] = []

    def shared(self, path: bytes) -> int:
        """How many first turns the last conversation and ``path`` have in common."""
        n = 0
        while n < len(self.open) and self.path[n * _NODE : (n + 1) * _NODE] == path[n * _NODE : (n + 1) * _NODE]:
            n += 1
        return n

    def add(self, path: bytes, shared: int, turns: list[list[list[int]]]) -> None:
        """Write the turns behind the shared ones, each as the tokens of (opening, text, end), and if it has loss."""
        del self.open[shared:]
        for *parts, has_loss in turns:
            attends, position = [], 0
            if self.open:
                last = self.open[-1]
                attends, position = list(last.attends), last.position + last.end - last.start
                if attends and attends[-1][1] == last.start:
                    attends[-1] = (attends[-1][0], last.end)
                else:
                    attends.append((last.start, last.end))
            start, n = len(self.token_ids), sum(map(len, parts))
            for i, part in enumerate(parts):
                self.token_ids += part
                self.loss_mask += [has_loss and i == 1] * len(part)
            self.position_ids += range(position, position + n)
            self.open.append(_Turn(len(self.turns), start, start + n, position, attends))
            self.turns.append((start, start + n, attends))
        self.path = path
        self.paths.append((path[-_NODE:], self.open[-1].number))

    def batch(self) -> pa.RecordBatch:
        intervals = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        turn = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("attends", intervals)])
        path = pa.struct([("path_id", pa.binary()), ("last_turn", pa.int32())])
        turns = [
            {"start": s, "end": e, "attends": [{"start": a, "end": b} for a, b in attends]} for s, e, attends in self.turns
        ]
        paths = [{"path_id": p, "last_turn": n} for p, n in self.paths]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([self.token_ids], pa.list_(pa.int32())),
                pa.array([self.position_ids], pa.list_(pa.int32())),
                pa.array([self.loss_mask], pa.list_(pa.bool_())),
                pa.array([turns], pa.list_(turn)),
                pa.array([paths], pa.list_(path)),
            ],
            names=["token_ids", "position_ids", "loss_mask", "turns", "paths"],
        )


def _pack(ranks: str, max_tokens: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, current = encoder(ranks), Pack()

        def tokens(turns: list[dict]) -> list:
            return [[*map(encode, formatted(t["role"], t["text"])), t["role"] == "assistant"] for t in turns]

        for batch in batches:
            for path, turns in zip(batch.column(0), batch.column(1), strict=True):
                path, turns = path.as_py(), turns.as_py()
                shared = current.shared(path)
                new = tokens(turns[shared:])
                if current.paths and len(current.token_ids) + sum(len(p) for *parts, _ in new for p in parts) > max_tokens:
                    yield current.batch()
                    current = Pack()
                    shared, new = 0, tokens(turns[:shared]) + new
                current.add(path, shared, new)
        if current.paths:
            yield current.batch()

    return pack


def pack_conversations(conversations: DataFrame, ranks: str, max_tokens: int = PACK_TOKENS) -> tuple[DataFrame, DataFrame]:
    """(packs, members) of conversations given as rows (conv_id, turn, role, text).

    Turns are ordered by number, then role and text; repeated turns stay. Null roles and texts count as
    empty; rows without a conv_id form one conversation. ``members`` is (conv_id, path_id); ``packs`` has
    the columns of PACK_SCHEMA. An empty table gives empty results.
    """

    @F.arrow_udf("binary")
    def path_of(turns: pa.Array) -> pa.Array:
        rows = (row.as_py() for row in turns)
        return pa.array([turn_path([t["role"] for t in row], [t["text"] for t in row]) for row in rows], pa.binary())

    turns = F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    whole = stored(conversations.groupBy("conv_id").agg(turns).withColumn("path", path_of("turns")), "conversations")
    path_id = F.expr(f"substring(path, -{_NODE}, {_NODE})").alias("path_id")
    # Equal conversations meet here; one of each is written. Packs follow the order of the paths.
    distinct = whole.groupBy("path").agg(F.any_value("turns").alias("turns"))
    packs = distinct.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(_pack(ranks, max_tokens), PACK_SCHEMA)
    return packs, whole.select("conv_id", path_id)


def read_packs(packs: DataFrame, ranks: str) -> DataFrame:
    """Each path read back from its pack alone: path_id, formatted, roles, texts, loss_text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = encoding(ranks).decode_bytes
        for batch in batches:
            for row in batch.to_pylist():
                ids, mask, found = np.array(row["token_ids"]), np.array(row["loss_mask"], bool), []
                for path in row["paths"]:
                    last = row["turns"][path["last_turn"]]
                    seen = np.concatenate([np.arange(i["start"], i["end"]) for i in [*last["attends"], last]])
                    text = decode(ids[seen].tolist()).decode("utf-8", "surrogatepass")
                    loss = decode(ids[seen][mask[seen]].tolist()).decode("utf-8", "surrogatepass")
                    roles, texts = zip(*parsed(text), strict=True)
                    found.append((path["path_id"], text, list(roles), list(texts), unescape(loss)))
                kinds = (pa.binary(), pa.string(), pa.list_(pa.string()), pa.list_(pa.string()), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*found, strict=True), kinds, strict=True)],
                    names=["path_id", "formatted", "roles", "texts", "loss_text"],
                )

    return packs.mapInArrow(
        read, "path_id binary, formatted string, roles array<string>, texts array<string>, loss_text string"
    )


def packed_digests(conversations: DataFrame, ranks: str) -> DataFrame:
    """What the packs hold of every conversation: turns, loss text and formatted length, with digests."""
    packs, members = pack_conversations(conversations, ranks)
    lines = F.zip_with("roles", "texts", lambda role, text: F.concat(role, F.lit("\n"), text, F.lit("\n")))
    read = read_packs(packs, ranks).select(
        "path_id",
        F.size("roles").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
    return members.join(read, "path_id").drop("path_id")
