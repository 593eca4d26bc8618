"""SentencePiece encoding and decoding with a table of distinct chunks.

A chunk is a word with the white-space markers before it. No piece of a suitable model holds a marker
behind another character, so no merge crosses the start of a chunk and each chunk can be segmented on
its own. Every worker process segments a distinct chunk once and joins the ids back by position, which
gives what the library gives for the whole text at a fraction of the work.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import read_table

MODEL_FILE = "piece_bpe_32k.model"
#: Characters of distinct chunks that a worker keeps; beyond them it starts a new table.
TABLE_CHARS = 5 << 20
#: Characters of text whose new chunks are segmented in one call, which has a high fixed cost.
GROUP_CHARS = 1 << 20

_MARKER = "▁"
_CHUNK = re.compile(" *[^ ]+| +")


def model_path(folder: str | None = None) -> str:
    """The model in a folder of tokenizer files; the folder defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def _chunks(text: str) -> list[str]:
    """The chunks of a text, each without its first marker, which the library puts back."""
    words = text.split(" ")
    return [chunk[1:] for chunk in _CHUNK.findall(" " + text)] if "" in words else words


class ChunkCodec:
    """Encodes texts exactly as the library does, without begin and end ids."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.vocab_size()))
        if any(_MARKER in piece.lstrip(_MARKER) for piece in pieces):
            raise ValueError(f"{path} has pieces that cross white space: its texts cannot be cut into chunks")
        if self.model.normalize(" a  Ａ ") != f"{_MARKER * 2}a{_MARKER * 2}Ａ{_MARKER}":
            raise ValueError(f"{path} changes texts before it segments them")
        self.lone_marker = self.model.piece_to_id(_MARKER)
        self.table: dict[str, bytes] = {}
        self.held = 0

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each whole text as 32-bit integers; none for a null or empty one."""
        group: list[list[str]] = []
        size = 0
        for text in texts:
            group.append(_chunks(text.replace(_MARKER, " ")) if text else [])
            size += len(text or "")
            if size > GROUP_CHARS:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, group: list[list[str]]) -> Iterator[bytes]:
        """Segment the chunks that the table lacks in one call, then join the ids of each text."""
        if self.held > TABLE_CHARS:
            self.table.clear()
            self.held = 0
        new = list(set().union(*group).difference(self.table))
        for chunk, ids in zip(new, self.model.encode(new, num_threads=1), strict=True):
            self.table[chunk] = array("i", ids or [self.lone_marker]).tobytes()
        self.held += sum(map(len, new))
        for chunks in group:
            yield b"".join(map(self.table.__getitem__, chunks))


@lru_cache(maxsize=1)
def _codec(path: str) -> ChunkCodec:
    """A worker's codec; its table lasts from task to task."""
    return ChunkCodec(path)


def with_token_ids(docs: DataFrame, path: str, text_col: str = "text", to: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of each text as an array column; null and empty texts have none."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(path)
        found = list(codec.encode(text.as_py() for text in texts))
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))

    return docs.withColumn(to, encode(docs[text_col]))


def with_decoded_text(docs: DataFrame, path: str, ids_col: str = "token_ids", to: str = "decoded") -> DataFrame:
    """``docs`` with the text that the library decodes from each array of ids; null ids give ''."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        model = _codec(path).model
        # Through numpy: as_py() would make an Arrow scalar of every id.
        rows = (row.values.to_numpy().tolist() if row.is_valid and len(row.values) else None for row in ids)
        return pa.array([model.decode(row) if row else "" for row in rows], pa.string())

    return docs.withColumn(to, decode(docs[ids_col]))


def encode_corpus(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with token_ids, n_tokens and the text decoded from the ids, to prove the round trip.

    Null and empty texts have no tokens. Columns that have one of the new names are replaced.
    """
    coded = with_decoded_text(with_token_ids(docs, path), path)
    return coded.withColumn("n_tokens", F.size("token_ids").cast("long"))


def token_digests(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text they decode to."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return encode_corpus(docs, model_path(tokenizer_dir)).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
