"""A byte-level BPE vocabulary from a file of ranks, one per worker process."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import lru_cache

import tiktoken

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How texts are split before they are encoded; belongs to the vocabulary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: A longer run of white space is encoded by itself: the library's pattern takes steps for each character of it,
#: of which it allows a million.
LONG_SPACE = 10_000
_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{%d,}" % LONG_SPACE)


def ranks_path(folder: str | None = None) -> str:
    """The ranks in a folder of tokenizer files; the folder defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


@lru_cache(maxsize=1)
def encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def encoder(path: str) -> Callable[[str], list[int]]:
    """A function from texts, however long, to their token ids.

    The last character of a run of white space goes with the word behind it, all before it are one piece.
    """
    model = encoding(path)

    def encode(text: str) -> list[int]:
        if len(text) < LONG_SPACE:
            return model.encode_ordinary(text)
        ids, at = [], 0
        for run in _LONG_SPACE.finditer(text):
            end = run.end() if run.end() == len(text) else run.end() - 1
            ids += model.encode_ordinary(text[at : run.start()])
            ids += model._encode_single_piece(text[run.start() : end])
            at = end
        return ids + model.encode_ordinary(text[at:])

    return encode
