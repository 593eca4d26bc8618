"""Words of many texts at a time, as Arrow arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Characters of texts that are worked on at once; a longer text is worked on alone.
CHUNK_CHARS = 4 << 20


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words between white space (space, tab, line breaks), and where each text's words begin and end."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat, offsets = lists.flatten(), lists.offsets.to_numpy()
    full = pc.not_equal(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    return flat.filter(pa.array(full)), np.r_[0, np.cumsum(full)][offsets - offsets[0]]


def translated(texts: pa.Array, table: bytes) -> pa.Array:
    """Texts with every byte of their UTF-8 form replaced by the one in ``table``."""
    texts = pa.concat_arrays([pc.fill_null(texts, "")])
    _, offsets, data = texts.buffers()
    data = pa.py_buffer(data.to_pybytes().translate(table) if data else b"")
    return pa.StringArray.from_buffers(len(texts), offsets, data, offset=texts.offset)


def text_chunks(texts: pa.Array, chars: int | None = None) -> Iterator[tuple[int, int]]:
    """(first, number) of neighbouring texts that are of bounded size together; a longer one is alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        n = max(1, int(np.searchsorted(ends[at:], before + (chars or CHUNK_CHARS), side="right")))
        yield at, n
        at += n
