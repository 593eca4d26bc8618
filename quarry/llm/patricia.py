"""A compressed radix (Patricia) trie from byte strings to the rows that carry them."""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterator
from typing import NamedTuple


class Owner(NamedTuple):
    """Who owns a text: the smallest id (None if no row has one), the rows with that id, all rows."""

    doc_id: int | None
    ties: int
    copies: int

    def merge(self, other: Owner) -> Owner:
        copies = self.copies + other.copies
        if self.doc_id == other.doc_id:
            return Owner(self.doc_id, self.ties + other.ties, copies)
        first = self if other.doc_id is None or (self.doc_id is not None and self.doc_id < other.doc_id) else other
        return Owner(first.doc_id, first.ties, copies)


class _Node:
    __slots__ = ("edge", "children", "owner")

    def __init__(self, edge: bytes, owner: Owner | None = None):
        self.edge = edge
        self.children: dict[int, _Node] = {}
        self.owner = owner


def _common_length(edge: bytes, key: bytes, start: int) -> int:
    """How many leading bytes ``edge`` shares with ``key[start:]``."""
    low, high = 0, min(len(edge), len(key) - start)
    while low < high:
        middle = (low + high + 1) // 2
        if key.startswith(edge[low:middle], start + low):
            low = middle
        else:
            high = middle - 1
    return low


class OwnerTrie:
    """Texts with their owners. ``held`` is the size of the stored edges in bytes, in all and by subtree."""

    def __init__(self) -> None:
        self.root = _Node(b"")
        self.held = 0
        self.held_by_first: dict[int, int] = {}

    def insert(self, key: bytes, owner: Owner) -> None:
        """Add a non-empty key, or merge ``owner`` into the one the key already has."""
        node, at = self.root, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                node.children[key[at]] = _Node(key[at:], owner)
                self.held += len(key) - at
                self.held_by_first[key[0]] = self.held_by_first.get(key[0], 0) + len(key) - at
                return
            if not key.startswith(child.edge, at):
                shared = _common_length(child.edge, key, at)
                fork = _Node(child.edge[:shared])
                child.edge = child.edge[shared:]
                fork.children[child.edge[0]] = child
                node.children[key[at]] = child = fork
            at += len(child.edge)
            node = child
        node.owner = owner if node.owner is None else node.owner.merge(owner)

    def pop(self, first: int) -> Iterator[tuple[bytes, Owner]]:
        """Remove the subtree of keys that start with one byte and return its entries."""
        self.held -= self.held_by_first.pop(first, 0)
        stack = [(b"", self.root.children.pop(first))] if first in self.root.children else []
        while stack:
            prefix, node = stack.pop()
            key = prefix + node.edge
            if node.owner is not None:
                yield key, node.owner
            stack.extend((key, child) for child in node.children.values())

    def drain(self) -> Iterator[tuple[bytes, Owner]]:
        """Remove and return all entries."""
        for first in list(self.root.children):
            yield from self.pop(first)


class SpillingTrie:
    """An owner trie that moves its largest subtrees to temporary files beyond ``max_bytes``.

    Keys should start with bytes that spread evenly (a digest), so that each of the up to 256
    subtrees under the root holds a small share and can be merged again on its own.
    """

    def __init__(self, max_bytes: int):
        self.max_bytes = max_bytes
        self.trie = OwnerTrie()
        self.files: dict[int, object] = {}

    def insert(self, key: bytes, owner: Owner) -> None:
        self.trie.insert(key, owner)
        if self.trie.held > self.max_bytes:
            self._spill(max(self.trie.held_by_first, key=self.trie.held_by_first.get))

    def _spill(self, first: int) -> None:
        # An unnamed file in the task's temporary folder; it goes when closed.
        file = self.files.setdefault(first, tempfile.TemporaryFile())
        for entry in self.trie.pop(first):
            pickle.dump(entry, file)

    def drain(self) -> Iterator[tuple[bytes, Owner]]:
        """All entries, each key once; spilled subtrees are merged one at a time."""
        for first, file in self.files.items():
            self._spill(first)
            file.seek(0)
            merged = OwnerTrie()
            while True:
                try:
                    merged.insert(*pickle.load(file))
                except EOFError:
                    break
            file.close()
            yield from merged.drain()
        yield from self.trie.drain()
