"""Encoding texts through a bounded memory of their white-space-separated chunks.

Byte-pair encodings never merge across the start of a white space run, so a text's
ids are those of its chunks (a run of white space and the word after it) one after
another. Words repeat, so most chunks cost one dictionary lookup.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

#: Chunks in each of the memory's two halves, and the longest chunk remembered.
HALF_CHUNKS = 350_000
MAX_CHUNK_CHARS = 64


class ChunkCache:
    """Maps chunks to values computed by ``encode_many`` for those not yet known.

    When the newer half of the memory is full, it becomes the older half and a new one
    begins; chunks met again move to the newer half, so frequent ones stay.
    """

    def __init__(self, encode_many: Callable[[list[str]], Sequence]):
        self._encode_many = encode_many
        self._newer: dict[str, object] = {}
        self._older: dict[str, object] = {}

    def values(self, chunks: list[str]) -> list:
        """The value of every chunk, in order."""
        found = list(map(self._newer.get, chunks))
        if None not in found:
            return found
        missing = {chunk for chunk, value in zip(chunks, found, strict=True) if value is None}
        local = {chunk: self._older[chunk] for chunk in missing if chunk in self._older}
        unknown = [chunk for chunk in missing if chunk not in local]
        local.update(zip(unknown, self._encode_many(unknown), strict=True))
        if len(self._newer) + len(local) > HALF_CHUNKS:
            self._older, self._newer = self._newer, {}
        self._newer.update((chunk, value) for chunk, value in local.items() if len(chunk) <= MAX_CHUNK_CHARS)
        return [local[chunk] if value is None else value for chunk, value in zip(chunks, found, strict=True)]
