"""Document fingerprints from content-defined chunks.

A rolling gear hash over the last 32 bytes places chunk boundaries, so an insertion or
deletion only changes the chunks around it. Chunk sizes are normalised: a boundary
must pass a stricter test while a chunk is still short, and an easier one afterwards.
The fingerprint is the set of the chunks' digests with their lengths; how much of one
text is contained in another is the share of its length in chunks that both have.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ordermart.llm.tables import text_slices
from ordermart.llm.wordhash import mix, random_words

#: Shortest, usual and longest chunk in bytes.
SHORTEST, USUAL, LONGEST = 16, 40, 160
_WINDOW = 32
_STRICT, _EASY = np.uint32(0x7F << 25), np.uint32(0x0F << 25)
_GEAR = (random_words(256, 5) >> np.uint64(32)).astype(np.uint32)
_BYTES = random_words(256, 6)
_PLACES = random_words(LONGEST, 7) | np.uint64(1)
_ENTRY = np.dtype([("digest", "<u4"), ("length", "u1")])


def _chunk_ends(candidates: list[int], strict: list[bool], start: int, end: int) -> Iterator[int]:
    """Ends of the chunks of the bytes from ``start`` to ``end``."""
    for place, passes in zip(candidates, strict, strict=True):
        while place - start > LONGEST:
            start += LONGEST
            yield start
        size = place - start
        if size >= USUAL or (passes and size >= SHORTEST):
            start = place
            yield place
    while end - start > LONGEST:
        start += LONGEST
        yield start
    if end > start:
        yield end


def fingerprints(texts: Sequence[str]) -> Iterator[str]:
    """The fingerprint of each text: its distinct chunks' digests and lengths in base 64; empty for an empty text."""
    parts = [text.encode("utf-8", "surrogatepass") for text in texts]
    gap = bytes(_WINDOW)
    data = np.frombuffer(gap.join([*parts, b""]), dtype=np.uint8)
    ends = np.cumsum([len(part) + _WINDOW for part in parts]) - _WINDOW
    rolling = _GEAR[data]
    for shift in range(_WINDOW):  # bytes between texts count for nothing
        rolling[ends + shift] = 0
    for width in (1, 2, 4, 8, 16):
        rolling[width:] += rolling[:-width] << np.uint32(width)
    places = np.flatnonzero((rolling & _EASY) == 0)
    strict = (rolling[places] & _STRICT) == 0
    places += 1  # a chunk ends after the byte that completes the hash
    cuts: list[int] = []
    counts = []
    begin = 0
    for end in ends.tolist():
        low, high = np.searchsorted(places, (begin, end + 1))
        before = len(cuts)
        cuts.extend(_chunk_ends(places[low:high].tolist(), strict[low:high].tolist(), begin, end))
        counts.append(len(cuts) - before)
        begin = end + _WINDOW
    if not cuts:
        yield from ("" for _ in parts)
        return
    chunk_ends = np.array(cuts)
    first = np.cumsum([0, *counts])
    chunk_starts = np.concatenate([[0], chunk_ends[:-1]])
    filled = np.flatnonzero(counts)
    chunk_starts[first[filled]] = (ends - [len(part) for part in parts])[filled]
    lengths = chunk_ends - chunk_starts
    offsets = np.cumsum(lengths) - lengths
    inside = np.arange(lengths.sum()) - np.repeat(offsets, lengths)
    digests = mix(np.add.reduceat(_BYTES[data[inside + np.repeat(chunk_starts, lengths)]] * _PLACES[inside], offsets) + lengths.astype(np.uint64))
    entries = np.zeros(len(cuts), dtype=_ENTRY)
    entries["digest"], entries["length"] = digests >> np.uint64(32), lengths
    keys = (digests >> np.uint64(32) << np.uint64(8)) | lengths.astype(np.uint64)
    for low, high in zip(first[:-1], first[1:], strict=True):
        _, chosen = np.unique(keys[low:high], return_index=True)
        yield base64.b64encode(entries[low:high][chosen].tobytes()).decode()


def contained_share(one: str, other: str) -> float:
    """How much of the first fingerprint's text the second has, from 0 to 1; 1 for two empty texts."""
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    mine, theirs = (np.frombuffer(base64.b64decode(text), dtype=_ENTRY) for text in (one, other))
    shared = np.isin(mine["digest"], theirs["digest"])
    return float(mine["length"][shared].sum(dtype=np.int64) / mine["length"].sum(dtype=np.int64))


def compared(batches: Iterator[pd.DataFrame], text: str, others: Mapping[str, str]) -> Iterator[pd.DataFrame]:
    """`compare_texts` for batches of rows inside a task."""
    for batch in batches:
        prints = {name: [value for part in text_slices(batch[name].tolist()) for value in fingerprints(part)] for name in (text, *others)}
        out = batch.drop(columns=list(prints)).assign(fingerprint=prints[text])
        for column, name in others.items():
            out[f"{name}_fingerprint"] = prints[column]
            out[f"near_{name}"] = [contained_share(one, other) for one, other in zip(prints[text], prints[column], strict=True)]
        yield out


def compare_texts(df: DataFrame, text: str, others: Mapping[str, str]) -> DataFrame:
    """``df`` with the ``fingerprint`` of a text column in its place, compared with other texts of the row.

    ``others`` maps each other text column to a name; it is replaced by
    ``<name>_fingerprint`` and by ``near_<name>``, the share of the text that the other
    one contains. Missing texts count as empty; whole texts are used.
    """
    kept = [df.schema[name] for name in df.columns if name != text and name not in others]
    added = [("fingerprint", "string"), *[field for name in others.values() for field in ((f"{name}_fingerprint", "string"), (f"near_{name}", "double"))]]
    schema = StructType(kept)
    for name, kind in added:
        schema = schema.add(name, kind)
    return df.mapInPandas(lambda batches: compared(batches, text, others), schema)
