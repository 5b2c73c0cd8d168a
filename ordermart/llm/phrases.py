"""Prefix-free parsing of texts for repeats of a fixed length, with 64-bit digests in place of ranks.

Every string of `REPEAT_BYTES` bytes has one trigger: among its first `WINDOW` places,
the one where a rolling hash is smallest. Neighbouring strings with the same trigger
form a phrase. As the trigger depends on the string alone, equal strings lie in phrases
with equal `CORE_BYTES` bytes after their triggers, wherever they occur.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from ordermart.llm.wordhash import mix, random_words

REPEAT_BYTES = 200
WINDOW = 96
CORE_BYTES = 104

_BYTES = random_words(256, 8)
_FACTORS = random_words(16, 9) | np.uint64(1)
_PLACE_BITS = np.uint64(28)


def _join(left: np.ndarray, right: np.ndarray, level: int) -> np.ndarray:
    """Digests of strings from those of their two parts."""
    digest = left * _FACTORS[level]
    digest += right
    digest ^= digest >> np.uint64(32)
    return digest


@dataclass(frozen=True)
class Phrases:
    """Phrases of several texts: their text, first and last string, and digests of core and whole phrase."""

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    core: np.ndarray
    whole: np.ndarray


def parse(parts: Sequence[bytes]) -> Phrases:
    """Parse texts, given as UTF-8 bytes; first and last string count from the beginning of the own text."""
    sizes = np.array([len(part) for part in parts], dtype=np.int64)
    begins = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(parts), dtype=np.uint8)
    count = len(data) - REPEAT_BYTES + 1
    none = np.zeros(0, dtype=np.int64)
    if count <= 0 or sizes.max() < REPEAT_BYTES:
        return Phrases(none, none, none, none.astype(np.uint64), none.astype(np.uint64))
    by_size = {1: _BYTES[data]}
    for level, size in enumerate((1, 2, 4, 8, 16, 32, 64)):
        by_size[2 * size] = _join(by_size[size][:-size], by_size[size][size:], level)
    strings = _join(by_size[128][:count], by_size[64][128 : 128 + count], 8)
    strings = _join(strings, by_size[8][192 : 192 + count], 9)
    cores = _join(by_size[64][: len(data) - CORE_BYTES + 1], by_size[32][64 : len(data) - 31 - 8], 10)
    cores = _join(cores, by_size[8][96:], 12)
    lowest = (by_size[16] >> _PLACE_BITS) << _PLACE_BITS
    lowest |= np.arange(len(lowest), dtype=np.uint64)[::-1]  # of equal hashes the last place wins
    last_place = len(lowest) - 1
    for step in (1, 2, 4, 8, 16, 32, 32):
        lowest = np.minimum(lowest[:-step], lowest[step:])
    trigger = last_place - (lowest[:count] & np.uint64((1 << 28) - 1)).astype(np.int64)
    owner = np.repeat(np.arange(len(parts)), sizes)[:count]
    whole_string = np.arange(count) + REPEAT_BYTES <= (begins + sizes)[owner]
    change = np.ones(count, dtype=bool)
    change[1:] = (trigger[1:] != trigger[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(change & whole_string)
    ends = whole_string.copy()
    ends[:-1] &= change[1:] | ~whole_string[1:]
    last = np.flatnonzero(ends)
    whole = mix(_join(strings[first], strings[last], 11) + (last - first).astype(np.uint64))
    text = owner[first]
    return Phrases(text, first - begins[text], last - begins[text], mix(cores[trigger[first]]), whole)
