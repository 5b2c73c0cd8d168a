"""Vectorised 64-bit hashes of words and word shingles, for many texts at a time.

Words are the longest runs of characters other than the ASCII white space
characters 0x20 and 0x09-0x0D; A-Z count as a-z. As UTF-8 keeps every byte of
other characters above 0x7F, all work is done on bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SHINGLE_WORDS = 5

#: White space and all other ASCII characters except letters, digits and the underscore.
NOT_WORD = np.array([not (chr(byte).isalnum() or byte == 0x5F or byte >= 0x80) for byte in range(256)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every input bit moves every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def random_words(count: int, stream: int) -> np.ndarray:
    """`count` fixed pseudo-random 64-bit numbers; each stream has its own."""
    steps = np.arange(1, count + 1, dtype=np.uint64) + np.uint64(stream << 40)
    return mix(steps * np.uint64(0x9E3779B97F4A7C15))


_BYTE_VALUES = random_words(256, 1)[_LOWER]
_SHINGLE_FACTORS = random_words(SHINGLE_WORDS, 2) | np.uint64(1)
_SHORT_SALTS = random_words(SHINGLE_WORDS, 3)


def word_hashes(texts: Sequence[str | None], separators: np.ndarray = _IS_SPACE, stems: Sequence[int] = ()) -> tuple[np.ndarray, ...]:
    """Hashes of all words of all texts in order, and each text's first word (plus the end).

    ``separators`` tells which bytes stand between words. For each number of bytes in
    ``stems``, an array with the hashes of the words' first bytes follows.
    """
    parts = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    data = np.frombuffer(b" ".join([*parts, b""]), dtype=np.uint8)
    text_ends = np.cumsum([len(part) + 1 for part in parts])
    inside = ~separators[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    first_word = np.concatenate([[0], np.searchsorted(starts, text_ends)])
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), first_word, *[np.zeros(0, dtype=np.uint64)] * len(stems)
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    place = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
    factors = random_words(int(lengths.max()), 4) | np.uint64(1)
    values = _BYTE_VALUES[data[inside]] * factors[place]
    beginnings = [mix(np.add.reduceat(values * (place < size), offsets[:-1]) + np.uint64(size)) for size in stems]
    return mix(np.add.reduceat(values, offsets[:-1])), first_word, *beginnings


def shingle_sets(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    """Each text's set of five-word shingles as sorted distinct hashes.

    A text of one to four words has its whole word sequence as its only shingle;
    a text without words has none.
    """
    words, first_word = word_hashes(texts)
    count = max(0, len(words) - SHINGLE_WORDS + 1)
    runs = np.zeros(count, dtype=np.uint64)
    for place, factor in enumerate(_SHINGLE_FACTORS):
        runs += words[place : place + count] * factor
    runs = mix(runs)
    for begin, end in zip(first_word[:-1], first_word[1:], strict=True):
        size = end - begin
        if size >= SHINGLE_WORDS:
            yield np.unique(runs[begin : end - SHINGLE_WORDS + 1])
        elif size:
            yield mix((words[begin:end] * _SHINGLE_FACTORS[:size]).sum(keepdims=True) + _SHORT_SALTS[size])
        else:
            yield np.zeros(0, dtype=np.uint64)
