"""Grouping spelling variants: words of a vocabulary that differ by one letter.

Two such words are equal before or behind the middle, so words that share a half are
brought together and searched through a bit-sliced index: for every place and letter, one
whole number holds a bit for each word with that letter there. A search reads a word letter
by letter and keeps the words that match so far without an error, and those with one
replaced, added or missing letter, as such numbers; one operation then treats all words at once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.tables import stored

#: Runs of these characters are words; only A-Z count as a-z.
LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Words searched together, about, and the most that may share a key before it is made longer.
INDEX_WORDS = 5_000
MAX_SHARED = 10_000
#: Groups of words that one task searches, about.
TASK_BINS = 16


def letter_runs(text: Column) -> Column:
    """All words of a text in order."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(LETTERS), F.lit(0))


class WordIndex:
    """Bit-sliced positions of some distinct words."""

    def __init__(self, words: list[str]):
        # Long words come first, so that the numbers of their many places stay short.
        self.words = sorted(words, key=len, reverse=True)
        longest = len(self.words[0]) if words else 0
        self._places: list[dict[str, int]] = [defaultdict(int) for _ in range(longest)]
        self._lengths: dict[int, int] = defaultdict(int)
        for number, word in enumerate(self.words):
            bit = 1 << number
            self._lengths[len(word)] |= bit
            for letters, letter in zip(self._places, word):
                letters[letter] |= bit

    def near(self, word: str) -> Iterator[str]:
        """Words that differ from ``word`` by exactly one added, missing or replaced letter."""
        exact, replaced, longer, shorter = (1 << len(self.words)) - 1, 0, 0, 0
        earlier: dict[str, int] = {}
        for place, letter in enumerate(word):
            here = self._places[place] if place < len(self._places) else {}
            later = self._places[place + 1] if place + 1 < len(self._places) else {}
            same = exact & here.get(letter, 0)
            replaced = (replaced & here.get(letter, 0)) | (exact ^ same)
            longer = (longer | exact) & later.get(letter, 0)
            shorter = (shorter & earlier.get(letter, 0)) | exact
            exact, earlier = same, here
            if not (exact or replaced or longer or shorter):
                return
        size = len(word)
        found = (replaced & self._lengths.get(size, 0)) | ((longer | exact) & self._lengths.get(size + 1, 0)) | (shorter & self._lengths.get(size - 1, 0))
        while found:
            lowest = found & -found
            yield self.words[lowest.bit_length() - 1]
            found ^= lowest


def _near_in_bin(rows: pa.Table) -> pa.Table:
    """Every pair of near words of a bin, in both directions."""
    counts = dict(zip(rows["word"].to_pylist(), rows["n"].to_pylist(), strict=True))
    index = WordIndex(list(counts))
    pairs = [{"word": word, "near": near, "near_n": counts[near]} for word in counts for near in index.near(word)]
    return pa.Table.from_pylist(pairs, pa.schema({"word": pa.string(), "near": pa.string(), "near_n": pa.int64()}))


def _halved(keys: DataFrame) -> DataFrame:
    """Keys of each word for an error in either half of the letters ``begin`` to ``end`` that were free so far.

    A key holds the letters outside that half. ``size`` is the length of the shorter word of a pair.
    """
    middle = F.expr("CAST((begin + end) DIV 2 AS int)")
    halves = F.array(F.struct(F.col("begin"), middle.alias("end")), F.struct(middle.alias("begin"), F.col("end")))
    halved = keys.select("word", "n", "size", F.inline(halves))
    behind = F.col("size") - F.col("end")
    return halved.withColumn("key", F.xxhash64("size", "begin", "end", F.expr("left(word, begin)"), F.right("word", behind)))


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs ``word``, ``near`` (with its ``near_n``) of distinct ``words`` (word, n) that are one letter apart.

    Keys that too many words share are replaced by two longer ones until one letter is
    free, which only few words can share; so no task gets an unbounded group.
    """
    sizes = F.explode(F.array(F.length("word"), F.length("word") - 1))
    keys = words.select("word", "n", sizes.alias("size")).select("*", F.lit(0).alias("begin"), F.col("size").alias("end"))
    found = None
    while True:
        keys = stored(_halved(keys))
        shared = keys.groupBy("key").agg(F.count("*").alias("words")).where("words > 1")
        together = stored(keys.join(shared, "key"))
        whole = (F.col("words") <= MAX_SHARED) | (F.col("end") - F.col("begin") <= 1)
        ready = together.where(whole)
        bins = ready.count() // INDEX_WORDS + 1
        # A fixed number of tasks, as bins are small to move but long to search.
        dealt = ready.withColumn("bin", F.pmod("key", F.lit(bins))).repartition(bins // TASK_BINS + 1, "bin")
        near = dealt.groupBy("bin").applyInArrow(_near_in_bin, "word string, near string, near_n long")
        found = near if found is None else found.unionByName(near)
        keys = together.where(~whole).drop("key", "words")
        if keys.isEmpty():
            return found.distinct()


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and the ``root`` reached by following ``form`` as far as it goes; every round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = stored(roots.join(ahead, "root", "left"))
        roots = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.where("further IS NOT NULL").isEmpty():
            return roots


def spelling_forms(words: DataFrame, min_letters: int = 5, min_count: int = 3, min_ratio: int = 2) -> DataFrame:
    """The usual spelling of every word, from the occurrences in column ``word``.

    Words of at least ``min_letters`` letters and ``min_count`` occurrences (``n``) count.
    ``n_near`` of them are one letter away; the most frequent of those (ties: the smallest
    by code points) is the word's ``form``, with its ``form_n``, if it occurs at least ``min_ratio``
    times as often. ``root`` is where following forms ends, the word itself if it has none.
    Missing words are left out.
    """
    counted = stored(words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))
    best = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= min_ratio * F.col("n")
    known = stored(counted.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n"),
    ))
    roots = _last_forms(known.where("form IS NOT NULL"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
