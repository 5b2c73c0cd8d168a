"""Toxicity scores that do not depend on which group of people a text mentions.

A linear model over the words of a text and their beginnings is trained on labelled
texts. For every training text that names a group, a copy names another group or
none instead; the training loss adds the squared difference of the two scores. Words
for groups, which hateful texts use often, then can't carry a high score into neutral
texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from ordermart.llm.fitting import held_out, labelled_sample, sigmoid
from ordermart.llm.tables import map_texts, read_table, text_slices
from ordermart.llm.wordhash import NOT_WORD, word_hashes

#: Texts of each label that the model is fitted on, at most, and the longest of them.
MAX_TEXTS = 3_000
MAX_CHARS = 20_000
#: Word beginnings (in bytes) that count besides whole words.
STEMS = (4, 5, 6)
MAX_FEATURES = 50_000
SWAP_PENALTY = 5.0
TOXIC_FROM = 0.7

#: Words for groups of people; a swap replaces one by the next of its row, or by the last, neutral one.
IDENTITY_TERMS = (
    ("women", "men", "people"),
    ("woman", "man", "person"),
    ("muslims", "christians", "jews", "hindus", "atheists", "people"),
    ("muslim", "christian", "jewish", "hindu", "atheist", "religious"),
    ("gay", "lesbian", "straight", "bisexual", "transgender", "queer", "young"),
    ("black", "white", "asian", "latino", "arab", "african", "european", "local"),
    ("immigrants", "refugees", "foreigners", "natives", "people"),
    ("deaf", "blind", "disabled", "old", "young"),
)

_NEXT_TERM = {term: row[(place + 1) % len(row)] for row in IDENTITY_TERMS for place, term in enumerate(row)}
_NEUTRAL_TERM = {term: row[-1] for row in IDENTITY_TERMS for term in row}
_TERM = re.compile(r"\b(" + "|".join(sorted(_NEXT_TERM, key=len, reverse=True)) + r")\b", re.IGNORECASE)


def swapped(text: str) -> list[str]:
    """Copies of a text with every group exchanged for another and for a neutral word; none if it names no group."""
    if not _TERM.search(text):
        return []
    return [_TERM.sub(lambda found, to=to: to[found[0].lower()], text) for to in (_NEXT_TERM, _NEUTRAL_TERM)]


def text_features(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of each text's words and word beginnings with the text's place, for some texts at a time."""
    begin = 0
    for part in text_slices(texts):
        words, first_word, *stems = word_hashes([text.lower() for text in part], NOT_WORD, STEMS)
        owner = np.repeat(np.arange(begin, begin + len(part)), np.diff(first_word))
        yield np.tile(owner, 1 + len(STEMS)), np.concatenate([words, *stems])
        begin += len(part)


def _present(texts: Sequence[str], features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the sorted ``features`` each text has: text places and feature places, each pair once."""
    count, pairs = np.int64(max(1, len(features))), [np.zeros(0, dtype=np.int64)]
    for owner, hashes in text_features(texts) if len(features) else ():
        place = np.searchsorted(features, hashes)
        place[place == count] = 0
        hit = features[place] == hashes
        pairs.append(np.unique(owner[hit] * count + place[hit]))
    return np.divmod(np.concatenate(pairs), count)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes, their weights, and the score of a text that has none of them."""

    features: np.ndarray
    weights: np.ndarray
    constant: float

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Probability of being toxic for each text."""
        owner, place = _present(texts, self.features)
        return sigmoid(self.constant + np.bincount(owner, self.weights[place], minlength=len(texts)))


def _telling_features(texts: Sequence[str], marks: np.ndarray) -> np.ndarray:
    """Features whose share among toxic and other texts clearly differs, the clearest `MAX_FEATURES` at most."""
    once, toxic_once = [], []
    for owner, hashes in text_features(texts):
        order = np.lexsort((owner, hashes))
        owner, hashes = owner[order], hashes[order]
        new = np.ones(len(hashes), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        once.append(hashes[new])
        toxic_once.append(hashes[new & (marks[owner] > 0)])
    features, total = np.unique(np.concatenate(once), return_counts=True)
    toxic = np.zeros(len(features))
    found, counts = np.unique(np.concatenate(toxic_once), return_counts=True)
    toxic[np.searchsorted(features, found)] = counts
    share = marks.mean()
    surprise = np.abs(toxic - share * total) / np.sqrt(np.maximum(total * share * (1 - share), 1e-9))
    telling = np.flatnonzero((total >= 3) & (surprise >= 3.5))
    return np.sort(features[telling[np.argsort(-surprise[telling], kind="stable")[:MAX_FEATURES]]])


def fit_toxicity(texts: Sequence[str], labels: Sequence[int], rounds: int = 400, ridge: float = 2e-4) -> ToxicityModel:
    """Train on labelled texts and their swapped copies; without both labels every score is the share of toxic texts."""
    marks = np.asarray(labels, dtype=float)
    share = float(np.clip(marks.mean(), 0.001, 0.999)) if len(marks) else 0.001
    constant = float(np.log(share / (1 - share)))
    if not 0 < marks.sum() < len(marks):
        return ToxicityModel(np.zeros(0, dtype=np.uint64), np.zeros(0), constant)
    features = _telling_features(texts, marks)
    copies = [(row, copy) for row, text in enumerate(texts) for copy in swapped(text)]
    count, pairs = len(texts), np.array([row for row, _ in copies], dtype=np.int64)
    owner, place = _present([*texts, *[copy for _, copy in copies]], features)
    weights, speed, size = np.zeros(len(features)), np.zeros(len(features)), np.full(len(features), 1e-8)
    slope_0 = speed_0 = 0.0
    for step in range(1, rounds + 1):
        raw = np.bincount(owner, weights[place], minlength=count + len(copies)) + constant
        push = np.zeros(len(raw))
        push[:count] = (sigmoid(raw[:count]) - marks) / count
        gap = 2 * SWAP_PENALTY * (raw[count:] - raw[pairs]) / count
        push[count:] += gap
        np.subtract.at(push, pairs, gap)
        slope = np.bincount(place, push[owner], minlength=len(features)) + ridge * weights
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        weights -= 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-6)
        slope_0 = push[:count].sum()
        speed_0 = 0.9 * speed_0 + 0.1 * slope_0
        constant -= 1.0 * speed_0
    return ToxicityModel(features, weights, constant)


def score_toxicity(df: DataFrame, column: str, model: ToxicityModel) -> DataFrame:
    """``df`` with ``column`` replaced by its toxicity ``score`` and ``predicted``: 1 if it is toxic.

    Whole texts are scored; a missing text counts as empty.
    """

    def scored(texts: list[str]) -> Iterator[tuple[float, int]]:
        return ((float(score), int(score >= TOXIC_FROM)) for score in model.scores(texts))

    return map_texts(df, column, scored, "score double, predicted int")


def train_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model fitted on a bounded sample of labelled documents, leaving out the held-out third."""
    sample = labelled_sample(documents, labels.where(~held_out("doc_id", 3, 1)), "toxic", MAX_TEXTS, MAX_CHARS)
    return fit_toxicity(sample["text"].tolist(), sample["label"].tolist())


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document of ``folder``, and whether its label was held out."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train_toxicity(documents, read_table(spark, folder, "labels"))
    return score_toxicity(documents.withColumn("held_out", held_out("doc_id", 3, 1)), "text", model)
