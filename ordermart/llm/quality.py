"""Text quality from compression: does a text resemble good or bad labelled examples?

Two Zstandard dictionaries are built, one from texts labelled good and one from texts
labelled bad. A text is compressed with each, block by block, so that the dictionaries
count throughout a long text; the difference of the compressed sizes in relation to
their sum becomes a calibrated probability of being good.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.fitting import fit_logistic, held_out, labelled_sample, sigmoid
from ordermart.llm.tables import map_texts, read_table

#: Texts of each label that the model is fitted on, at most, and the longest of them.
MAX_TEXTS = 3_000
MAX_CHARS = 20_000
BLOCK_BYTES = 2_048
DICTIONARY_BYTES = 64_000
LEVEL = 1
KEEP_FROM = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text, and the calibration of their size difference."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Probability of being good for each text."""
        return sigmoid(_design(_sizes(texts, self.good, self.bad)) @ np.array(self.weights))


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False)


def _sizes(texts: Sequence[str], good: bytes, bad: bytes) -> np.ndarray:
    """Compressed bytes of each text with the good and with the bad dictionary, and its plain bytes."""
    with_good, with_bad = _compressor(good).compress, _compressor(bad).compress
    sizes = np.zeros((len(texts), 3))
    for row, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass")
        blocks = [data[start : start + BLOCK_BYTES] for start in range(0, len(data), BLOCK_BYTES)]
        sizes[row] = sum(len(with_good(b)) for b in blocks), sum(len(with_bad(b)) for b in blocks), len(data)
    return sizes


def _design(sizes: np.ndarray) -> np.ndarray:
    """Calibration inputs: a constant, the normalised difference, and how far it can be trusted."""
    good, bad, plain = sizes.T
    difference, trust = 10 * (bad - good) / np.maximum(good + bad, 1), np.minimum(1, plain / 500)
    density = (good + bad) / np.maximum(2 * plain, 50)
    return np.column_stack([np.ones(len(sizes)), difference, difference * trust, density, trust, density * trust])


def fit_quality(texts: Sequence[str], labels: Sequence[int]) -> QualityModel:
    """Build the dictionaries on half of the texts and calibrate on the other half.

    With fewer than 16 texts of either label there is nothing to compare with; every
    score is then the share of good texts.
    """
    marks = np.asarray(labels, dtype=float)
    dictionaries = []
    for label in (1, 0):
        own = [t.encode("utf-8", "surrogatepass") for t, mark in zip(texts[::2], marks[::2], strict=True) if mark == label and t]
        blocks = [data[start : start + BLOCK_BYTES] for data in own for start in range(0, len(data), BLOCK_BYTES)]
        try:
            dictionaries.append(zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes() if len(own) >= 8 else b"")
        except zstandard.ZstdError:  # too little or too uniform text
            dictionaries.append(b"".join(blocks)[:DICTIONARY_BYTES])
    if not all(dictionaries):
        share = float(np.clip(marks.mean(), 0.01, 0.99)) if len(marks) else 0.5
        return QualityModel(b"", b"", (float(np.log(share / (1 - share))), *[0.0] * 5))
    good, bad = dictionaries
    weights = fit_logistic(_design(_sizes(texts[1::2], good, bad)), marks[1::2])
    return QualityModel(good, bad, tuple(map(float, weights)))


def score_quality(df: DataFrame, column: str, model: QualityModel) -> DataFrame:
    """``df`` with ``column`` replaced by its quality ``score`` and ``predicted``: 1 if it is worth keeping.

    Whole texts are scored; a missing text counts as empty.
    """

    def scored(texts: list[str]) -> Iterator[tuple[float, int]]:
        return ((float(score), int(score >= KEEP_FROM)) for score in model.scores(texts))

    return map_texts(df, column, scored, "score double, predicted int")


def train_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """A model fitted on a bounded sample of labelled documents, leaving out the held-out fifth."""
    sample = labelled_sample(documents, labels.where(~held_out("doc_id", 5, 0)), "quality", MAX_TEXTS, MAX_CHARS)
    return fit_quality(sample["text"].tolist(), sample["label"].tolist())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document of ``folder``, and whether its label was held out."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train_quality(documents, read_table(spark, folder, "labels"))
    return score_quality(documents.withColumn("held_out", held_out("doc_id", 5, 0)), "text", model)
