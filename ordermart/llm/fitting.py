"""Shared parts of the text classifiers: bounded training samples and logistic regression."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: str, parts: int, part: int) -> Column:
    """Whether a row is kept from training: the CRC-32 of its key as text leaves ``part`` modulo ``parts``."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts == part, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, max_texts: int, max_chars: int) -> pd.DataFrame:
    """Texts with their 0/1 ``label``: at most ``max_texts`` of each label, none over ``max_chars``.

    Rows of ``labels`` without a key or with another label are left out. The choice
    depends only on the document ids. Columns: text, label.
    """
    keys = labels.select("doc_id", F.col(label).alias("label")).dropna().distinct()
    longest = F.length("text") <= max_chars
    sample = None
    for value in (0, 1):
        own = keys.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)
        sample = own if sample is None else sample.unionByName(own)
    chosen = documents.select("doc_id", "text").where(longest).join(F.broadcast(sample), "doc_id")
    return chosen.toPandas().sort_values("doc_id", ignore_index=True)[["text", "label"]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """The logistic function, without overflow."""
    return 1 / (1 + np.exp(-np.clip(values, -35, 35)))


def fit_logistic(design: np.ndarray, labels: np.ndarray, ridge: float = 1e-3, rounds: int = 50) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton's method; the first column is the constant."""
    weights = np.zeros(design.shape[1])
    penalty = ridge * len(labels) * np.eye(design.shape[1]) + 1e-9 * np.eye(design.shape[1])
    penalty[0, 0] = 1e-6
    for _ in range(rounds):
        chance = sigmoid(design @ weights)
        slope = design.T @ (chance - labels) + penalty @ weights
        curve = (design * (chance * (1 - chance))[:, None]).T @ design + penalty
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights
