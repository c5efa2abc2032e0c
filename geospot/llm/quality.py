"""Text quality by a linear classifier on n-grams weighted by class (NB-SVM).

A text is the set of its word n-grams and of n-grams of word shapes (case, digits,
punctuation, repetition), hashed into a fixed number of features.  Each feature is scaled
by the logarithm of how much more often it occurs in good texts than in bad ones, and a
support vector machine with hinge loss, fitted by dual coordinate descent, weighs them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geospot.llm.labelled import labelled_sample
from geospot.llm.words import run_ids, word_ids

FEATURE_BITS = 20
#: Letters of either case and digits by kind; all other characters stand for themselves.
SHAPES = bytes(65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else 97 if b >= 97 and chr(b).isalpha() or b >= 128
               else b for b in range(256))
REPEATED = re.compile(rb"(.)\1+", re.DOTALL)
SAME_WORD = np.uint64(1)


def features(text: str | None) -> np.ndarray:
    """Sorted distinct features of a text."""
    data = (text or "").encode()
    words = word_ids(data.lower().split())
    shapes = word_ids(REPEATED.sub(rb"\1", data.translate(SHAPES)).split())
    shapes[1:][words[1:] == words[:-1]] = SAME_WORD
    runs = [run_ids(words, 1), run_ids(words, 2), *(~run_ids(shapes, k) for k in (1, 2, 3))]
    return np.unique((np.concatenate(runs) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32))


@dataclass
class QualityModel:
    """``weights`` already hold the log-count ratios; ``scale`` their squares for the norm."""

    weights: np.ndarray
    squares: np.ndarray
    slope: float
    offset: float

    def margin(self, found: np.ndarray) -> float:
        return float(self.weights[found].sum() / np.sqrt(self.squares[found].sum() + 1e-9))

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features(text)) + self.offset, -30, 30))))


def logistic_fit(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities (Newton's method)."""
    design, beta = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        curve = design.T @ (design * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        beta += np.linalg.solve(curve, design.T @ (y - p) - 1e-3 * beta)
    return float(beta[0]), float(beta[1])


def fit(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, passes: int = 15) -> QualityModel:
    """Fit on feature lists.  With labels of one kind only, every text scores their share."""
    size = 1 << FEATURE_BITS
    share = float(labels.mean()) if len(labels) else 0.5
    if share in (0.0, 1.0) or not len(labels):
        return QualityModel(np.zeros(size, np.float32), np.zeros(size, np.float32), 0.0,
                            {0.0: -30.0, 1.0: 30.0}.get(share, 0.0))
    counts = [1.0 + np.bincount(np.concatenate([r for r, y in zip(rows, labels) if y == kind]), minlength=size)
              for kind in (0, 1)]
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    signs = np.where(labels == 1, 1.0, -1.0)
    values = [ratio[r] / np.sqrt((ratio[r] ** 2).sum() + 1e-9) for r in rows]
    weights, duals, order = np.zeros(size), np.zeros(len(rows)), np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            if len(rows[i]):
                # The rows have length one, so the step needs no division.
                gradient = signs[i] * (weights[rows[i]] @ values[i]) - 1
                dual = min(max(duals[i] - gradient, 0.0), cost)
                if dual != duals[i]:
                    weights[rows[i]] += (dual - duals[i]) * signs[i] * values[i]
                    duals[i] = dual
    model = QualityModel((weights * ratio).astype(np.float32), (ratio ** 2).astype(np.float32), 1.0, 0.0)
    model.slope, model.offset = logistic_fit(np.array([model.margin(r) for r in rows]), labels)
    return model


def fit_quality(documents: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> QualityModel:
    """Learn from up to ``max_rows`` documents with a label in ``quality`` (1: good)."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(found, pa.list_(pa.int32()))],
                                             ["label", "features"])

    sample = labelled_sample(documents, labels, "quality", max_rows)
    rows = sample.mapInArrow(extract, "label int, features array<int>").toArrow()
    found = rows["features"].combine_chunks()
    return fit([found[k].values.to_numpy() for k in range(len(found))], rows["label"].to_numpy())


def quality_score(text: Column, model: QualityModel) -> Column:
    """The chance that a text is good; null and empty texts get that of no features."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(text) for text in texts], dtype=float)

    return score(text)
