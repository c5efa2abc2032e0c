"""Toxicity by averaged subword embeddings and a linear softmax.

A word is the mean of the vectors of its character n-grams, a text the mean of its
words, and a linear softmax on top gives the class.  Vectors and softmax are trained
together by gradient descent.  An unseen spelling shares most n-grams with words that
were seen, so it scores like them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from geospot.llm.labelled import labelled_sample
from geospot.llm.quality import logistic_fit
from geospot.llm.words import powers, scramble

BUCKET_BITS = 18
SIZES = (4, 5)
DIMENSIONS = 2
#: Evidence that a subword may have by chance.
LEAST_EVIDENCE = 5.0
#: How strongly vectors are held near 0, those without much evidence above all.
PENALTY = 0.01
BASE = 0x100000001B3


def subwords(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of ``<word>``, and the position in ``words`` each belongs to.

    A word too short for an n-gram has itself as the only one.
    """
    data = np.frombuffer(b"".join(b"<%b>" % word for word in words), np.uint8).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    ends = np.cumsum(lengths)
    owner = np.repeat(np.arange(len(words)), lengths)
    left = ends[owner] - np.arange(len(data))
    buckets, owners = [], []
    for size in SIZES:
        gram = np.zeros(len(data), np.uint64)
        for k, power in enumerate(powers(BASE, size)):
            gram[:len(data) - k] += data[k:] * power
        # The first size also takes words that are shorter than it.
        whole = (left >= size) | (size == SIZES[0]) & (lengths[owner] < size) & (left == lengths[owner])
        gram[left < size] = scramble(gram[left < size] + lengths[owner][left < size].astype(np.uint64))
        buckets.append(scramble(gram[whole] + np.uint64(size)) >> np.uint64(64 - BUCKET_BITS))
        owners.append(owner[whole])
    return np.concatenate(buckets).astype(np.int64), np.concatenate(owners)


def bags(texts: list[str | None]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct words of some texts, and for each word of each text its number and its text."""
    seen: dict[bytes, int] = {}
    numbers = [np.array([seen.setdefault(word, len(seen)) for word in (text or "").encode().lower().split()],
                        np.int64) for text in texts]
    return list(seen), np.concatenate([np.empty(0, np.int64), *numbers]), np.repeat(
        np.arange(len(texts)), list(map(len, numbers)))


def mean_by(groups: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(groups, values, n) / np.maximum(np.bincount(groups, minlength=n), 1)


@dataclass
class ToxicityModel:
    """``logits``: the difference of both class scores for each subword's vector."""

    logits: np.ndarray
    slope: float
    offset: float

    def raw(self, texts: list[str | None]) -> np.ndarray:
        words, numbers, owner = bags(texts)
        if not words:
            return np.zeros(len(texts))
        buckets, word = subwords(words)
        return mean_by(owner, mean_by(word, self.logits[buckets], len(words))[numbers], len(texts))

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.raw(texts) + self.offset, -30, 30)))


def chances(logits: np.ndarray) -> np.ndarray:
    grown = np.exp(logits - logits.max(1, keepdims=True))
    return grown / grown.sum(1, keepdims=True)


class Bags:
    """Labelled texts as bags of words, and words as bags of subwords, in some ``parts`` to train on."""

    def __init__(self, texts: list[str | None], labels: np.ndarray, parts: np.ndarray) -> None:
        words, numbers, owner = bags(texts)
        self.labels, self.parts, self.n_words, self.n_texts = labels, parts, len(words), len(texts)
        # Each distinct word of each text, with its share of the text.
        pairs, times = np.unique(owner * max(len(words), 1) + numbers, return_counts=True)
        self.owner, self.number = np.divmod(pairs, max(len(words), 1))
        self.part = times / np.bincount(self.owner, times, len(texts))[self.owner]
        self.bucket, self.word = subwords(words) if words else (np.empty(0, np.int64),) * 2
        order = np.argsort(self.word, kind="stable")
        self.bucket, self.word = self.bucket[order].astype(np.int32), self.word[order].astype(np.int32)
        self.per_word = np.bincount(self.word, minlength=len(words))
        # How many texts of each part and class hold each subword; a few texts at a time.
        self.held = np.zeros((parts.max() + 1, 2, 1 << BUCKET_BITS), np.int32)
        ends = np.cumsum(self.per_word)
        for text in range(len(texts)):
            own = self.number[slice(*np.searchsorted(self.owner, (text, text + 1)))]
            size = self.per_word[own]
            places = np.arange(size.sum()) + np.repeat(ends[own] - np.cumsum(size), size)
            self.held[parts[text], labels[text], np.unique(self.bucket[places])] += 1

    def evidence(self, trained: np.ndarray) -> np.ndarray:
        """How surely each subword goes with one class: twice the log-likelihood ratio of its texts."""
        found = self.held[np.unique(self.parts[trained])].sum(0)
        total, out = found.sum(0), np.zeros(1 << BUCKET_BITS)
        for kind in (0, 1):
            rows = (self.labels[trained] == kind).sum()
            share = rows / trained.sum()
            for n, expected in ((found[kind], total * share), (rows - found[kind], (trained.sum() - total) * share)):
                out += 2 * np.where(n > 0, n * np.log(np.maximum(n, 1) / np.maximum(expected, 1e-9)), 0)
        return out

    def raw(self, logits: np.ndarray) -> np.ndarray:
        """The score of each text, as a model with these logits gives it."""
        words = np.bincount(self.word, logits[self.bucket], self.n_words) / np.maximum(self.per_word, 1)
        return np.bincount(self.owner, self.part * words[self.number], self.n_texts)

    def train(self, trained: np.ndarray, steps: int = 12) -> np.ndarray:
        """The logit of each subword after training vectors and softmax on whole parts of the texts.

        A subword moves the more, the surer it goes with one class; one that may do so by
        chance stays at 0.  So few labels, which chance fits with rare words, still teach.
        """
        size, share = 1 << BUCKET_BITS, float(self.labels[trained].mean()) if trained.any() else 0.0
        sure = np.maximum(self.evidence(trained) - LEAST_EVIDENCE, 0) if 0 < share < 1 else np.zeros(size)
        used = sure[self.bucket] > 0
        if not used.any():
            return np.zeros(size, np.float32)
        buckets, bucket = np.unique(self.bucket[used], return_inverse=True)
        word, sure = self.word[used], sure[buckets] / sure.max()
        per_word = np.maximum(self.per_word, 1)

        def forward(vectors: np.ndarray) -> np.ndarray:
            means = [np.bincount(word, v[bucket], self.n_words) / per_word for v in vectors]
            return np.stack([np.bincount(self.owner, self.part * m[self.number], self.n_texts) for m in means], 1)

        def backward(slopes: np.ndarray) -> np.ndarray:
            words = [np.bincount(self.number, self.part * slopes[self.owner, k], self.n_words) / per_word
                     for k in range(DIMENSIONS)]
            return np.stack([np.bincount(bucket, w[word], len(buckets)) for w in words])

        # How much each subword can move the texts.
        reach = np.bincount(bucket, (np.bincount(self.number, self.part ** 2, self.n_words) / per_word ** 2)[word])
        held_back = PENALTY * reach.mean() / sure
        softmax, bias = np.random.default_rng(0).normal(0, 1.0, (2, DIMENSIONS)), np.log([1 - share, share])
        vectors, hidden = np.zeros((DIMENSIONS, len(buckets))), np.zeros((self.n_texts, DIMENSIONS))
        target = np.stack([self.labels == 0, self.labels == 1], 1).astype(float)
        for _ in range(steps):
            logits = hidden @ softmax.T + bias
            wrong = (target - chances(logits)) * trained[:, None]
            step = (backward(wrong @ softmax) - held_back * vectors) / (reach + held_back)
            moved = forward(step)
            change, length = moved @ softmax.T, 0.0
            for _ in range(20):  # Newton's method for the best length of this step
                p = chances(logits + length * change)
                rise = ((target - p) * change)[trained].sum() - (held_back * step * (vectors + length * step)).sum()
                bend = ((p * change ** 2).sum(1) - (p * change).sum(1) ** 2)[trained].sum()
                length += 0.7 * rise / (bend + (held_back * step ** 2).sum() + 1e-12)
            vectors, hidden = vectors + length * step, hidden + length * moved
            wrong = (target - chances(hidden @ softmax.T + bias)) * trained[:, None]
            softmax += wrong.T @ hidden / ((hidden ** 2).sum() + 1e-9)
            bias += wrong.sum(0) / trained.sum()
        out = np.zeros(size, np.float32)
        out[buckets] = (softmax[1] - softmax[0]) @ vectors
        return out


def fit(texts: list[str | None], labels: np.ndarray) -> ToxicityModel:
    """Train on texts with labels 0 and 1.  With one kind only, every text scores their share.

    Scores become probabilities by cross-fitting: each fifth of either class is scored by a
    model that was trained on the rest.  Neighbours in ``texts`` fall into the same fifth.
    """
    share = float(labels.mean()) if len(labels) else 0.5
    if share in (0.0, 1.0) or not len(labels):
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), 0.0, {0.0: -30.0, 1.0: 30.0}.get(share, 0.0))
    fifth = np.zeros(len(labels), int)
    for kind in (0, 1):
        rows = np.flatnonzero(labels == kind)
        fifth[rows] = np.arange(len(rows)) * 5 // len(rows)
    known, raw = Bags(texts, labels, fifth), np.zeros(len(labels))
    for part in range(5):
        raw[fifth == part] = known.raw(known.train(fifth != part))[fifth == part]
    spread = raw.std() + 1e-12
    slope, offset = logistic_fit(raw / spread, labels)
    return ToxicityModel(known.train(np.ones(len(labels), bool)), slope / spread, offset)


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_rows: int = 4_000) -> ToxicityModel:
    """Learn from up to ``max_rows`` documents with a label in ``toxic`` (1: toxic).

    The texts are sorted first, so the model does not depend on how rows are partitioned.
    """
    rows = labelled_sample(documents, labels, "toxic", max_rows).toArrow().sort_by(
        [("text", "ascending"), ("label", "ascending")])
    return fit(rows["text"].to_pylist(), rows["label"].to_numpy())


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for each input row; null and empty texts get the score of no words."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(shared.value.scores(part["text"].to_pylist()))], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
