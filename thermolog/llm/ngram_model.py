"""Logistic regression on hashed word n-grams, trained with follow-the-regularised-leader updates.

A text's features are its words and word pairs and, so that a rule learned on
one vocabulary holds for words never seen, the shapes of its words (letter case,
length, kind of character, whether the word before was the same) alone and in
pairs. A score is the mean weight of the text's features, a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermolog.llm.textblocks import CLASSES, fold_case, mix, row_sums, text_blocks, tokens

BUCKETS = 1 << 18
#: Features of a text sum to this, so that weights stay of the order of one.
SCALE = 20.0


def word_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (rows, firsts, buckets): the hashed n-grams of piece i begin at ``firsts[i]``, four to a word."""
    for rows, starts, data in text_blocks(texts):
        begins, ends, words = tokens(fold_case(data), starts)
        if not len(begins):
            continue
        firsts = np.searchsorted(begins, starts)
        upper = (data >= 65) & (data <= 90)
        same = np.zeros(len(words), np.uint64)
        same[1:] = words[1:] == words[:-1]
        shapes = (CLASSES[data[begins]].astype(np.uint64) | upper[begins].astype(np.uint64) << np.uint64(3)
                  | upper[ends - 1].astype(np.uint64) << np.uint64(4) | same << np.uint64(5)
                  | np.minimum(ends - begins, 40).astype(np.uint64) // np.uint64(4) << np.uint64(6))
        first = np.zeros(len(words), bool)
        first[firsts[firsts < len(words)]] = True
        both = []
        for salt, keys in enumerate((words, shapes)):
            before = np.roll(keys, 1)
            before[first] = 0
            both += [mix(keys + np.uint64(salt + 1)), mix(mix(before + np.uint64(salt + 11)) + keys)]
        buckets = (np.stack(both, axis=1) >> np.uint64(46)).astype(np.int32).ravel()
        yield rows, 4 * firsts, buckets


@F.arrow_udf(T.StructType().add("buckets", T.ArrayType(T.IntegerType())).add("counts", T.ArrayType(T.IntegerType())))
def ngram_counts(texts: pa.Array) -> pa.Array:
    """The distinct feature buckets of each text and how often each occurs."""
    found: list[list[np.ndarray]] = [[] for _ in range(len(texts))]
    for rows, firsts, buckets in word_features(texts):
        for row, part in zip(rows, np.split(buckets, firsts[1:]), strict=True):
            found[row].append(part)
    pairs = [np.unique(np.concatenate(f), return_counts=True) if f else ((), ()) for f in found]
    return pa.StructArray.from_arrays(
        [pa.array([p[k] for p in pairs], pa.list_(pa.int32())) for k in (0, 1)], ["buckets", "counts"])


@dataclass
class NgramModel:
    """One logistic regression per label, over the same features."""

    labels: list
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(words and marks, chances): a row for each text, with the chance of each label by itself.

        Empty texts get the bias alone.
        """
        counts = np.zeros(len(texts))
        sums = np.zeros((len(self.labels), len(texts)))
        for rows, firsts, buckets in word_features(texts):
            row_sums(np.ones(len(buckets), np.float32), rows, firsts, counts)
            for k, weights in enumerate(self.weights):
                row_sums(weights[buckets], rows, firsts, sums[k])
        return counts / 4, 1 / (1 + np.exp(-(SCALE * sums / np.maximum(counts, 1)).T - self.bias))


def train_ngram_model(labelled: DataFrame, text: str, label: str, *, labels: list | None = None, epochs: int = 6,
                      alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> NgramModel:
    """Fit one regression per label (all that occur, unless given) on every row of ``labelled``.

    The rows must be a bounded sample: their features, not their texts, are
    gathered in the driver. A label without examples, or without examples of
    anything else, gets that constant chance, smoothed.
    """
    rows = (labelled.filter(F.col(label).isNotNull())
            .select(F.col(label).alias("label"), ngram_counts(F.col(text)).alias("features"))
            .select("label", "features.*").toArrow())
    names = np.array(rows["label"].to_pylist(), object)
    docs = [example for batch in rows.to_batches() for example in _examples(batch)]
    labels = sorted(set(names)) if labels is None else labels
    order = np.random.default_rng(5)
    weights = np.zeros((len(labels), BUCKETS), np.float32)
    bias = np.zeros(len(labels))
    for k, name in enumerate(labels):
        truth = (names == name).astype(float)
        share = (truth.sum() + 0.5) / (len(truth) + 1)
        bias[k] = np.log(share / (1 - share))
        if 0 < truth.sum() < len(truth):
            weights[k], change = _follow_the_leader(docs, truth, bias[k], order, epochs, alpha, beta, l1, l2)
            bias[k] += change
    del docs, rows
    pa.default_memory_pool().release_unused()
    return NgramModel(labels, weights, bias)


def _examples(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets and counts of each row, as views of the batch's memory."""
    ends = np.cumsum(batch["buckets"].value_lengths().fill_null(0).to_numpy())
    buckets, counts = (batch[k].flatten().to_numpy() for k in ("buckets", "counts"))
    for start, end in zip([0, *ends[:-1]], ends, strict=False):
        yield buckets[start:end], counts[start:end]


def _follow_the_leader(docs, truth, bias, order, epochs, alpha, beta, l1, l2):
    """Weights by bucket and a change of the bias, after several passes over the examples.

    Each weight follows from the sums of its gradients and of their squares.
    """
    gradients, squares = np.zeros(BUCKETS), np.zeros(BUCKETS)
    moved, steps = 0.0, 1.0

    def current(buckets):
        z, n = gradients[buckets], squares[buckets]
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))

    for _ in range(epochs):
        for i in order.permutation(len(docs)):
            buckets, counts = docs[i]
            values = SCALE * counts / max(1, counts.sum())
            weights = current(buckets)
            wrong = 1 / (1 + np.exp(-(weights @ values + bias + moved))) - truth[i]
            gradient = wrong * values
            rate = (np.sqrt(squares[buckets] + gradient ** 2) - np.sqrt(squares[buckets])) / alpha
            gradients[buckets] += gradient - rate * weights
            squares[buckets] += gradient ** 2
            steps += wrong ** 2
            moved -= 0.1 * wrong / np.sqrt(steps)
    return current(np.arange(BUCKETS)).astype(np.float32), moved


def ngram_scores(text: Column, model: NgramModel) -> Column:
    """An array with the chance of each of the model's labels; null texts count as empty."""

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(list(model.scores(texts)[1]), pa.list_(pa.float64()))

    return score(text)
