"""Language identification with averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of its hashed subwords (runs of three
and four bytes, word edges included). Embeddings and softmax are trained
together by stochastic gradient descent on a bounded sample of labelled texts.
A part of the sample is kept aside to calibrate the probabilities and to choose
the score below which a prediction should be rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermolog.llm.folds import bounded_sample, in_fold
from thermolog.llm.textblocks import CLASSES, LETTER, fold_case, row_sums, text_blocks

BUCKETS = 1 << 16
DIMENSIONS = 16
UNDETERMINED = "und"


def subwords(data: np.ndarray, starts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(positions, buckets) of the subwords of each length within a block of texts."""
    letters = CLASSES[data] == LETTER
    chars = np.where(letters, fold_case(data), 32).astype(np.uint32)
    found = []
    for size in (3, 4):
        count = len(data) - size + 1
        if count <= 0:
            continue
        keys = chars[:count].copy()
        inner = np.ones(count, bool)
        for step in range(1, size):
            keys |= chars[step:count + step] << np.uint32(8 * step)
            if step < size - 1:
                inner &= letters[step:count + step]
        crossing = starts[starts > 0, None] - np.arange(1, size)
        inner[crossing[(crossing >= 0) & (crossing < count)]] = False
        at = np.flatnonzero(inner)
        hashed = (keys[at] * np.uint32(2654435761)) ^ np.uint32(size * 0x5BD1E995 & 0xFFFFFFFF)
        found.append((at, ((hashed * np.uint32(0x85EBCA6B)) >> np.uint32(16)).astype(np.int32)))
    return found


@dataclass
class LanguageModel:
    """Per-bucket class scores (embedding times softmax weights), ready to average."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float
    reject_below: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Calibrated probabilities of each language, a row for each text."""
        sums = np.zeros((len(texts), len(self.languages)))
        counts = np.zeros(len(texts))
        for rows, starts, data in text_blocks(texts):
            for at, buckets in subwords(data, starts):
                firsts = np.searchsorted(at, starts)
                row_sums(np.ones(len(at)), rows, firsts, counts)
                for k in range(len(self.languages)):
                    part = np.zeros(len(texts))
                    row_sums(self.scores[k][buckets], rows, firsts, part)
                    sums[:, k] += part
        return softmax((sums / np.maximum(counts, 1)[:, None] + self.bias) / self.temperature)


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


@F.arrow_udf(T.StructType().add("buckets", T.ArrayType(T.IntegerType())).add("counts", T.ArrayType(T.IntegerType())))
def subword_counts(texts: pa.Array) -> pa.Array:
    """The distinct subword buckets of each text and how often each occurs."""
    found: list[list[np.ndarray]] = [[] for _ in range(len(texts))]
    for rows, starts, data in text_blocks(texts):
        for at, buckets in subwords(data, starts):
            parts = np.split(buckets, np.searchsorted(at, starts)[1:])
            for row, part in zip(rows, parts, strict=True):
                found[row].append(part)
    pairs = [np.unique(np.concatenate(f), return_counts=True) if f else ((), ()) for f in found]
    return pa.StructArray.from_arrays(
        [pa.array([p[k] for p in pairs], pa.list_(pa.int32())) for k in (0, 1)], ["buckets", "counts"])


def train_language_model(labelled: DataFrame, text: str, label: str, key: str, *, sample_rows: int = 4000,
                         epochs: int = 8, rate: float = 2.0, reject_share: float = 0.01) -> LanguageModel:
    """Fit on at most ``sample_rows`` of the rows with a text and a label.

    A tenth of the sample calibrates: it sets the temperature and the score that
    all but ``reject_share`` of its right predictions reach. Without any usable
    row the model knows no language and predicts ``und``.
    """
    usable = labelled.filter(F.col(text).isNotNull() & F.col(label).isNotNull() & F.col(key).isNotNull())
    sample = (bounded_sample(usable, key, sample_rows)
              .select(F.col(label).alias("label"), subword_counts(F.col(text)).alias("features"))
              .select("label", "features.*").toArrow())
    docs = [(name, np.asarray(b), np.asarray(c, float)) for name, b, c in
            zip(sample["label"].to_pylist(), *(sample[k].combine_chunks().to_numpy(zero_copy_only=False)
                                               for k in ("buckets", "counts")), strict=True) if len(b)]
    languages = sorted({d[0] for d in docs})
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS)), np.zeros(0), 1.0, 1.0)
    numbers = {name: k for k, name in enumerate(languages)}
    shuffled = np.random.default_rng(3)
    docs = [docs[i] for i in shuffled.permutation(len(docs))]
    kept = max(1, len(docs) // 10)
    held, learned = docs[:kept], docs[kept:] or docs
    embeddings = shuffled.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    weights = np.zeros((DIMENSIONS, len(languages)))
    bias = np.zeros(len(languages))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in shuffled.permutation(len(learned)):
            name, buckets, counts = learned[i]
            share = counts / counts.sum()
            mean = share @ embeddings[buckets]
            wrong = softmax((mean @ weights + bias)[None])[0]
            wrong[numbers[name]] -= 1
            change = weights @ wrong
            weights -= step * np.outer(mean, wrong)
            bias -= 0.01 * step * wrong
            embeddings[buckets] -= 10 * step * np.outer(share, change)
    scores = embeddings @ weights
    raw = np.array([(c / c.sum()) @ scores[b] + bias for _, b, c in held])
    truth = np.array([numbers[d[0]] for d in held])
    ways = np.geomspace(0.05, 20, 60)
    losses = [-np.log(softmax(raw / t)[np.arange(len(truth)), truth] + 1e-9).mean() for t in ways]
    temperature = float(ways[int(np.argmin(losses))])
    chances = softmax(raw / temperature)
    right = chances.max(axis=1)[chances.argmax(axis=1) == truth]
    reject = float(np.quantile(right, reject_share)) if len(right) else 1.0
    return LanguageModel(languages, np.ascontiguousarray(scores.T, np.float32), bias, temperature, reject)


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Struct (lang, score, accepted) for each text.

    ``lang`` is the likeliest language; ``und`` with score 0 where the text is
    null or has no letter, or where the model knows no language. ``accepted`` is
    false where the score doesn't reach the model's rejection threshold.
    """

    @F.arrow_udf("struct<lang:string,score:double,accepted:boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        langs = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if model.languages:
            lettered = np.array([t is not None and any(map(str.isalpha, t)) for t in _texts(texts)], bool)
            chances = model.probabilities(texts)
            langs[lettered] = np.array(model.languages, object)[chances.argmax(axis=1)][lettered]
            scores[lettered] = chances.max(axis=1)[lettered]
        accepted = (scores >= model.reject_below) & (langs != UNDETERMINED)
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores), pa.array(accepted)], ["lang", "score", "accepted"])

    return predict(text)


def _texts(texts: pa.Array):
    """The texts one by one, so that no batch is held as Python strings."""
    return (t.as_py() for t in texts)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document.

    Learns from three quarters of the documents (by a hash of their id) that have
    a text and a language; ``held_out`` marks the others. Rows with a null id are
    predicted, not learned from. Returns doc_id, held_out, lang_pred, score and
    accepted (false where the prediction is too unsure to rely on).
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = in_fold("doc_id", 4, 2)
    model = train_language_model(documents.filter(~held_out), "text", "lang", "doc_id")
    found = predict_language(F.col("text"), model)
    return (documents.select("doc_id", held_out.alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted"))
