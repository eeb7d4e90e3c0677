"""Mixing documents so that domains get set shares of all tokens.

No document belongs to one domain for sure: a classifier learned from labelled
documents gives each its chances of every domain. A rate for each document, how
often it should be read, is then fitted by least squares: the tokens that the
rates are expected to take from each domain come close to the target, and rates
stay close to one. The fit is a projected gradient descent over all documents.
Only the pull of each domain, one number a domain and step, goes through the
driver; a document's rate follows from its own chances and those pulls.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermolog.llm.folds import bounded_sample
from thermolog.llm.ngram_model import NgramModel, train_ngram_model
from thermolog.llm.written import unused, written

#: Shares of all tokens in a training mix, by language.
SHARES = {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13}


def train_domains(labelled: DataFrame, domain: str, domains: list[str], *, sample_rows: int = 4000) -> NgramModel:
    """Learn the domains from at most ``sample_rows`` rows of a labelled table (doc_id, text and ``domain``)."""
    usable = labelled.filter(F.col("doc_id").isNotNull() & F.col("text").isNotNull() & F.col(domain).isin(domains))
    return train_ngram_model(bounded_sample(usable, "doc_id", sample_rows), "text", domain, labels=domains)


def memberships(text: Column, model: NgramModel) -> Column:
    """Struct (n_tokens, chances) of each text; the chances of the domains sum to one."""

    @F.arrow_udf(T.StructType().add("n_tokens", T.LongType()).add("chances", T.ArrayType(T.DoubleType())))
    def score(texts: pa.Array) -> pa.Array:
        counts, chances = model.scores(texts)
        chances = chances / chances.sum(axis=1, keepdims=True)
        return pa.StructArray.from_arrays([pa.array(counts.astype(np.int64)), pa.array(list(chances), pa.list_(pa.float64()))],
                                          ["n_tokens", "chances"])

    return score(text)


@dataclass
class Rates:
    """Rates of documents as a function of their chances: the steps of the descent so far."""

    step: float
    ridge: float
    least: float
    most: float
    pulls: list[np.ndarray] = field(default_factory=list)

    def of(self, chances: Column, *, ahead: bool = False) -> Column:
        """The rate of each document; ``ahead``: where the next gradient is taken, further along the last step."""

        @F.arrow_udf(T.DoubleType())
        def follow(lists: pa.Array) -> pa.Array:
            own = np.asarray(lists.flatten()).reshape(len(lists), -1)
            last = rate = np.ones(len(lists))
            for k, pull in enumerate(self.pulls):
                there = rate + k / (k + 3) * (rate - last)
                last, rate = rate, np.clip(there - self.step * (own @ pull + self.ridge * (there - 1)), self.least, self.most)
            k = len(self.pulls)
            return pa.array(rate + k / (k + 3) * (rate - last) if ahead else rate)

        return follow(chances)


def fit_rates(members: DataFrame, targets: list[float], *, least: float = 0, most: float = 1e6, ridge: float = 1e-4,
              steps: int = 40, close: float = 1e-3) -> Rates:
    """Fit rates for documents with n_tokens and chances so that domain totals meet ``targets`` (tokens).

    Rates stay between ``least`` and ``most``. ``members`` is read once a step and should be written out. Stops when every
    total is within ``close`` of its target, in shares of all tokens, or after
    ``steps``. A domain that no document can belong to is left out of account.
    """
    size = len(targets)
    tokens = F.col("n_tokens")
    first = members.agg(F.sum(tokens), *[F.sum(tokens * F.col("chances")[i] * F.col("chances")[j])
                                         for i in range(size) for j in range(size)]).first()
    total = float(first[0] or 0)
    if not total:
        return Rates(0.0, 0.0, least, most)
    products = np.array(first[1:], float).reshape(size, size) / total
    natural = products.sum(axis=1)
    weights = np.where(natural > 1e-9, 1 / np.maximum(natural, 1e-9), 0)
    scaled = np.sqrt(weights)[:, None] * products * np.sqrt(weights)
    rates = Rates(1 / (float(np.linalg.eigvalsh(scaled)[-1]) + ridge), ridge, least, most)
    for _ in range(steps):
        rate = rates.of(F.col("chances"), ahead=True)
        reached = members.select(tokens, "chances", rate.alias("rate")).agg(
            *[F.sum(tokens * F.col("rate") * F.col("chances")[k]) for k in range(size)]).first()
        missing = (np.array(reached, float) - targets) / total
        if np.abs(missing[weights > 0]).max(initial=0) < close:
            break
        rates.pulls.append(weights * missing)
    return rates


def copies(rate: Column, *identity: str) -> Column:
    """How often to take a document: its rate, rounded up or down by a hash so that sums come out right."""
    chance = F.pmod(F.xxhash64(F.lit("copies"), *identity), F.lit(1 << 30)) / float(1 << 30)
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("int")).cast("int")


def repeat_for_shares(documents: DataFrame, shares: dict[str, float], domain: str) -> DataFrame:
    """The documents, each once at least, some several times so that domains get their ``shares`` of all tokens.

    The labelled table is the documents themselves, as far as ``domain`` is known.
    The mix is the smallest in which no domain has to lose tokens. Keeps all
    columns; an empty table stays empty.
    """
    model = train_domains(documents, domain, list(shares))
    members = documents.select(memberships(F.col("text"), model).alias("found")).select("found.*").transform(written)
    held = members.agg(*[F.sum(F.col("n_tokens") * F.col("chances")[k]) for k in range(len(shares))]).first()
    total = max((tokens or 0) / share for tokens, share in zip(held, shares.values(), strict=True))
    rates = fit_rates(members, [total * share for share in shares.values()], least=1)
    rate = rates.of(memberships(F.col("text"), model)["chances"])
    times = F.explode(F.sequence(F.lit(1), copies(rate, "doc_id", "text")))
    copy = unused(documents, "copy")
    return documents.select(*documents.columns, times.alias(copy)).drop(copy)


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to read each document so that languages get their ``SHARES`` of all tokens.

    Returns doc_id, n_tokens, the chance of each language, rate and copies. Null
    and empty texts have no tokens and the rate of a text that could be in any
    language.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = train_domains(documents, "lang", list(SHARES))
    members = (documents.select("doc_id", memberships(F.col("text"), model).alias("found"))
               .select("doc_id", "found.*").transform(written))
    total = members.agg(F.sum("n_tokens")).first()[0] or 0
    rates = fit_rates(members, [total * share for share in SHARES.values()])
    return (members.withColumn("rate", rates.of(F.col("chances")))
            .select("doc_id", "n_tokens", *[F.col("chances")[k].alias(name) for k, name in enumerate(SHARES)], "rate",
                    copies(F.col("rate"), "doc_id", "n_tokens", "chances").alias("copies")))
