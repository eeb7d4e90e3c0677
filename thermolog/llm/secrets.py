"""Finding secrets in text: known forms, and runs of characters that look random.

Known forms are assignments to a secret's name, access keys and long hexadecimal
numbers. Other runs are judged by two character Markov models, one of random
strings and one of ordinary identifiers: a run is a secret where the random
model explains it so much better that chance is ruled out.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermolog.llm.folds import bounded_sample
from thermolog.llm.written import unused

ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Runs that the Markov models judge.
RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Any text with a secret matches this; it is searched in linear time over a whole batch.
POSSIBLE = r"(?i)password|passwd|secret|token|api_?key|[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SPANS = T.ArrayType(T.StructType().add("kind", T.StringType()).add("start", T.IntegerType()).add("end", T.IntegerType()))


@dataclass
class RandomnessModel:
    """Log-likelihood ratio, random against ordinary, of each pair of neighbouring characters."""

    ratios: np.ndarray

    def score(self, run: str) -> float:
        """Mean log-likelihood ratio for a character of the run."""
        codes = np.array([ALPHABET.index(c) for c in run])
        return float(self.ratios[codes[:-1], codes[1:]].mean())


def train_randomness(random: list[str], ordinary: list[str]) -> RandomnessModel:
    """Fit both Markov models to labelled samples; characters outside the alphabet part a sample in two."""

    def transitions(samples: list[str]) -> np.ndarray:
        counts = np.full((len(ALPHABET), len(ALPHABET)), 0.1)
        for sample in samples:
            for run in re.findall(r"[A-Za-z0-9+/_=-]{2,}", sample):
                codes = [ALPHABET.index(c) for c in run]
                np.add.at(counts, (codes[:-1], codes[1:]), 1)
        return np.log(counts / counts.sum(axis=1, keepdims=True))

    return RandomnessModel(transitions(random) - transitions(ordinary))


def random_samples(count: int = 4000, length: int = 40) -> list[str]:
    """Keys as generators make them: characters drawn evenly from the usual alphabets."""
    draw = np.random.default_rng(11)
    alphabets = [ALPHABET[:62], ALPHABET[:64], "0123456789abcdef", ALPHABET[:26] + ALPHABET[52:62]]
    return ["".join(draw.choice(list(alphabets[i % 4]), length)) for i in range(count)]


def ordinary_samples(documents: DataFrame, sample_rows: int = 1000) -> list[str]:
    """Distinct words of at most ``sample_rows`` documents, without those in a known form of secret."""
    words = (bounded_sample(documents.select("doc_id", "text").filter("doc_id IS NOT NULL AND text IS NOT NULL"), "doc_id", sample_rows)
             .select(F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit("([A-Za-z_-]{4,40})")))).alias("word"))
             .distinct().orderBy(F.xxhash64("word")).limit(100_000))
    return [r.word for r in words.collect()]


def spans_of(text: str, model: RandomnessModel, least: float) -> list[tuple[int, int, str]]:
    """(start, kind number, end) of every secret, in that order.

    Runs that overlap a known form are that secret, not another. A run counts as
    random only with a digit and a letter in it.
    """
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), kind, m.end()) for kind, form in ((1, ACCESS), (2, HEX)) for m in form.finditer(text)]
    for run in RUN.finditer(text):
        word = run[0]
        if (any(map(str.isdigit, word)) and any(map(str.isalpha, word))
                and not any(s < run.end() and run.start() < e for s, _, e in found) and model.score(word) >= least):
            found.append((run.start(), 3, run.end()))
    return sorted(found)


def find_secrets(text: Column, model: RandomnessModel, *, least: float = 1.0) -> Column:
    """Spans (kind, start, end) in code points, by start; none in a null or empty text.

    ``least`` is the mean log-likelihood ratio for a character from which a run
    counts as random.
    """

    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        possible = pc.fill_null(pc.match_substring_regex(texts, POSSIBLE), False).to_numpy(zero_copy_only=False)
        found: list[list] = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(possible):
            found[row] = [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in spans_of(texts[row].as_py(), model, least)]
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return scan(text)


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans are replaced together."""
    start = F.aggregate(
        spans, F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda a, s: F.when(s["end"] <= a["at"], a).otherwise(F.struct(
            F.when(s["start"] < a["at"], a["done"])
            .otherwise(F.concat(a["done"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit(mark))).alias("done"),
            s["end"].alias("at"))))
    parts = F.when(F.size(spans) > 0, start)
    return F.when(F.size(spans) > 0, F.concat(parts["done"], F.substring(text, parts["at"] + 1, F.length(text)))).otherwise(text)


def without_secrets(documents: DataFrame) -> DataFrame:
    """The documents with every secret in ``text`` replaced by a mark, and ``n_chars`` counted anew where there is one."""
    model = train_randomness(random_samples(), ordinary_samples(documents))
    spans = unused(documents, "spans")
    found = documents.withColumn(spans, find_secrets(F.col("text"), model)).withColumn("text", redact(F.col("text"), F.col(spans)))
    if "n_chars" in documents.columns:
        changed = F.when(F.size(spans) > 0, F.length("text")).otherwise(F.col("n_chars"))
        found = found.withColumn("n_chars", changed.cast(documents.schema["n_chars"].dataType))
    return found.select(*documents.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the known forms and where all of them are.

    Returns doc_id, n_assign, n_access, n_hex, spans (``kind:start:end`` joined by
    commas, by start) and base_sha256, the digest of the known forms written the
    same way. Null and empty texts have no secrets.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = train_randomness(random_samples(), ordinary_samples(documents))
    found = documents.select("doc_id", find_secrets(F.col("text"), model).alias("found"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, KINDS[:3]), F.sha2(written(F.filter("found", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
                        written(F.col("found")).alias("spans"))
