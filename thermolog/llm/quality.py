"""A quality score for every document, learned from labelled ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolog.llm.folds import bounded_sample, in_fold
from thermolog.llm.ngram_model import NgramModel, ngram_scores, train_ngram_model

#: Documents that score below this are of poor quality.
THRESHOLD = 0.3


def train_quality(documents: DataFrame, labels: DataFrame, *, sample_rows: int = 6000) -> NgramModel:
    """Learn ``quality`` (1 good, 0 poor) from at most ``sample_rows`` labelled documents.

    ``labels`` has doc_id and quality. The sample is drawn from the labels, so
    the documents are read once and never shuffled.
    """
    usable = labels.select("doc_id", "quality").filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    sample = F.broadcast(bounded_sample(usable, "doc_id", sample_rows))
    return train_ngram_model(documents.select("doc_id", "text").join(sample, "doc_id"), "text", "quality", labels=[1])


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that aren't of poor quality, with all their columns, as learned from those with a label."""
    model = train_quality(documents, labels)
    return documents.filter(ngram_scores(F.col("text"), model)[0] >= THRESHOLD)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is of good quality, and a decision.

    Learns from four fifths of the labelled documents (by a hash of their id);
    ``held_out`` marks the others. Returns doc_id, held_out, score and predicted
    (1 from a score of 0.3 on). Null and empty texts get the chance of a text
    without words.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = in_fold("doc_id", 5, 0)
    model = train_quality(documents, labels.filter(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), ngram_scores(F.col("text"), model)[0].alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
