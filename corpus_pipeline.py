"""From raw documents to token ids for training: the stages of corpus preparation, in order.

Each stage takes the documents that the one before returned and writes its own
to the shared folder, so that a run survives lost executors.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolog.llm.mixing import SHARES, repeat_for_shares
from thermolog.llm.quality import good_documents
from thermolog.llm.secrets import without_secrets
from thermolog.llm.sentencepieces import default_model, encode_pieces, read_model
from thermolog.llm.shingle_join import one_of_each_group
from thermolog.session import new_work_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: Bytes of texts that go to a Python worker at once, so that its memory doesn't depend on how long texts are.
BATCH_BYTES = 4 << 20


def in_small_batches(stage: Stage) -> Stage:
    """The stage, with the session's Arrow batches bounded by ``BATCH_BYTES`` from then on, as its result is computed later."""

    @wraps(stage)
    def bounded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
        return stage(spark, docs, folder)

    return bounded


@in_small_batches
def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents of poor quality."""
    return good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


@in_small_batches
def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group that shares four fifths of its five-word sequences."""
    return one_of_each_group(docs, size=5, percent=80)


@in_small_batches
def secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Blanks out secrets."""
    return without_secrets(docs)


@in_small_batches
def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats documents so that languages get their shares of all tokens."""
    return repeat_for_shares(docs, SHARES, "lang")


@in_small_batches
def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turns texts into piece ids."""
    ids = encode_pieces(F.col("text"), read_model(spark, default_model()))
    return docs.select("doc_id", ids.alias("token_ids")).withColumn("n_tokens", F.coalesce(F.size("token_ids"), F.lit(0)))


STAGES = [("quality", quality), ("near duplicates", near_duplicates), ("secrets", secrets), ("mixing", mixing), ("tokens", tokens)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = new_work_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{work}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
