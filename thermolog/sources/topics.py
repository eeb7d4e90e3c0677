"""Topic records as a bounded table or an unbounded stream.

A ``TopicSource`` is either a Kafka cluster (``format="kafka"``, options passed
through) or a folder of record files in the Kafka source's column layout
(``format="parquet"``), which is how recorded topic dumps are replayed offline.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolog.operators.records import distinct_records
from thermolog.schemas import RECORD_SCHEMA

DEFAULT_TOPICS = "sensor-test"


@dataclass(frozen=True)
class TopicSource:
    """Where records come from.

    ``path`` is a folder of record files or a single record file (file formats);
    ``options`` are handed to the reader unchanged (``kafka.bootstrap.servers``,
    ``maxOffsetsPerTrigger``, ``minPartitions``, ``maxFilesPerTrigger`` ...).
    """

    path: str | None = None
    format: str = "parquet"
    options: dict = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return self.format == "kafka"


def split_topics(topics) -> list[str]:
    """Topic names from a comma-separated string or a list; blanks are ignored."""
    names = topics.split(",") if isinstance(topics, str) else list(topics)
    out = [t.strip() for t in names if t and t.strip()]
    if not out:
        raise ValueError(f"no topic named in {topics!r}")
    return out


def check_start(starting_offsets: str, allowed: tuple[str, ...]) -> None:
    if starting_offsets not in allowed:
        raise ValueError(f"starting position {starting_offsets!r} is not one of {allowed}")


def read_topic(
    spark: SparkSession,
    source: TopicSource,
    topics=DEFAULT_TOPICS,
    starting_offsets: str = "earliest",
    distinct: bool = True,
) -> DataFrame:
    """Records of ``topics`` from the earliest offset to the current end.

    A bounded read cannot start at ``latest`` (there would be nothing to read),
    so that is refused. With ``distinct`` a replayed record appears once; callers
    that first narrow the rows (parse, project) pass ``distinct=False`` and drop
    copies afterwards, which shuffles far fewer bytes than the raw payloads.
    """
    if starting_offsets == "latest":
        raise ValueError("a bounded topic read starts at 'earliest'; 'latest' is refused")
    check_start(starting_offsets, ("earliest",))
    names = split_topics(topics)
    if source.is_kafka:
        df = (
            spark.read.format("kafka")
            .options(**source.options)
            .option("subscribe", ",".join(names))
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .load()
            .select([f.name for f in RECORD_SCHEMA.fields])
        )
    else:
        df = (
            spark.read.format(source.format)
            .schema(RECORD_SCHEMA)
            .options(**source.options)
            .load(source.path)
            .where(F.col("topic").isin(names))
        )
    return distinct_records(df) if distinct else df


def read_all_topics(spark: SparkSession, source: TopicSource, distinct: bool = False) -> DataFrame:
    """Every record of a file-backed dump, whatever its topic."""
    if source.is_kafka:
        raise ValueError("read_all_topics needs a file-backed source; name the topics for Kafka")
    df = spark.read.format(source.format).schema(RECORD_SCHEMA).options(**source.options).load(source.path)
    return distinct_records(df) if distinct else df


def _is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a file, on whatever filesystem holds it."""
    try:
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(p) and fs.getFileStatus(p).isFile()
    except Exception:
        # Without a JVM gateway (Spark Connect) only local paths can be checked.
        import os

        return os.path.isfile(path)


def read_topic_stream(
    spark: SparkSession,
    source: TopicSource,
    topics=DEFAULT_TOPICS,
    starting_offsets: str = "latest",
    all_topics: bool = False,
) -> DataFrame:
    """Subscribe to ``topics`` as an unbounded stream of records.

    ``starting_offsets`` applies only when the query's checkpoint holds no saved
    position. A file-backed source replays its folder from the first file, so it
    accepts ``earliest`` only; ``latest`` is a Kafka position.
    """
    names = None if all_topics else split_topics(topics)
    if source.is_kafka:
        # Kafka also takes per-partition positions as JSON, e.g. saved commits.
        if not starting_offsets.lstrip().startswith("{"):
            check_start(starting_offsets, ("earliest", "latest"))
        reader = spark.readStream.format("kafka").options(**source.options)
        reader = reader.option("subscribe", ",".join(names)) if names else reader.option("subscribePattern", ".*")
        return reader.option("startingOffsets", starting_offsets).load().select(
            [f.name for f in RECORD_SCHEMA.fields]
        )
    if starting_offsets != "earliest":
        raise ValueError("a file-backed topic stream starts at its first file; pass starting_offsets='earliest'")
    reader = spark.readStream.format(source.format).schema(RECORD_SCHEMA).options(**source.options)
    path = source.path
    if path and _is_file(spark, path):
        # A stream source watches a folder; a single dump file is read through
        # its folder with a name filter.
        parent, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        path = parent
    df = reader.load(path)
    return df if names is None else df.where(F.col("topic").isin(names))
