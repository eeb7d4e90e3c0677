"""Erasing devices: which stored rows and messages name them, and what is left without those.

Device ids are exact text. They come as a list, as a request names them, and travel
with the plan, so that every table is filtered where it is read, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ids that one run takes; more are erased in several runs.
MOST_DEVICES = 10_000

#: A quote and, behind it, all up to the next quote that no backslash escapes. As only the
#: opening quote is used up, a stray quote earlier in a broken payload hides nothing.
QUOTED = r'(?s)"(?=([^"\\]*+(?:\\.[^"\\]*+)*+)")'


def listed(devices: Iterable[str]) -> list[str]:
    """The ids, each once, in order; refuses a single text, nulls and lists too long for a plan."""
    if isinstance(devices, str):
        raise ValueError("name the devices in a list")
    ids = list(dict.fromkeys(devices))
    if not all(isinstance(i, str) for i in ids):
        raise ValueError("a device id is a text")
    if len(ids) > MOST_DEVICES:
        raise ValueError(f"{len(ids)} devices; erase at most {MOST_DEVICES} in one run")
    return ids


def _quoted(text: Column) -> Column:
    """All quoted strings of a text, with their escapes resolved."""
    def plain(found: Column) -> Column:
        parsed = F.from_json(F.concat(F.lit('["'), found, F.lit('"]')), "array<string>")
        return F.when(found.contains("\\"), F.coalesce(F.get(parsed, F.lit(0)), found)).otherwise(found)

    return F.transform(F.regexp_extract_all(text, F.lit(QUOTED), F.lit(1)), plain)


def named_devices(devices: list[str]) -> Column:
    """Those of ``devices`` that a record names: by its key, or by a complete quoted string anywhere in its payload.

    The payload needn't be valid JSON. An escaped character counts as the character
    itself, also for the quotes of a JSON text inside a string.
    """
    text = F.coalesce(F.col("value").cast("string"), F.lit(""))
    inner = F.when(text.contains('\\"'), _quoted(F.replace(text, F.lit('\\"'), F.lit('"')))).otherwise(F.array().cast("array<string>"))
    held = F.concat(F.array(F.col("key").cast("string")), _quoted(text), inner)
    return F.array_distinct(F.filter(held, lambda name: name.isin(devices)))


def records_without(records: DataFrame, devices: list[str]) -> DataFrame:
    """The records, bounded or a stream, that name none of ``devices``, unchanged."""
    return records.where(F.size(named_devices(devices)) == 0) if devices else records


def rows_without(rows: DataFrame, devices: list[str]) -> DataFrame:
    """The rows of a store whose deviceId is none of ``devices``, unchanged."""
    return rows.where(F.col("deviceId").isNull() | ~F.col("deviceId").isin(devices)) if devices else rows


def receipt(stores: dict[str, DataFrame], topics: dict[str, DataFrame], devices: list[str]) -> DataFrame:
    """How many rows of each table name each of ``devices``, copies included; 0 where none does.

    A record that names two devices counts for both.
    """
    spark = next(iter([*stores.values(), *topics.values()])).sparkSession
    sources = F.explode(F.array(*[F.lit(name) for name in [*stores, *topics]]))
    wanted = spark.createDataFrame([(d,) for d in devices], "deviceId string").select("deviceId", sources.alias("source"))
    found = [rows.where(F.col("deviceId").isin(devices)).select("deviceId", F.lit(name).alias("source")) for name, rows in stores.items()]
    found += [rows.select(F.explode(named_devices(devices)).alias("deviceId"), F.lit(name).alias("source")) for name, rows in topics.items()]
    counts = None
    for rows in found:
        part = rows.groupBy("deviceId", "source").agg(F.count(F.lit(1)).alias("removed"))
        counts = part if counts is None else counts.unionByName(part)
    return wanted.join(counts, ["deviceId", "source"], "left").select(
        "deviceId", "source", F.coalesce("removed", F.lit(0)).cast("long").alias("removed"))
