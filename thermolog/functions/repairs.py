"""Mend messages of devices whose firmware misnames, quotes or misscales values.

Repaired are the known fields inside ``data`` and its ``location`` alone:

* a wrong field name stands for the right one where that is absent;
* text that is exactly a JSON number counts as that number;
* a time written as ``yyyy-MM-dd HH:mm:ss.SSS``, with ``T`` for the blank or ``Z``
  at the end if the device likes, is a UTC instant;
* a time that would be nearer to the record's own if multiplied by 1000 was in
  seconds.

Everything else is left for the envelope parser to judge.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermolog.functions.envelope import PARSE_OPTIONS, RAW_TOKEN_PATTERN, in_object, not_one_object, parse_whole

NUMBER = r"^-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?$"
FIELDS = T.MapType(T.StringType(), T.StringType())
#: A message with the fields of ``data`` as they are spelled, values as text.
AS_SENT = in_object(T.StructType([T.StructField("data", FIELDS)]))
TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}Z?$"


def _names(right: str, renames: Mapping[str, str]) -> list[str]:
    return [right, *[wrong for wrong, meant in renames.items() if meant == right]]


def _chosen(fields: Column, right: str, renames: Mapping[str, str]) -> Column:
    """Struct of the text that stands for ``right`` in a map of fields, and whether it had a wrong name."""
    absent = ~F.map_contains_key(fields, right)
    wrong = _names(right, renames)[1:]
    text = F.coalesce(*[F.try_element_at(fields, F.lit(n)) for n in (right, *wrong)])
    known = [F.map_contains_key(fields, n) for n in wrong]
    return F.struct(F.when(absent | F.lit(not wrong), text).otherwise(F.try_element_at(fields, F.lit(right))).alias("text"),
                    F.coalesce(absent & reduce(or_, known, F.lit(False)), F.lit(False)).alias("renamed"))


def _is_string(text: Column, path: list[str], renames: Mapping[str, str]) -> Column:
    """Whether the message holds a JSON string at ``path``, under whatever names."""
    parsed = F.try_parse_json(text)
    paths = ["$" + "".join(f"['{n}']" for n in names) for names in product(["data"], *[_names(n, renames) for n in path])]
    value = F.coalesce(*[F.try_variant_get(parsed, p, "variant") for p in paths])
    return F.coalesce(F.schema_of_variant(value) == "STRING", F.lit(False))


def _quoted(text: Column) -> Column:
    """A JSON string: the value in ``{"v":"..."}``."""
    return F.regexp_extract(F.to_json(F.struct(text.alias("v"))), r'(?s)^\{"v":(.*)\}$', 1)


def _token(text: Column) -> Column:
    """A number as it was written, anything else as a string, which no number field may hold."""
    return F.when(text.isNull(), "null").when(text.rlike(NUMBER), text).otherwise(_quoted(text))


def repair_records(records: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Records with ``value`` repaired as text, and ``repaired``: whether it had to be.

    ``renames`` maps wrong field names to right ones. A message that needs no repair,
    or isn't JSON, keeps its text to the letter; a repaired one holds the known
    fields alone.
    """
    text = F.col("value").cast("string")
    columns = [c for c in records.columns if c != "value"]

    def once(name: str, value: Column) -> Column:
        """A one-element explode, so that a value used in many places is computed once."""
        return F.explode(F.array(value)).alias(name)

    stage = records.select(*columns, text.alias("value")).select("*", once("_sent", parse_whole(F.col("value"), AS_SENT)))
    stage = stage.withColumn("_all", F.when(~not_one_object(F.col("value"), F.col("_sent")), F.col("_sent.message.data")))
    top = [_chosen(F.col("_all"), n, renames).alias(n) for n in ("deviceId", "temperature", "time", "location")]
    stage = stage.select("*", once("_top", F.struct(*top)))
    place = F.from_json("_top.location.text", FIELDS, PARSE_OPTIONS)
    stage = stage.select("*", once("_place", place))
    where = [_chosen(F.col("_place"), n, renames).alias(n) for n in ("latitude", "longitude")]
    stage = stage.select("*", once("_where", F.struct(*where)))

    # Text that looks like a number is either one or a quoted one. Few messages have quotes after these names.
    numbers = {"temperature": ["temperature"], "time": ["time"], "latitude": ["location", "latitude"], "longitude": ["location", "longitude"]}
    spelled = "|".join(re.escape(n) for right in numbers for n in _names(right, renames))
    texts = {n: F.col(f"_top.{n}.text" if len(path) == 1 else f"_where.{n}.text") for n, path in numbers.items()}
    quoted = F.col("value").rlike(f'"({spelled})"\\s*:\\s*"') & reduce(or_, [
        texts[n].rlike(NUMBER) & _is_string(F.col("value"), path, renames) for n, path in numbers.items()])

    time = texts["time"]
    written = F.when(time.rlike(TIME_TEXT), F.unix_millis(F.try_to_timestamp(
        F.concat(F.translate(F.substring(time, 1, 23), "T", " "), F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ss.SSSX"))))
    sent = F.coalesce(written.cast("double"), F.when(time.rlike(NUMBER), time.cast("double")))
    arrived = F.unix_millis("timestamp").cast("double")
    in_seconds = F.coalesce(F.abs(sent * 1000 - arrived) < F.abs(sent - arrived), F.lit(False))
    thousandfold = F.coalesce(written.cast("decimal(30,6)"), time.try_cast("decimal(30,6)")) * 1000
    whole = thousandfold.cast("decimal(38,0)")
    time_token = (F.when(in_seconds, F.when(whole == thousandfold, whole.cast("string")).otherwise(thousandfold.cast("string")))
                  .when(written.isNotNull(), written.cast("string")).otherwise(_token(time)))

    device = F.col("_top.deviceId.text")
    device_token = (F.when(device.isNull(), "null")
                    .when(device.rlike(RAW_TOKEN_PATTERN) & ~_is_string(F.col("value"), ["deviceId"], renames), device).otherwise(_quoted(device)))
    located = F.col("_top.location.text")
    place_token = (F.when(located.isNull(), "null").when(F.col("_place").isNull(), _quoted(located))
                   .otherwise(F.concat(F.lit('{"latitude":'), _token(texts["latitude"]), F.lit(',"longitude":'), _token(texts["longitude"]), F.lit("}"))))
    rebuilt = F.concat(F.lit('{"data":{"deviceId":'), device_token, F.lit(',"temperature":'), _token(texts["temperature"]),
                       F.lit(',"location":'), place_token, F.lit(',"time":'), time_token, F.lit("}}"))

    renamed = [F.col(f"_top.{n}.renamed") for n in ("deviceId", "temperature", "time", "location")]
    renamed += [F.col(f"_where.{n}.renamed") for n in ("latitude", "longitude")]
    needed = F.col("_all").isNotNull() & F.coalesce(reduce(or_, renamed) | quoted | written.isNotNull() | in_seconds, F.lit(False))
    stage = stage.select(*columns, "value", once("repaired", needed), rebuilt.alias("_rebuilt"))
    return stage.select(*columns, F.when(F.col("repaired"), F.col("_rebuilt")).otherwise(F.col("value")).alias("value"), "repaired")
