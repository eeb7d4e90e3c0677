"""See what a topic actually holds: one schema inferred from all payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolog.session import ensure_checkpoint_dir

#: The entry for payloads that aren't JSON.
NOT_JSON = "_corrupt_record"


def infer_payload_fields(records: DataFrame, topic: str) -> DataFrame:
    """Every field in the non-empty payloads of ``topic``, with the narrowest type that holds all its values.

    Columns: topic, field (names joined by dots; one with a dot itself is in
    backticks), data_type, payloads (how many have a value there) and total
    (payloads read). Names that differ in case are different fields. A field that is
    an object in some payloads only is listed as VARIANT, besides the fields in it.

    Goes down one level of nesting at a time. Values stay where they are: each task
    merges the types it sees, and one row for each field is shuffled.
    """
    ensure_checkpoint_dir(records.sparkSession)
    texts = records.where((F.col("topic") == topic) & (F.length("value") > 0)).select(F.col("value").cast("string").alias("text"))
    level = texts.select(F.lit("").alias("field"), F.try_parse_json("text").alias("value"))
    seen = level.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("value").isNull()).alias("bad")).first()
    found = level.sparkSession.createDataFrame([(NOT_JSON, "STRING", seen.bad)] if seen.bad else [], "field string, data_type string, payloads long")
    while True:
        name = F.when(F.col("key").contains("."), F.concat(F.lit("`"), "key", F.lit("`"))).otherwise(F.col("key"))
        level = (level.select("field", F.explode(F.col("value").try_cast("map<string,variant>")).alias("key", "value"))
                 .select(F.concat("field", F.when(F.col("field") != "", ".").otherwise(""), name).alias("field"), "value"))
        fields = level.groupBy("field").agg(F.schema_of_variant_agg("value").alias("data_type"),
                                            F.count_if(F.schema_of_variant("value") != "VOID").alias("payloads")).checkpoint()
        if fields.isEmpty():
            break
        found = found.unionByName(fields.where(~F.col("data_type").startswith("OBJECT")))
    return found.select(F.lit(topic).alias("topic"), "field", "data_type", "payloads", F.lit(seen.total).alias("total"))
