"""Splitting labelled documents into parts for learning and for testing, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(key: str, folds: int, fold: int) -> Column:
    """True for rows whose CRC-32 of the key, as text, leaves ``fold``; false for a null key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows, those with the smallest hashes of ``key``.

    Finding the cut reads the key alone; the other columns are read for the
    chosen rows only. The same input always gives the same sample.
    """
    order = F.xxhash64(F.lit("sample"), F.col(key))
    cut = (rows.select(order.alias("order")).orderBy("order").limit(most)
           .agg(F.max("order")).first()[0])
    return rows.filter(order <= F.lit(cut)).limit(most)
