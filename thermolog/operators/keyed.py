"""The keyed reading table: one row per (deviceId, time), last arrival wins.

A keyed store overwrites by key. On files the same result is a query: keep,
per key, the row with the greatest version. It is written as a grouped
``max(struct(version..., values...))`` rather than a ``row_number`` window:

* the aggregate is partial on the map side, so each task ships at most one row
  per key it saw, and a key that receives a flood of messages (a busy gateway
  sending many readings in one second) never gathers in one task;
* no sort is needed, only a hash aggregate;
* a filter on a grouping column (``day``, ``deviceId``) is pushed below it to
  the scan.

Versions compare field by field; record versions are (timestamp, topic,
partition, offset), unique per record, so only identical replayed copies can
tie and any of them gives the same row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolog.schemas import ARRIVAL_ORDER, READING_COLUMNS, READING_KEY

READING_VALUES = [c for c in READING_COLUMNS if c not in READING_KEY]


def latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    with_order: bool = False,
) -> DataFrame:
    """Per ``key``, the ``values`` of the row with the greatest ``order`` tuple
    (and the ``order`` columns themselves with ``with_order``)."""
    winner = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])).alias("_w")
    out = [*values, *order] if with_order else list(values)
    return df.groupBy(*key).agg(winner).select(*key, *[F.col("_w").getField(c).alias(c) for c in out])


def resolve_readings(versioned: DataFrame, order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Readings with versions -> the keyed table (five stored columns).

    The survivor's whole row replaces earlier ones, nulls included.
    """
    resolved = latest_per_key(versioned, READING_KEY, order, READING_VALUES)
    return resolved.select(*READING_COLUMNS)


def overlay(layers: Sequence[DataFrame], extra_order: Sequence[str] | None = None) -> DataFrame:
    """Stack reading tables where a later layer replaces an earlier one by key.

    ``layers[0]`` has the lowest precedence. Each layer holds the five stored
    columns (plus ``extra_order`` columns that break ties inside a layer). The
    union is resolved with one grouped aggregate instead of chained joins, so
    the whole merge costs one shuffle however many layers there are.
    """
    extra_order = list(extra_order or [])
    types = {}
    for layer in layers:
        for f in layer.schema.fields:
            if f.name in extra_order:
                types.setdefault(f.name, f.dataType)
    tagged = []
    for rank, layer in enumerate(layers):
        cols = [F.lit(rank).alias("_layer")]
        for c in extra_order:
            cols.append(F.col(c) if c in layer.columns else F.lit(None).cast(types[c]).alias(c))
        tagged.append(layer.select(*READING_COLUMNS, *cols))
    stacked = tagged[0]
    for t in tagged[1:]:
        stacked = stacked.unionByName(t)
    resolved = latest_per_key(stacked, READING_KEY, ["_layer", *extra_order], READING_VALUES)
    return resolved.select(*READING_COLUMNS)
