"""Ordered per-series questions without one task per series.

A window partitioned by device alone sends a device's whole history to one
task, and one busy device can hold a large share of all rows. These helpers
split each series into *buckets* that keep its order (a UTC day of ``time``
for the keyed store, which holds at most 86,400 rows per device and day; an
arrival minute for raw records; a block of offsets for a topic partition). The
window runs per (series, bucket), and the little that crosses a bucket edge —
the last row, a running maximum, the last few rows — is carried over through a
small per-(series, bucket) table that is windowed by series. Results equal
those of one window over the whole series.

The per-bucket table is a hash aggregate with map-side partials (one row per
series and bucket per task), windowed by series over buckets only, and joined
back on (series, bucket): adaptive execution broadcasts it when it is small
and otherwise joins it by shuffle against the big window's existing
partitioning, so the big side is shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermolog.functions.timefn import SECONDS_PER_DAY, epoch_seconds
from thermolog.session import ensure_checkpoint_dir, new_work_dir

BUCKET = "_bucket"


def day_bucket(ts: str = "time") -> Column:
    """Bucket of a timestamp: whole UTC days since the epoch."""
    return F.floor(epoch_seconds(ts) / F.lit(SECONDS_PER_DAY))


def with_previous(
    df: DataFrame,
    series: Sequence[str],
    bucket: Column,
    order: Sequence[str],
    carry: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for every ``c`` in ``order + carry``: that column's
    value on the previous row of the same series (null on its first row).

    ``bucket`` must not decrease along ``order`` within a series.
    """
    keys = [*series, BUCKET]
    fields = [*order, *carry]
    staged = df.withColumn(BUCKET, bucket).withColumn("_rec", F.struct(*[F.col(c) for c in fields]))
    w = Window.partitionBy(*keys).orderBy(*order)
    windowed = staged.withColumn("_prev", F.lag("_rec").over(w))
    # Last row of each bucket, then the previous bucket's last row per bucket.
    if len(order) == 1:
        # max / max_by on fixed-width columns keep the aggregate hash-based
        # (a struct-valued max_by would fall back to a sort-based aggregate).
        o = order[0]
        parts = [F.max(o).alias(o), *[F.max_by(c, o).alias(c) for c in carry]]
        last = staged.groupBy(*keys).agg(*parts).select(*keys, F.struct(*fields).alias("_last"))
    else:
        last = windowed.groupBy(*keys).agg(F.max_by("_rec", F.struct(*[F.col(c) for c in order])).alias("_last"))
    carried = last.select(
        *keys, F.lag("_last").over(Window.partitionBy(*series).orderBy(BUCKET)).alias("_carry")
    )
    joined = windowed.join(carried, keys, "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    out = joined.select(*df.columns, *[prev.getField(c).alias(prefix + c) for c in fields])
    return out


def with_running_max(
    df: DataFrame,
    series: Sequence[str],
    bucket: Column,
    order: Sequence[str],
    value: Column,
    name: str,
    include_current: bool = True,
) -> DataFrame:
    """Add ``name``: the maximum of ``value`` over the series' rows up to this
    one in ``order`` (``include_current=False``: strictly before it)."""
    keys = [*series, BUCKET]
    staged = df.withColumn(BUCKET, bucket).withColumn("_v", value)
    end = Window.currentRow if include_current else -1
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    windowed = staged.withColumn("_in", F.max("_v").over(w))
    totals = windowed.groupBy(*keys).agg(F.max("_v").alias("_bmax"))
    before = Window.partitionBy(*series).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*keys, F.max("_bmax").over(before).alias("_carry"))
    joined = windowed.join(carried, keys, "left")
    return joined.select(*df.columns, F.greatest("_in", "_carry").alias(name))


def with_trailing_mean(
    df: DataFrame,
    series: Sequence[str],
    bucket: Column,
    order: str,
    value: str,
    rows: int,
    name: str,
) -> DataFrame:
    """Add ``name``: mean of the non-null ``value`` over this row and the
    ``rows - 1`` rows before it in the series (null when all are null).

    Rows from earlier buckets enter through each bucket's last ``rows - 1``
    rows, gathered per series over at most ``rows - 1`` earlier buckets.
    """
    k = rows - 1
    keys = [*series, BUCKET]
    staged = df.withColumn(BUCKET, bucket)
    w = Window.partitionBy(*keys).orderBy(order)
    frame = w.rowsBetween(-k, Window.currentRow)
    windowed = staged.select(
        "*",
        F.row_number().over(w).alias("_rn"),
        F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(order).desc())).alias("_rn_desc"),
        F.sum(value).over(frame).alias("_s"),
        F.count(value).over(frame).alias("_c"),
    )
    # Each bucket's last k rows as an ordered array of (order, value).
    tails = (
        windowed.where(F.col("_rn_desc") <= k)
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_list(F.struct(F.col(order), F.col(value)))).alias("_tail"))
    )
    prev_buckets = Window.partitionBy(*series).orderBy(BUCKET).rowsBetween(-k, -1)
    carried = tails.select(*keys, F.collect_list("_tail").over(prev_buckets).alias("_tails"))
    carried = carried.select(*keys, F.array_sort(F.flatten("_tails")).alias("_carry"))
    joined = windowed.join(carried, keys, "left")
    # Rows before the k-th of a bucket borrow the last (k + 1 - rn) carried rows.
    need = F.greatest(F.lit(k + 1) - F.col("_rn"), F.lit(0))
    have = F.coalesce(F.size("_carry"), F.lit(0))
    take = F.least(need, have)
    borrowed = F.when(take > 0, F.slice(F.col("_carry"), have - take + 1, take)).otherwise(F.array())
    vals = F.transform(borrowed, lambda x: x.getField(value))
    b_sum = F.aggregate(vals, F.lit(0).cast("long"), lambda acc, x: acc + F.coalesce(x.cast("long"), F.lit(0)))
    b_cnt = F.aggregate(vals, F.lit(0).cast("long"), lambda acc, x: acc + F.when(x.isNull(), 0).otherwise(1))
    total = F.coalesce(F.col("_s").cast("long"), F.lit(0)) + b_sum
    count = F.col("_c") + b_cnt
    mean = F.when(count > 0, total.cast("double") / count)
    return joined.select(*df.columns, mean.alias(name))


def gaps_longer_than(readings: DataFrame, seconds: int = 1800) -> DataFrame:
    """Consecutive stored rows of a device more than ``seconds`` apart."""
    base = readings.select("deviceId", "time")
    prev = with_previous(base, ["deviceId"], day_bucket("time"), ["time"], [])
    gap = epoch_seconds("time") - epoch_seconds("prev_time")
    return prev.where(F.col("prev_time").isNotNull() & (gap > seconds)).select(
        "deviceId", F.col("prev_time").alias("gap_start"), F.col("time").alias("gap_end"), gap.alias("gap_seconds")
    )


def sessions(readings: DataFrame, silence_seconds: int = 1800) -> DataFrame:
    """Activity sessions: runs of rows at most ``silence_seconds`` apart."""
    base = readings.select("deviceId", "time", "temperature")
    prev = with_previous(base, ["deviceId"], day_bucket("time"), ["time"], [])
    starts = F.col("prev_time").isNull() | (
        (epoch_seconds("time") - epoch_seconds("prev_time")) > silence_seconds
    )
    flagged = prev.select("deviceId", "time", "temperature", F.when(starts, F.col("time")).alias("_start"))
    labelled = with_running_max(
        flagged, ["deviceId"], day_bucket("time"), ["time"], F.col("_start"), "session_start"
    )
    return labelled.groupBy("deviceId", "session_start").agg(
        F.max("time").alias("session_end"),
        F.count(F.lit(1)).alias("readings"),
        F.max("temperature").alias("maxTemperature"),
    ).select("deviceId", "session_start", "session_end", "readings", "maxTemperature")


def temperature_spikes(readings: DataFrame, jump: int = 20) -> DataFrame:
    """Rows whose temperature differs by ``jump`` or more from the device's
    previous non-null temperature."""
    base = readings.where(F.col("temperature").isNotNull()).select("deviceId", "time", "temperature")
    prev = with_previous(base, ["deviceId"], day_bucket("time"), ["time"], ["temperature"])
    delta = F.col("temperature") - F.col("prev_temperature")
    return prev.where(F.col("prev_time").isNotNull() & (F.abs(delta) >= jump)).select(
        "deviceId",
        "time",
        "temperature",
        F.col("prev_time").alias("previous_time"),
        F.col("prev_temperature").alias("previous_temperature"),
        delta.alias("delta"),
    )


def overheat_runs(readings: DataFrame, above: int = 100, min_rows: int = 3) -> DataFrame:
    """Maximal runs of consecutive rows hotter than ``above`` with at least
    ``min_rows`` rows; a null or cooler row ends a run.

    Every row of a run shares the time of the last cool row before it (null
    for a run at the start of the series), which names the run.
    """
    hot = F.col("temperature") > above
    base = readings.select("deviceId", "time", "temperature")
    flagged = base.select("*", F.when(~F.coalesce(hot, F.lit(False)), F.col("time")).alias("_cool"))
    labelled = with_running_max(flagged, ["deviceId"], day_bucket("time"), ["time"], F.col("_cool"), "_run")
    runs = labelled.where(hot).groupBy("deviceId", "_run").agg(
        F.min("time").alias("run_start"),
        F.max("time").alias("run_end"),
        F.count(F.lit(1)).alias("readings"),
        F.max("temperature").alias("maxTemperature"),
    )
    return runs.where(F.col("readings") >= min_rows).select(
        "deviceId", "run_start", "run_end", "readings", "maxTemperature"
    )


def moving_average(readings: DataFrame, rows: int = 10) -> DataFrame:
    """Mean of non-null temperatures over each row and the ``rows - 1`` before it."""
    base = readings.select("deviceId", "time", "temperature")
    return with_trailing_mean(base, ["deviceId"], day_bucket("time"), "time", "temperature", rows, "moving_avg")


def offset_gaps(records: DataFrame, block: int = 1_000_000) -> DataFrame:
    """Runs of absent offsets strictly inside each topic partition's range.

    Offsets are bucketed in blocks of ``block`` consecutive offsets so no task
    holds a whole partition; replayed copies count once.
    """
    present = records.select("topic", "partition", "offset").distinct()
    bucket = F.floor(F.col("offset") / F.lit(block))
    prev = with_previous(present, ["topic", "partition"], bucket, ["offset"], [])
    return prev.where(F.col("offset") - F.col("prev_offset") > 1).select(
        "topic",
        "partition",
        (F.col("prev_offset") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("missing"),
    )


def fill_gaps_linear(readings: DataFrame, day) -> DataFrame:
    """Per device, one value per whole UTC minute between its first and last
    non-null reading of ``day``: the reading at that minute, else linear in time
    between the nearest readings before and after.

    Each reading is paired with the device's next one (a ``lead`` over one
    device's day, at most 86,400 rows), and the whole minutes in
    ``[this, next)`` are generated from the pair and interpolated on the spot;
    the last reading adds its own minute when it falls on one. Devices with
    fewer than two distinct times give nothing.
    """
    from thermolog.functions.timefn import on_utc_day

    used = readings.where(on_utc_day("time", day) & F.col("temperature").isNotNull()).select(
        "deviceId", epoch_seconds("time").alias("s"), F.col("temperature").cast("double").alias("v")
    )
    w = Window.partitionBy("deviceId").orderBy("s")
    paired = used.select(
        "*", F.lead("s").over(w).alias("s1"), F.lead("v").over(w).alias("v1"),
        F.lag("s").over(w).alias("s_prev"),
    )
    first_minute = F.ceil(F.col("s") / F.lit(60)) * 60
    # Whole minutes m with s <= m < s1; the last reading (no s1) covers only
    # its own time, and only when a device has an earlier reading.
    last_minute = F.when(
        F.col("s1").isNotNull(), F.ceil(F.col("s1") / F.lit(60)) * 60 - 60
    ).when(F.col("s_prev").isNotNull() & (F.pmod(F.col("s"), F.lit(60)) == 0), F.col("s"))
    spans = paired.where(last_minute.isNotNull() & (first_minute <= last_minute)).select(
        "deviceId", "s", "v", "s1", "v1",
        F.explode(F.sequence(first_minute, last_minute, F.lit(60).cast("long"))).alias("m"),
    )
    value = F.when(F.col("m") == F.col("s"), F.col("v")).otherwise(
        F.col("v") + (F.col("v1") - F.col("v")) * (F.col("m") - F.col("s")).cast("double")
        / (F.col("s1") - F.col("s")).cast("double")
    )
    return spans.select("deviceId", F.timestamp_seconds("m").alias("minute"), value.alias("temperature"))


def rank_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its ``keys`` group
    in ``order`` — a ``row_number`` that does not need a whole group in one task.

    Rows are range-partitioned on (keys, order), so a group larger than a
    range partition is split across several tasks. Rows are numbered within
    each (range partition, group), and each piece is offset by the sizes of
    the same group's pieces in earlier range partitions, taken from a small
    per-(partition, group) count table.

    The range boundaries come from a sample, and the partition id is only
    meaningful for one materialization, so the partitioned rows are written
    once with a reliable ``checkpoint()`` under the shared checkpoint folder;
    the numbering and the counts both read that copy, also after an executor
    is lost.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(k) for k in keys], *order)
    ranged = ranged.withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    piece = ["_pid", *keys]
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy(*piece).orderBy(*order)))
    sizes = local.groupBy(*piece).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*piece, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    joined = local.join(offsets, piece, "inner")
    return joined.select(*df.columns, (F.col("_offset") + F.col("_local")).alias(name))


def number_records(df: DataFrame, key: str, order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: the position, from 0, of each row within its ``key`` in ``order``; copies, alike in both, are dropped.

    For wide rows in few, large groups. They are shuffled once, by range, which
    splits large groups over tasks and brings copies together, and are written once
    below the shared folder, as range borders differ from run to run. Only the
    sizes of the pieces are put together after that.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "numbered")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, key, *order).dropDuplicates([key, *order]).sortWithinPartitions(key, *order)
    ranged.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    # Ids count the rows of a task in their lower 33 bits; its number is above these.
    rows = spark.read.parquet(path).withColumn("_task", F.shiftright("_row", 33))
    pieces = rows.groupBy("_task", key).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(key).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = pieces.select("_task", key, (F.coalesce(F.sum("_size").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    # One row for each task and group in it.
    return rows.join(F.broadcast(shifts), ["_task", key]).select(*df.columns, (F.col("_row") + F.col("_shift")).alias(name))
