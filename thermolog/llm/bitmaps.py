"""Sets of hashes as bitmaps of fixed size, for use within expressions.

Hashes that share a bucket are taken for one another, so a set may seem to hold
more than it does, never less. The size doesn't depend on how many hashes it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 18


def bucket(hashed: Column) -> Column:
    return F.pmod(hashed, F.lit(BUCKETS))


def bitmap(buckets: DataFrame) -> Column:
    """The one column of ``buckets`` as an array of ``BUCKETS / 64`` integers."""
    bits = [0] * (BUCKETS // 64)
    place = F.col(buckets.columns[0])
    one = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))
    for r in buckets.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(one).alias("bits")).collect():
        bits[r.word] = r.bits
    # One text constant, which Spark turns into an array once, is planned faster than thousands of numbers.
    return F.split(F.lit(",".join(map(str, bits))), ",").cast("array<bigint>")


def holds(bits: Column, hashed: Column) -> Column:
    """Whether the bitmap has the bucket of a hash."""
    word = F.get(bits, F.shiftright(bucket(hashed), 6).cast("int"))
    return F.call_function("shiftright", word, hashed.bitwiseAND(63).cast("int")).bitwiseAND(1) == 1
