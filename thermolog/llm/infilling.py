"""Rearranging texts so that a language model learns to fill in a missing middle.

A text is cut in two places into prefix, middle and suffix, and the middle moves
to the end. Cuts fall between units, a run of letters or any other character, so
no word is torn. Finding the n-th unit of a long text doesn't need a list of all
units: a Fenwick tree over blocks of fixed size holds how many units and code
points begin in each. A descent through it finds the block of a cut, and only
that block is looked at again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes in a block, and in a stretch whose blocks are counted at once.
BLOCK, STRETCH = 1 << 10, 1 << 20
LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])

CUT = T.StructType([
    T.StructField("n", T.LongType()), T.StructField("form", T.StringType()), T.StructField("prefix_chars", T.LongType()),
    T.StructField("middle_chars", T.LongType()), T.StructField("output", T.StringType()),
])


def beginnings(data: np.ndarray, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """For the bytes from ``start`` to ``end`` of a UTF-8 text: whether a unit and whether a code point begins there."""
    piece = data[start:end]
    letter = LETTER[piece]
    points = (piece & 0xC0) != 0x80
    goes_on = letter.copy()
    goes_on[1:] &= letter[:-1]
    goes_on[:1] &= start > 0 and LETTER[data[start - 1]]
    return points & ~goes_on, points


class UnitTree:
    """A Fenwick tree over the blocks of a text; a node holds the units and code points of the blocks it covers."""

    def __init__(self, data: np.ndarray):
        self.data = data
        counts = [np.zeros((0, 2), np.int64)]
        for start in range(0, len(data), STRETCH):
            found = beginnings(data, start, min(start + STRETCH, len(data)))
            blocks = np.arange(0, len(found[0]), BLOCK)
            counts.append(np.stack([np.add.reduceat(f, blocks, dtype=np.int64) for f in found], axis=1))
        sums = np.cumsum(np.concatenate([np.zeros((1, 2), np.int64), *counts]), axis=0)
        self.units, self.points = map(int, sums[-1])
        node = np.arange(1, len(sums))
        self.nodes = sums[node] - sums[node & (node - 1)]

    def cut(self, units: int) -> tuple[int, int]:
        """The place right after so many units, in bytes and in code points."""
        if units >= self.units:
            return len(self.data), self.points
        block = points = 0
        step = 1 << len(self.nodes).bit_length() >> 1
        while step:
            if block + step <= len(self.nodes) and self.nodes[block + step - 1, 0] <= units:
                block += step
                units -= int(self.nodes[block - 1, 0])
                points += int(self.nodes[block - 1, 1])
            step >>= 1
        start = block * BLOCK
        unit, point = beginnings(self.data, start, min(start + BLOCK, len(self.data)))
        place = int(np.flatnonzero(unit)[units])
        return start + place, points + int(np.count_nonzero(point[:place]))


def rearranged(text: bytes, first: int, second: int, share: int, order: int, infill_percent: int, suffix_first_percent: int):
    """(units, form, prefix and middle code points, output) of one text and its four random numbers."""
    tree = UnitTree(np.frombuffer(text, np.uint8))
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    if not text or share % 100 >= infill_percent or any(m in text for m in marks):
        return tree.units, "plain", None, None, text
    cuts = sorted((first % (tree.units + 1), second % (tree.units + 1)))
    (begin, before), (end, until) = map(tree.cut, cuts)
    prefix, suffix = marks[0] + text[:begin], marks[1] + text[end:]
    form, parts = ("spm", [suffix, prefix]) if order % 100 < suffix_first_percent else ("psm", [prefix, suffix])
    return tree.units, form, before, until - before, b"".join([*parts, marks[2], text[begin:end]])


def infill(text: Column, draws: Column, infill_percent: int = 90, suffix_first_percent: int = 20) -> Column:
    """Struct (n, form, prefix_chars, middle_chars, output) of a text and an array of four random numbers.

    The first two numbers choose the cuts. The third leaves the text as it is
    (``plain``) in all but ``infill_percent`` of cases, as do marks in the text
    itself. The fourth puts the suffix first (``spm``, else ``psm``) in
    ``suffix_first_percent``. A null text counts as an empty one.
    """

    @F.arrow_udf(CUT)
    def cut(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        drawn = numbers.flatten().to_numpy().reshape(-1, 4)
        rows = [rearranged((t.as_py() or "").encode(), *map(int, d), infill_percent, suffix_first_percent)
                for t, d in zip(texts, drawn, strict=True)]
        columns = zip(*rows) if rows else [[]] * 5
        return pa.StructArray.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()), strict=True)], CUT.names)

    return cut(text, draws)


def original(output: Column, form: Column) -> Column:
    """The text that was rearranged into ``output``."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "plain", output).when(form == "psm", F.concat(part[1], part[3], part[2]))
            .otherwise(F.concat(part[2], part[3], part[1])))


def seeded_draws(key: Column, seed: int) -> Column:
    """Four numbers below 2**32 that depend on the key and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)])


def rearrange(documents: DataFrame, seed: int = 1) -> DataFrame:
    """doc_id, n (units), form, prefix_chars, middle_chars and output, one row for each row of ``documents``.

    The same doc_id and text always give the same output, so repeated rows stay
    equal. Null and empty texts give an empty output in plain form. Other columns
    of ``documents`` aren't read.
    """
    return (documents.select("doc_id", infill(F.col("text"), seeded_draws(F.col("doc_id"), seed)).alias("cut"))
            .select("doc_id", "cut.*"))


def document_infills(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged, with digests of the output and of the text restored from it."""
    rows = rearrange(spark.read.parquet(f"{folder}/documents.parquet"))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(original(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
