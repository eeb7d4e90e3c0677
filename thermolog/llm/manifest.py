"""A Merkle tree over a dataset: one digest that vouches for every row, and a proof for each.

The rows of each group, such as a language, are the leaves of a tree; the roots of
these trees, in turn, are the leaves of the one on top. A row's proof holds the
digests that lead from it to the root, so that anybody who has the root can check
a row without the others.

A tree is cut into blocks of 4,096 neighbouring leaves. A task folds one block and
hands up its top; the tops are folded in the same way, until one is left. For the
proofs, a block works out which nodes outside it its leaves need, which are the
siblings of the nodes above its top, and fetches these once for all of them. What
lies inside the block it derives again, and so it spells out each proof by itself.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermolog.llm.written import written

#: Levels that one task folds, so that a block has 4,096 leaves.
LEVELS = 12
#: Rows of a table that goes to every task; a longer one is joined by a shuffle.
MOST_SENT = 100_000
PROOF = T.ArrayType(T.StructType([T.StructField("digest", T.StringType()), T.StructField("left", T.BooleanType())]))
NODE = T.StructType([T.StructField("_tree", T.StringType()), T.StructField("level", T.IntegerType()), T.StructField("place", T.LongType()),
                     T.StructField("digest", T.StringType()), T.StructField("top", T.BooleanType())])
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def leaf_of(values: Iterable[Column]) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda own, other: F.sha2(
        F.when(other["left"], F.concat(other["digest"], own)).otherwise(F.concat(own, other["digest"])), 256))


def fold(leaves: list[str], height: int) -> list[list[str]]:
    """The levels of a tree from its leaves up: two neighbours become one node, a last single one is folded alone."""
    levels = [leaves]
    for _ in range(height):
        below = levels[-1]
        levels.append([sha256("".join(below[k:k + 2]).encode()).hexdigest() for k in range(0, len(below), 2)])
    return levels


def height_of(first: int, count: int, levels: int) -> int:
    """Levels above the nodes of a block: all where the tree has other blocks, else as many as lead to one node."""
    return levels if first else (count - 1).bit_length()


def _grown(nodes: DataFrame, block_levels: int) -> DataFrame:
    """All nodes up to the top of each block of ``nodes`` (_tree, level, place, digest), which are of one level in each tree."""

    def grow(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        first, low = rows["place"][0].as_py(), rows["level"][0].as_py()
        levels = fold(rows["digest"].to_pylist(), height_of(first, len(rows), block_levels))
        sizes = [len(x) for x in levels]
        return pa.table({
            "_tree": pa.array([rows["_tree"][0].as_py()] * sum(sizes), pa.string()),
            "level": pa.array(np.repeat(np.arange(low, low + len(sizes)), sizes), pa.int32()),
            "place": pa.array(np.concatenate([np.arange(n) + (first >> k) for k, n in enumerate(sizes)]), pa.int64()),
            "digest": pa.array([d for level in levels for d in level], pa.string()),
            "top": pa.array(np.repeat(np.arange(len(sizes)) == len(sizes) - 1, sizes)),
        })

    return nodes.groupBy("_tree", F.shiftright("place", block_levels)).applyInArrow(grow, NODE)


def _bounded(table: DataFrame) -> DataFrame:
    """The table, marked to be sent to every task if it is short enough."""
    return F.broadcast(table) if table.count() <= MOST_SENT else table


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``place``, the number of leaves before each in its tree.

    Leaves are dealt out in order, so that a tree may span any number of tasks. Each
    counts its own, and the counts of the tasks before are added.
    """
    dealt = leaves.repartitionByRange("_tree", *order).sortWithinPartitions("_tree", *order).transform(written)
    at = F.monotonically_increasing_id()
    dealt = dealt.select("*", F.shiftright(at, 33).alias("_task"), at.bitwiseAND((1 << 33) - 1).alias("_at"))
    runs = dealt.groupBy("_tree", "_task").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    earlier = Window.partitionBy("_tree").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("_tree", "_task", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift")).transform(written)
    return (dealt.join(_bounded(starts), ["_tree", "_task"]).withColumn("_place", F.col("_at") + F.col("_shift"))
            .drop("_task", "_at", "_shift"))


def _outside(tops: DataFrame, nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """For each block (_tree, _block), given by its top, the part of a proof that lies outside it, and the roots."""
    paths = tops.select("_tree", F.col("place").alias("_block"), "level").join(_bounded(roots), "_tree").transform(written)
    wanted = (paths.filter("level < height").withColumn("at", F.explode(F.sequence("level", F.col("height") - 1)))
              .select("_tree", "_block", F.col("at").alias("level"), F.expr("shiftright(_block, at - level)").alias("own"))
              .withColumn("place", F.col("own").bitwiseXOR(1)))
    sibling = F.struct("level", F.coalesce("digest", F.lit("")).alias("digest"), (F.col("own") % 2 == 1).alias("left"))
    fetched = (wanted.join(nodes.select("_tree", "level", "place", "digest"), ["_tree", "level", "place"], "left")
               .groupBy("_tree", "_block").agg(F.sort_array(F.collect_list(sibling)).alias("siblings")))
    own = F.transform(F.coalesce("siblings", F.array()), lambda x: F.struct(x["digest"].alias("digest"), x["left"].alias("left")))
    return paths.join(fetched, ["_tree", "_block"], "left").select("_tree", "_block", "subroot", "root", F.concat(own, "outer").alias("outside"))


def with_proofs(leaves: DataFrame, order: list[str], group: str | None = None, levels: int = LEVELS) -> DataFrame:
    """Adds subroot, root and proof to rows that have a ``leaf`` digest.

    Leaves follow ``order`` (nulls first), and then their digest. With ``group``, each
    value of that column has a tree of its own, null included, and ``subroot`` is its
    root; these follow one another by the bytes of the value, null first. ``proof``
    leads from the leaf by way of the subroot to ``root``: digests with their side,
    and an empty one where a node is folded alone. Equal rows are leaves of their own.
    A task folds ``levels`` levels at a time.
    """
    tree = F.coalesce(F.concat(F.lit(":"), F.col(group).cast("string")), F.lit("")) if group else F.lit("")
    numbered = _numbered(leaves.withColumn("_tree", tree), [*order, "leaf"]).transform(written)

    tops = (_grown(numbered.select("_tree", F.lit(0).alias("level"), F.col("_place").alias("place"), F.col("leaf").alias("digest")), levels)
            .filter("top").transform(written))
    blocks, nodes = tops, tops.limit(0)
    while not tops.groupBy("_tree").count().filter("count > 1").isEmpty():
        grown = _grown(tops, levels).transform(written)
        nodes, tops = nodes.unionByName(grown.filter("NOT top")), grown.filter("top")
    roots = tops.select("_tree", F.col("level").alias("height"), F.col("digest").alias("subroot"))
    if group:
        outer = with_proofs(roots.select(F.col("_tree").alias("name"), F.col("subroot").alias("leaf")), ["name"], levels=levels)
        roots = roots.join(outer.select(F.col("name").alias("_tree"), "root", F.col("proof").alias("outer")), "_tree").transform(written)
    else:
        roots = roots.withColumns({"root": F.col("subroot"), "outer": F.array().cast(PROOF)})

    kept = leaves.columns

    def expand(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows = rows.sort_by("_place")
        count = len(rows)
        pool, picks, sides = [""], [], []
        for k, level in enumerate(fold(rows["leaf"].to_pylist(), height_of(rows["_place"][0].as_py(), count, levels))[:-1]):
            own = np.arange(count) >> k
            picks.append(np.where(own ^ 1 < len(level), len(pool) + (own ^ 1), 0))
            sides.append(own % 2 == 1)
            pool += level
        for node in above["outside"][0].as_py():
            picks.append(np.full(count, len(pool)))
            sides.append(np.full(count, node["left"]))
            pool.append(node["digest"])
        length = len(picks)
        digests = pa.array(pool, pa.string()).take(pa.array(np.array(picks, np.int64).reshape(length, count).T.ravel()))
        lefts = pa.array(np.array(sides, bool).reshape(length, count).T.ravel())
        proof = pa.ListArray.from_arrays(pa.array(np.arange(count + 1) * length, pa.int32()),
                                         pa.StructArray.from_arrays([digests, lefts], ["digest", "left"]))
        found = rows.select(kept)
        for name in ("subroot", "root"):
            found = found.append_column(name, pa.array([above[name][0].as_py()] * count, pa.string()))
        return found.append_column("proof", proof)

    schema = T.StructType([*leaves.schema, T.StructField("subroot", T.StringType()), T.StructField("root", T.StringType()), T.StructField("proof", PROOF)])
    outside = _outside(blocks, nodes, roots)
    return (numbered.groupBy("_tree", F.shiftright("_place", levels)).cogroup(outside.groupBy("_tree", "_block"))
            .applyInArrow(expand, schema))


def check_received(documents: DataFrame, received: dict[str, str] | None = None) -> DataFrame:
    """The manifest of ``documents``, and whether each row as it was received still belongs to it.

    ``received`` names, for columns whose values may have changed on the way, the
    column that holds the value received. Returns doc_id, leaf, subroot, root and
    proof of the rows sent, and ``folded_root``, which the received row leads to with
    that proof: the root itself only if nothing changed. Nulls have digests of their
    own; rows of one doc_id are ordered by their leaves.
    """
    received = received or {}
    rows = documents.select("doc_id", "lang", leaf_of(F.col(c) for c in COLUMNS).alias("leaf"),
                            leaf_of(F.col(received.get(c, c)) for c in COLUMNS).alias("received")).transform(written)
    return (with_proofs(rows, ["doc_id"], "lang").withColumn("folded_root", folded(F.col("received"), F.col("proof")))
            .select("doc_id", "leaf", "subroot", "root", "proof", "folded_root"))
