"""Documents whose sets of word triples are nearly the same (a Jaccard similarity join).

Two sets that are similar enough share tokens at the start of any common order of
tokens. So only the starts of sets are indexed: rare tokens by themselves, and
frequent ones by pairs that follow one another, for which the start is taken
longer. Sets that meet in the index are then compared in full.

Copies of one set count as one. A group of similar sets is never expanded into
all its pairs: first its members are compared with one of them, and then only
those not yet connected with each other. Outlines of a few bits rule out most of
the latter pairs before any set is fetched.

Why no link is lost: of two sets with similarity s, at most ``d`` tokens are in
only one, with d = size * (1 - s) / s. The start ends where rare tokens, counted
twice, and frequent ones reach 2 d + 2. If the two share no rare token there, the
rare ones use up d; each other token in only one of them parts at most two pairs
of frequent neighbours, so that one pair is left in both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermolog.llm.textblocks import SPACE, joined, mix, text_blocks, tokens
from thermolog.llm.url_filter import bloom_filter, possibly_listed
from thermolog.llm.written import unused, written

BLANKS_ONLY = np.where(np.isin(np.arange(256), [9, 10, 11, 12, 13, 32]), SPACE, 1).astype(np.uint8)
#: Frequencies are counted for tokens whose hash is below this, a quarter; sets are ordered to begin with those.
COUNTED = np.uint64(1 << 62)
#: Bits of the map of frequent tokens, 8 MB, and how many tokens it takes at most.
MAP_BITS, MOST_FREQUENT = 26, 1 << 23
#: Bytes of texts whose words are hashed at once; the working arrays take some forty times as many.
HASHED_AT_ONCE = 1 << 18
#: Rounds of comparing groups with one member before the rest is compared pair by pair.
HUB_ROUNDS = 2
#: Longs in the outline of a set.
OUTLINE = 16
SKETCH = T.StructType().add("n", T.LongType()).add("set", T.LongType()).add("keys", T.ArrayType(T.LongType()))


def shingle_sets(texts: pa.Array, size: int, block: int = HASHED_AT_ONCE) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of each text that has words.

    Words are runs of anything but white space, A-Z lower-cased; a text with fewer
    than ``size`` words has one shingle of all of them. Texts are read in blocks of
    so many bytes; a word that goes on in the next block is put together again.
    """
    waiting: list[np.ndarray] = []
    last, unfinished = -1, 0
    for rows, starts, data in text_blocks(texts, block):
        folded = np.where((data >= 65) & (data <= 90), data | 0x20, data)
        begins, ends, words = tokens(folded, starts, BLANKS_ONLY)
        for row, part in zip(rows, np.split(words, np.searchsorted(begins, starts)[1:]), strict=True):
            if row != last and waiting:
                yield last, _shingles(np.concatenate(waiting), size)
                waiting = []
            if row != last:
                last, unfinished = row, 0
            if not len(part):
                unfinished = 0
                continue
            length = int(ends[-1] - begins[-1]) if ends[-1] == len(data) else 0
            if unfinished and begins[0] == 0:
                waiting[-1][-1] = joined(int(waiting[-1][-1]), unfinished, int(part[0]))
                length += unfinished if len(part) == 1 and length else 0
                part = part[1:]
            unfinished = length
            if len(part):
                waiting.append(part.copy())
    if waiting:
        yield last, _shingles(np.concatenate(waiting), size)


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    count = min(size, len(words))
    joined = np.full(len(words) - count + 1, count, np.uint64)
    for k in range(count):
        joined = mix(joined * np.uint64(0x9E3779B97F4A7C15) + words[k:len(words) - count + 1 + k])
    return np.unique(joined)


def index_keys(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """What a set is indexed by: rare tokens, and pairs of frequent neighbours, from its start."""
    spare = len(shingles) * (100 - percent) // percent
    if not spare:
        return shingles[:0]  # only an equal set is similar enough
    counted = int(np.searchsorted(shingles, COUNTED))
    low = shingles[:counted]
    places = (low >> np.uint64(62 - MAP_BITS)).astype(np.int64)
    often = (frequent[places >> 6] >> (places & 63)) & 1 == 1
    order = np.concatenate([low[~often], low[often], shingles[counted:]])
    paired = np.zeros(len(order), bool)
    paired[counted - int(often.sum()):counted] = True
    end = int(np.searchsorted(np.cumsum(np.where(paired, 1, 2)), 2 * spare + 2)) + 1
    order, paired = order[:end], paired[:end]
    both = np.flatnonzero(paired[1:] & paired[:-1])
    return np.concatenate([order[~paired], mix(order[both] * np.uint64(3) + order[both + 1])])


class LongLists:
    """Lists of hashes, one for each row, gathered in one growing buffer; rows that are left out have empty ones."""

    def __init__(self, rows: int):
        self.lengths, self.values = np.zeros(rows + 1, np.int32), bytearray()

    def put(self, row: int, hashes: np.ndarray) -> None:
        """Set a row's list; rows must rise."""
        self.lengths[row + 1] = len(hashes)
        self.values += hashes.tobytes()

    def array(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.cumsum(self.lengths, dtype=np.int32)), pa.array(np.frombuffer(self.values, np.int64)))


def shingles_of(text: Column, size: int, *, counted_only: bool = False) -> Column:
    """Array of the distinct shingle hashes of a text, those with a counted frequency alone if wanted."""

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def hashes(texts: pa.Array) -> pa.Array:
        found = LongLists(len(texts))
        for row, shingles in shingle_sets(texts, size):
            found.put(row, shingles[:np.searchsorted(shingles, COUNTED)] if counted_only else shingles)
        return found.array()

    return hashes(text)


def sketch_of(text: Column, size: int, percent: int, frequent: np.ndarray) -> Column:
    """Struct of the size of a text's set, a hash of the set (null if empty) and its index keys."""

    @F.arrow_udf(SKETCH)
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, sets = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.uint64)
        keys = LongLists(len(texts))
        for row, shingles in shingle_sets(texts, size):
            sizes[row] = len(shingles)
            sets[row] = mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles)))[0]
            keys.put(row, index_keys(shingles, frequent, percent))
        return pa.StructArray.from_arrays([pa.array(sizes), pa.array(sets.view(np.int64), mask=sizes == 0), keys.array()],
                                          ["n", "set", "keys"])

    return sketch(text)


@F.arrow_udf(T.ArrayType(T.LongType()))
def outline(sets: pa.Array) -> pa.Array:
    """A few bits for each set of hashes: whether an odd number of them falls on each place.

    What two sets share cancels out, so their outlines differ in no more places
    than the sets differ in members.
    """
    bits = np.zeros((len(sets), 64 * OUTLINE), np.uint8)
    for row, found in enumerate(sets):
        places = found.values.to_numpy() & (64 * OUTLINE - 1)
        bits[row] = np.bincount(places, minlength=64 * OUTLINE) & 1
    return pa.array(list(np.packbits(bits, axis=1).view(np.int64)), pa.list_(pa.int64()))


def frequent_shingles(documents: DataFrame, text: str, size: int) -> np.ndarray:
    """A bitmap of the counted shingles that occur in several texts: from two on, or as many as the map has room for.

    It only steers the order of tokens: whatever it has, no link is lost.
    """
    repeated = (documents.select(F.explode_outer(shingles_of(F.col(text), size, counted_only=True)).alias("token"))
                .filter("token IS NOT NULL").groupBy("token").count().filter("count > 1").transform(written))
    steps = [2 * 4 ** k for k in range(16)]
    room = repeated.agg(*[F.count_if(F.col("count") >= least) for least in steps]).first()
    least = next((n for n, found in zip(steps, room, strict=True) if found <= MOST_FREQUENT), steps[-1])
    place = F.shiftright("token", 62 - MAP_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))
    words = (repeated.filter(F.col("count") >= least).groupBy(F.shiftright(place, 6).alias("word"))
             .agg(F.bit_or(bit).alias("bits")).toArrow())
    bits = np.zeros(1 << (MAP_BITS - 6), np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bits


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link down at most, to a node that has none."""
    ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("down")), F.struct(F.col("b").alias("node"), F.lit(0).alias("down")))).alias("end"))
    return ends.groupBy("end.node").agg(F.sum("end.down").alias("down"), F.count("*").alias("links")).filter("down > 0 AND links > 1").isEmpty()


def connected(links: DataFrame) -> DataFrame:
    """(node, root) of every node in ``links`` (a, b): the root is the least node it is connected with.

    Nodes hand their least neighbour on to the others until all are linked with
    their root alone, which takes about as many steps as the logarithm of the longest chain.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct().transform(written)
    while not _settled(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        wide = (both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct())
        nearest = wide.groupBy("a").agg(F.min("b").alias("root"))
        links = (wide.join(nearest, "a").select(F.when(F.col("b") == F.col("root"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("root").alias("b"))
                 .filter("a > b").distinct().transform(written))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose sets are similar enough."""

    @F.arrow_udf(T.BooleanType())
    def alike(one: pa.Array, other: pa.Array) -> pa.Array:
        same = np.zeros(len(one), bool)
        for k in range(len(one)):
            x, y = one[k].values.to_numpy(), other[k].values.to_numpy()
            shared = len(np.intersect1d(x, y, assume_unique=True))
            same[k] = 100 * shared >= percent * (len(x) + len(y) - shared)
        return pa.array(same)

    pairs = pairs.transform(written)
    ends = bloom_filter(pairs.select(F.explode(F.array("a", "b"))).distinct())
    sets = sets.filter(possibly_listed(F.col("set"), ends))
    first, second = (sets.select(F.col("set").alias(k), F.col("shingles").alias(f"_{k}")) for k in "ab")
    return pairs.join(first, "a").join(second, "b").filter(alike("_a", "_b")).select("a", "b")


def row_of(documents: DataFrame) -> Column:
    """What a row is known by: its doc_id or, without one, a hash of its text."""
    return F.coalesce(documents["doc_id"].cast("long"), F.xxhash64(documents["text"]))


def similar_groups(documents: DataFrame, *, size: int = 3, percent: int = 90) -> DataFrame:
    """doc_id, n_shingles, component_id, row and kept of every document (doc_id, text).

    Documents are linked where their sets of ``size``-word shingles have a Jaccard
    similarity of ``percent`` % or more, which must be 70 at least. ``component_id`` is the smallest doc_id
    reachable by links, a document's own included. Documents without words are
    linked with nothing. Rows with a null doc_id take part; their component_id is
    null where no other document is linked. ``kept`` marks one row of each group;
    ``row`` is the doc_id, or a hash of the text where that is null.
    """
    if percent < 70:
        raise ValueError("below 70 % the index would lose links")
    documents = documents.select("doc_id", "text")
    frequent = frequent_shingles(documents, "text", size)
    row = row_of(documents)
    sketches = (documents.select("doc_id", row.alias("row"), sketch_of(F.col("text"), size, percent, frequent).alias("found"))
                .select("doc_id", "row", "found.*").transform(written))

    indexed = sketches.select("set", "n", F.explode("keys").alias("key"))
    met = indexed.groupBy("key").agg(F.min("set").alias("low"), F.max("set").alias("high")).filter("low < high").select("key").transform(written)
    # Most keys are those of one set. The filter keeps them out of the shuffle, the join makes it exact.
    index = indexed.filter(possibly_listed(F.col("key"), bloom_filter(met))).join(met, "key").distinct().transform(written)

    # The sets that meet another one, each from one document that has it.
    wanted = (sketches.join(index.select("set").distinct(), "set").groupBy("set").agg(F.min("row").alias("row")).transform(written))
    possible = documents.select(row.alias("row"), "text").filter(possibly_listed(F.col("row"), bloom_filter(wanted.select("row"))))
    sets = (possible.join(wanted, "row").select("row", "set", sketch_of(F.col("text"), size, percent, frequent)["set"].alias("own"),
                                                shingles_of(F.col("text"), size).alias("shingles"))
            .filter(F.col("set") == F.col("own")).dropDuplicates(["row", "set"]).select("set", "shingles").transform(written))

    # Shingles that no other of these sets has. Two sets with too many of them together can't be similar enough.
    alone = (sets.select("set", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.min("set").alias("set"), F.count("*").alias("held"))
             .filter("held = 1").groupBy("set").agg(F.count("*").alias("own")))
    index = (index.join(alone, "set", "left").select("key", "set", "n", F.coalesce("own", F.lit(0)).alias("own"))
             .filter(percent * F.col("own") <= (100 - percent) * F.col("n")).transform(written))

    roots = sets.sparkSession.createDataFrame([], "node long, root long")
    columns = ["set", "n", "own", "root"]

    def overlap(other: Column, shared: Column) -> Column:
        """Whether so many shared shingles can be enough for a partner with ``other`` shingles."""
        return (100 + percent) * shared >= percent * (F.col("n") + other)

    for step in range(HUB_ROUNDS + 1):
        placed = index.join(roots, index["set"] == roots["node"], "left").select("key", "set", "n", "own", F.coalesce("root", "set").alias("root"))
        apart = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.min("n").alias("least"),
                                          F.min(F.struct(F.col("own").alias("order") if step == 0 else F.xxhash64(F.lit(step), "key", "set").alias("order"), "set", "n", "own", "root")).alias("hub")).filter("low < high")
        if step < HUB_ROUNDS:
            pairs = placed.join(apart.select("key", "hub"), "key").select(*columns, *[F.col(f"hub.{c}").alias(f"_{c}") for c in columns])
        else:
            # Of two sets that aren't connected, one at least isn't connected with the hub.
            able = (placed.join(apart.select("key", "least", F.col("hub.root").alias("_hub")), "key")
                    .filter(overlap(F.greatest(percent * F.col("n") / 100, F.col("least")), F.col("n") - F.col("own")))
                    .join(sets.select("set", outline("shingles").alias("outline")), "set").transform(written))
            columns = [*columns, "outline"]
            strays = able.filter(F.col("root") != F.col("_hub"))
            others = able.select("key", *[F.col(c).alias(f"_{c}") for c in columns])
            pairs = strays.join(others, "key").select(*columns, *[f"_{c}" for c in columns])
        near = ((100 * F.least("n", "_n") >= percent * F.greatest("n", "_n")) & (F.col("root") != F.col("_root"))
                & overlap(F.col("_n"), F.least(F.col("n") - F.col("own"), F.col("_n") - F.col("_own"))))
        if step == HUB_ROUNDS:
            differing = sum(F.bit_count(F.col("outline")[k].bitwiseXOR(F.col("_outline")[k])) for k in range(OUTLINE))
            near &= (100 + percent) * differing <= (100 - percent) * (F.col("n") + F.col("_n"))
        pairs = pairs.filter(near).select(F.greatest("set", "_set").alias("a"), F.least("set", "_set").alias("b")).distinct()
        found = _similar(pairs, sets, percent).transform(written)
        if not found.isEmpty():
            roots = connected(found.unionByName(roots.toDF("a", "b")))

    numbers = sketches.filter("set IS NOT NULL").groupBy("set").agg(F.min("doc_id").alias("first"), F.min("row").alias("row"))
    placed = numbers.join(roots, numbers["set"] == roots["node"], "left").select("set", "first", "row", F.coalesce("root", "set").alias("root"))
    named = (placed.join(placed.groupBy("root").agg(F.min("first").alias("component_id"), F.min("row").alias("kept")), "root")
             .select("set", "component_id", "kept"))
    return (sketches.join(named, "set", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"),
                    "row", (F.coalesce("kept", "row") == F.col("row")).alias("kept")))


def one_of_each_group(documents: DataFrame, *, size: int = 3, percent: int = 90) -> DataFrame:
    """The documents without those that nearly repeat another one; of each group one stays, with all its columns.

    ``size`` and ``percent`` are those of :func:`similar_groups`. Rows repeated with
    the same doc_id and text count once. All documents without words under an id of
    their own stay.
    """
    row = unused(documents, "row")
    kept = similar_groups(documents, size=size, percent=percent).filter("kept").select(F.col("row").alias(row)).distinct()
    return (documents.withColumn(row, row_of(documents)).join(kept, row, "left_semi")
            .dropDuplicates([row, "text"]).select(*documents.columns))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nearly equal documents; see :func:`similar_groups`."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"))
