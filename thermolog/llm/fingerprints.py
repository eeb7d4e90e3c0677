"""Document fingerprints from the telling words of a text (I-Match).

Words that nearly every document has say nothing, and words of a single document
are mostly slips. What remains, the terms within a band of inverse document
frequency, is the lexicon. A fingerprint holds a hash of all terms of a text and
hashes of those it has in each of many random subsets of the lexicon: equal for
equal texts, and equal in many subsets for texts that share most of their terms.

Subsets come in rows. Those of the first row share out the whole lexicon, so every
term counts; those of each further row hold a quarter as much of it, so that long
texts that share only some of their terms have equal subsets too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermolog.llm.bitmaps import bitmap, bucket, holds

BLANKS = r"[\x20\x09-\x0D]+"
#: The band: terms of at most one document in 7, and of at least one in 22,000.
LEAST_IDF, MOST_IDF = 2.0, 10.0
#: Rows of subsets, subsets in each, and hexadecimal digits of a subset's hash.
ROWS, SUBSETS, DIGITS = 5, 32, 2
#: Hexadecimal digits of a 64-bit integer, which holds the hashes of several subsets.
LONG = 16
#: Rows of a block whose order is found in one task.
BLOCK_ROWS = 1024


def _terms(text: Column) -> Column:
    """Hashes of the distinct words of a text, case ignored."""
    return F.array_distinct(F.transform(F.array_remove(F.split(F.lower(text), BLANKS), ""), lambda word: F.xxhash64(word)))


def lexicon(documents: DataFrame, text: str = "text") -> Column:
    """The terms within the band, as a bitmap; rare words that share a bucket are counted together."""
    rows = documents.count()
    places = F.explode_outer(F.array_distinct(F.transform(_terms(F.col(text)), bucket)))
    idf = F.log(F.lit(float(rows or 1)) / F.col("count"))
    return bitmap(documents.select(places.alias("bucket")).groupBy("bucket").count().filter("bucket IS NOT NULL").filter(idf.between(LEAST_IDF, MOST_IDF)).select("bucket"))


def _digits(terms: Column, value: Callable[[Column], Column]) -> Column:
    """The exclusive or of a value for each term, as hexadecimal digits."""
    return F.lpad(F.lower(F.hex(F.aggregate(terms, F.lit(0).cast("long"), lambda done, h: done.bitwiseXOR(value(h))))), LONG, "0")


def with_fingerprint(rows: DataFrame, text: str, name: str, terms_kept: Column) -> DataFrame:
    """Adds the fingerprint of ``text`` as ``name``.

    It is a hash of all terms, followed by ``ROWS`` rows of ``SUBSETS`` hashes. A text
    without a term in the lexicon is judged by all its words; null and empty texts
    have a fingerprint of zeros.
    """
    known = F.filter("_all", lambda h: holds(terms_kept, h))
    each = LONG // DIGITS

    def bits(h: Column, row: int) -> Column:
        # Each row goes by bits of its own, above those that choose a term's place in the lexicon.
        return F.shiftright(h, 18 + sum(5 + 2 * k for k in range(row)))

    def part(row: int) -> Column:
        """The terms that are in any subset of a row."""
        return F.filter("_terms", lambda h: bits(h, row).bitwiseAND(SUBSETS * 4 ** row - 1) < SUBSETS)

    def hashes(row: int) -> list[Column]:
        def value(h: Column) -> Column:
            place = bits(h, row).bitwiseAND(each - 1).cast("int") * (4 * DIGITS)
            return F.call_function("shiftleft", F.pmod(h, F.lit(16 ** DIGITS - 1)) + 1, place)

        def some(first: int) -> Column:
            return _digits(F.filter(f"_part{row}", lambda h: bits(h, row).bitwiseAND(SUBSETS - each) == first), value)
        return [some(first) for first in range(0, SUBSETS, each)]

    kept = rows.columns
    return (rows.withColumn("_all", _terms(F.coalesce(text, F.lit(""))))
            .withColumn("_known", F.when(F.size("_all") > 0, known).otherwise(F.col("_all")))
            .withColumn("_terms", F.when(F.size("_known") > 0, F.col("_known")).otherwise(F.col("_all")))
            .select(*kept, "_terms", *[part(row).alias(f"_part{row}") for row in range(ROWS)])
            .select(*kept, F.concat(_digits(F.col("_terms"), lambda h: h), *[h for row in range(ROWS) for h in hashes(row)]).alias(name)))


def likeness(one: str, other: str) -> Column:
    """How alike two fingerprints are, 0 to 1: the share of filled subsets with equal hashes; null counts as 0."""
    width = DIGITS * SUBSETS

    def pairs(row: Column) -> Column:
        parts = F.array(F.struct(*[F.substring(F.col(c), 1 + LONG + width * row, F.lit(width)).alias(k) for c, k in ((one, "a"), (other, "b"))]))
        return F.flatten(F.transform(parts, lambda p: F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda i: F.struct(
            *[F.substring(p[k], 1 + DIGITS * i, F.lit(DIGITS)).alias(k) for k in "ab"]))))

    counts = F.aggregate(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(ROWS - 1)), pairs)), F.struct(F.lit(0).alias("same"), F.lit(0).alias("filled")), lambda n, p: F.struct(
        (n["same"] + ((p["a"] == p["b"]) & (p["a"] != "0" * DIGITS)).cast("int")).alias("same"),
        (n["filled"] + ((p["a"] != "0" * DIGITS) | (p["b"] != "0" * DIGITS)).cast("int")).alias("filled")),
        lambda n: n["same"] / F.greatest(n["filled"], F.lit(1)))
    return F.when(F.col(one) == F.col(other), 1.0).otherwise(F.coalesce(counts, F.lit(0.0)))


def with_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Adds ``next``, a struct of ``columns`` of the row with the next lower ``key``; after the last comes the first.

    Rows are ordered within blocks of the key; only the rows at the edges of
    blocks go on to larger blocks. Blocks are even where keys spread evenly. Rows
    with a null key have no place in the order and get null. Equal keys are
    ordered by a hash of ``columns``.
    """
    low, high, count = rows.agg(F.min(key), F.max(key), F.count(key)).first()
    without = rows.filter(F.col(key).isNull())
    following = F.struct(*columns)
    if not count:
        return without.withColumn("next", F.when(F.lit(False), following))
    own = ["_place", "_open", "_block", "_tie"]
    width = BLOCK_ROWS * max(1, (high - low + 1) // count)
    waiting, done = rows.filter(F.col(key).isNotNull()).withColumn("_open", F.lit(True)), []
    while True:
        last_level = width > max(abs(low), abs(high)) * 2
        # Both are columns before the windows, so that Spark sees that one exchange serves them all.
        placed = waiting.withColumns({"_block": F.expr(f"`{key}` div {width}L" if not last_level else "0L"), "_tie": F.xxhash64(*columns)})
        order = Window.partitionBy("_block").orderBy(F.desc(key), "_tie")
        # Column by column: a struct would be made before the exchange and double what goes through it.
        after = F.struct(*[F.lead(c).over(order).alias(c) for c in columns])
        placed = placed.withColumns({"next": F.when(F.lead("_block").over(order).isNotNull(), after), "_place": F.row_number().over(order)})
        if last_level:
            first = F.first(following).over(order.rowsBetween(Window.unboundedPreceding, 0))
            done.append(placed.withColumn("next", F.coalesce("next", first)).filter("_open").drop(*own))
            break
        done.append(placed.filter("_open AND next IS NOT NULL").drop(*own))
        waiting = placed.filter("next IS NULL OR _place = 1").withColumn("_open", F.expr("_open AND next IS NULL")).drop("next", "_place", "_block", "_tie")
        width *= BLOCK_ROWS
    result = without.withColumn("next", F.when(F.lit(False), following))
    for part in done:
        result = result.unionByName(part)
    return result


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it, to see how well they tell edits from other texts.

    The edited text has its second half replaced by as much of the start of the
    next document (by falling doc_id). Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next. Null texts count
    as empty. A document with a null id has no next one: its second half is cut
    off, and near_next is 0.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    terms = lexicon(documents)
    n = F.length("text")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - F.floor(n / 2).cast("int")),
                      F.coalesce(F.substring(F.col("next.text"), F.lit(1), F.floor(n / 2).cast("int")), F.lit("")))
    pairs = (with_next(with_fingerprint(documents, "text", "fingerprint", terms), "doc_id", ["text", "fingerprint"])
             .select("doc_id", n.cast("long").alias("n_chars"), "fingerprint", F.col("next.fingerprint").alias("_following"), edited.alias("_edited")))
    return (with_fingerprint(pairs.withColumn("edited_sha256", F.sha2(F.col("_edited").cast("binary"), 256)), "_edited", "edited_fingerprint", terms)
            .select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                    likeness("fingerprint", "edited_fingerprint").alias("near_edited"), likeness("fingerprint", "_following").alias("near_next")))
