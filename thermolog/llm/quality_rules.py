"""Quality rules: fixed limits, and outliers among the documents of the same language and source.

Statistics of each text are compared with those of its group by Mahalanobis
distance. Centre and scatter of a group are minimum-covariance-determinant
estimates: those of the three quarters of its documents that lie closest
together, so that junk doesn't shift the norm it is measured by. All of it runs
as grouped aggregates over a small table of statistics, whatever the size of a
group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from thermolog.llm.written import written

BLANKS = r"[\x20\x09-\x0D]+"
GROUP = ["lang", "source"]
FEATURES = ["word_length", "symbols", "repeated_lines", "repeated_words"]
#: The share of a group that its estimates rest on, and what makes their scatter that of a normal distribution.
CORE, CONSISTENCY = 0.75, 1.49
#: Squared distance that one in a million documents of a normal distribution exceeds, in four dimensions.
FARTHEST = 33.4
#: Scatter that every group has at least, so that small deviations from a constant are no outliers.
LEAST_DEVIATION = 0.05
#: A group's estimates count against those of all documents as its size against this.
PRIOR_ROWS = 50
#: Groups whose estimates are sent to every task; more are joined by a shuffle.
MOST_GROUPS = 10_000


def text_statistics(documents: DataFrame) -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words of ``text`` (null: none).

    Every step names an array that the next reads several times; that keeps it
    from being computed anew for every element.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    n, words = F.col("n_words"), F.col("_words")
    windows = F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    hashes, by_hash = F.col("_windows"), F.col("_by_hash")
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = F.filter(by_hash, lambda x, k: (k > 0) & (F.get(by_hash, k - 1)["h"] == x["h"])
                        | (k < F.size(by_hash) - 1) & (F.get(by_hash, k + 1)["h"] == x["h"]))
    covered = F.aggregate(F.sort_array(F.transform(repeated, lambda x: x["i"])), F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
                          lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")))["n"]
    kept = documents.columns
    return (documents.withColumn("_words", F.array_remove(F.split(text, BLANKS), ""))
            .select(*kept, "_words", F.size("_words").cast("long").alias("n_words"),
                    F.length(F.regexp_replace(text, BLANKS, "")).cast("long").alias("word_chars"),
                    F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"), lines.alias("_lines"))
            .withColumn("n_lines", F.size("_lines").cast("long"))
            .withColumn("n_dup_lines", F.col("n_lines") - F.size(F.array_distinct("_lines")))
            .withColumn("_windows", F.when(n >= 3, windows))
            .withColumn("_by_hash", F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), placed))
            .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
            .drop("_words", "_lines", "_windows", "_by_hash"))


def features() -> list[Column]:
    """The statistics on scales where documents of a kind spread evenly."""
    share = [("n_symbols", "word_chars"), ("n_dup_lines", "n_lines"), ("n_repeat_words", "n_words")]
    return [F.log((F.col("word_chars") + 1) / (F.col("n_words") + 1)).alias(FEATURES[0]),
            *[F.sqrt(F.col(part) / (F.col(whole) + 1)).alias(name) for name, (part, whole) in zip(FEATURES[1:], share, strict=True)]]


def _moments(rows: DataFrame, by: list[str]) -> DataFrame:
    """Means, covariances and number of the rows of each group."""
    pairs = [(i, j) for i in range(4) for j in range(i + 1)]
    return rows.groupBy(*by).agg(
        F.count("*").alias("rows"), *[F.avg(name).alias(f"m{i}") for i, name in enumerate(FEATURES)],
        *[(CONSISTENCY * F.covar_pop(FEATURES[i], FEATURES[j])).alias(f"c{i}{j}") for i, j in pairs])


def _whitening(moments: DataFrame) -> DataFrame:
    """Adds w00 to w33, the inverse Cholesky factor of each group's scatter (lower triangle)."""
    for i in range(4):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") + (F.lit(LEAST_DEVIATION ** 2) if i == j else F.lit(0.0))
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            moments = moments.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"l{j}{j}"))
    for i in range(4):
        for j in range(i, -1, -1):
            total = F.lit(0.0)
            for k in range(j, i):
                total = total - F.col(f"l{i}{k}") * F.col(f"w{k}{j}")
            moments = moments.withColumn(f"w{i}{j}", (F.lit(1.0) if i == j else total) / F.col(f"l{i}{i}"))
    return moments


def _distance() -> Column:
    """Squared Mahalanobis distance of a row from the estimates joined to it."""
    return sum((sum((F.col(f"w{i}{j}") * (F.col(FEATURES[j]) - F.col(f"m{j}")) for j in range(i + 1)), F.lit(0.0)) ** 2
                for i in range(4)), F.lit(0.0))


def robust_estimates(rows: DataFrame, by: list[str], prior: Row | None = None, steps: int = 3) -> DataFrame:
    """Centre and whitening of the core of each group, by repeated concentration.

    Starts from medians. Each step keeps the ``CORE`` of a group that lies nearest
    to the estimates and estimates again. With ``prior``, the estimates for all
    documents, those of small groups are drawn towards it. Without ``by``, all rows
    are one group.
    """
    estimates = rows.groupBy(*by).agg(*[F.percentile_approx(name, 0.5, 1000).alias(f"m{i}") for i, name in enumerate(FEATURES)])
    for i in range(4):
        estimates = estimates.withColumns({f"w{i}{j}": F.lit(float(i == j)) for j in range(i + 1)})
    estimates = estimates.transform(written)
    few = estimates.count() <= MOST_GROUPS
    for _ in range(steps):
        placed = _with_group(rows, estimates, by, few).withColumn("distance", _distance()).select(*by, *FEATURES, "distance")
        reach = placed.groupBy(*by).agg(F.percentile_approx("distance", CORE, 1000).alias("reach"))
        moments = _moments(_with_group(placed, reach, by, few).filter("distance <= reach"), by)
        if prior is not None:
            moments = moments.withColumns({c: (F.col(c) * F.col("rows") + F.lit(prior[c]) * PRIOR_ROWS) / (F.col("rows") + PRIOR_ROWS)
                                           for c in moments.columns if c[0] in "mc" and c[1:].isdigit()})
        estimates = _whitening(moments).transform(written)
    return estimates


def _with_group(rows: DataFrame, estimates: DataFrame, by: list[str], few: bool) -> DataFrame:
    """Rows with what is known of their group; nulls form groups of their own. A ``few`` groups are sent to every task."""
    if not by:
        known = estimates.first()
        return rows.withColumns({c: F.lit(known[c]).cast("double") for c in estimates.columns})
    named = estimates.withColumnsRenamed({c: f"_{c}" for c in by})
    same = F.lit(True)
    for c in by:
        same = same & rows[c].eqNullSafe(named[f"_{c}"])
    return rows.join(F.broadcast(named) if few else named, same).drop(*[f"_{c}" for c in by])


def judge_documents(documents: DataFrame) -> DataFrame:
    """Statistics and a verdict for documents with doc_id, text, lang and source.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated
    word triples. ``kept`` is false for those, and for outliers of their language
    and source. Returns doc_id, the statistics, both verdicts and ``distance``
    (squared; null where the fixed limits decide).
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = (text_statistics(documents.select("doc_id", "text", *GROUP)).drop("text")
            .withColumn("base_failed", failed).select("*", *features()).transform(written))
    judged = rows.filter("NOT base_failed")
    estimates = robust_estimates(judged, GROUP, robust_estimates(judged, []).first())
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    passed = _with_group(judged, estimates, GROUP, estimates.count() <= MOST_GROUPS).withColumn("distance", _distance())
    return (passed.select(*columns, (F.col("distance") <= FARTHEST).alias("kept"), "distance")
            .unionByName(rows.filter("base_failed").select(*columns, F.lit(False).alias("kept"), F.lit(None).cast("double").alias("distance"))))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules for every document; see :func:`judge_documents`."""
    return judge_documents(spark.read.parquet(f"{folder}/documents.parquet"))
