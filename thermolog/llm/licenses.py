"""Finding license notices in texts.

Templates are the wordings to look for. Texts and templates become five-word
shingles; a template of fewer words is one shingle, compared with as many words of
a text. MinHash values of overlapping windows of a text retrieve the templates
that a window may hold; the share of a template's shingles found in the window
then decides.

Windows are twice as long as the longest template they are made for and overlap
by half, so each occurrence lies whole in one of them. Templates are grouped by
length, so that one fills over a quarter of its window's shingles. With 32 bands
of one value, a notice that keeps 0.8 of its shingles shares a band with its
template in more than 99.9 % of cases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolog.llm.bitmaps import bitmap, bucket, holds

SHINGLE = 5
BANDS = 32
#: Share of a template's shingles that a match has at least.
CONTAINED = 0.8

#: Common notices, by SPDX identifier; a LicenseRef stands for terms that SPDX doesn't list.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "Licensed under a Creative Commons Attribution 4.0 International License"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
]


def _with_words(rows: DataFrame, text: str) -> DataFrame:
    """Adds ``_words``, the runs of letters and digits of a text, lower-cased."""
    return rows.withColumn("_words", F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), ""))


def _shingles(width: int) -> Column:
    """A hash for every ``width`` words in a row of ``_words``; null where there are fewer."""
    words, n = F.col("_words"), F.size("_words")
    each = F.transform(F.sequence(F.lit(0), n - width), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)]))
    return F.when(n >= width, each)


def _band_values(shingles: Column) -> Column:
    """The least hash of the shingles under each of several hash functions."""
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.array_min(F.transform(shingles, lambda h: F.xxhash64(band, h))))


def find_licenses(documents: DataFrame, templates: DataFrame) -> DataFrame:
    """One row for each document and license found in it: doc_id, license, first_word and contained.

    ``templates`` has license and notice; notices without words are not looked for,
    and those of up to five words are found unchanged only. ``contained`` is the greatest share of a notice's shingles in one
    window, ``CONTAINED`` at least; ``first_word`` is the place, in words, of the
    first such window. Null and empty texts hold no license. Rows that
    share a doc_id, null included, are taken as one document.
    """
    known = (_with_words(templates.select("license", "notice").distinct(), "notice").filter(F.size("_words") > 0)
             .withColumn("width", F.least(F.size("_words"), F.lit(SHINGLE)))
             .withColumn("_shingles", F.coalesce(*[_shingles(width) for width in range(SHINGLE, 0, -1)])).drop("_words")
             .withColumn("wanted", F.array_distinct("_shingles"))
             .withColumn("size", F.pow(F.lit(2), F.ceil(F.log(2.0, F.size("_shingles")))).cast("int")))
    sizes: dict[int, list[int]] = {}
    for r in known.select("width", "size").distinct().orderBy("width", "size").collect():
        sizes.setdefault(r["width"], []).append(r["size"])
    sizes = sizes or {SHINGLE: []}
    # A window without any shingle of a template can't share a band with one, so only windows with some are made.
    wanted = bitmap(known.select(F.explode(F.transform("wanted", bucket)).alias("bucket")))
    size, start = F.col("size"), F.col("start")
    around = F.array_distinct(F.flatten(F.transform("hits", lambda i: F.array(i - i % size, F.greatest(i - i % size - size, F.lit(0))))))

    def hits(width: int) -> Column:
        return F.array_compact(F.transform(f"_shingles{width}", lambda h, i: F.when(holds(wanted, h), i)))

    def held(width: int) -> Column:
        return F.when(F.size(f"_hits{width}") > 0, F.struct(
            F.lit(width).alias("width"), F.array(*map(F.lit, sizes[width])).cast("array<int>").alias("sizes"),
            F.col(f"_shingles{width}").alias("_shingles"), F.col(f"_hits{width}").alias("hits")))

    # Going through a generator keeps conditions on the hits from being computed below, again for every word.
    some = F.explode_outer(F.array_compact(F.array(*map(held, sizes))))
    windows = (_with_words(documents.select("doc_id", "text"), "text").select("doc_id", *[_shingles(width).alias(f"_shingles{width}") for width in sizes])
               .select("*", *[hits(width).alias(f"_hits{width}") for width in sizes])
               .select("doc_id", some.alias("some")).filter("some IS NOT NULL").select("doc_id", "some.*")
               .select("*", F.explode("sizes").alias("size"))
               .select("doc_id", "_shingles", "width", "size", F.explode_outer(around).alias("start"))
               .select("doc_id", "width", "size", "start", F.slice("_shingles", start + 1, 2 * size).alias("held")))
    found = windows.select("*", F.posexplode(_band_values(F.col("held"))).alias("band", "value"))
    bands = known.select("license", "wanted", "width", "size", F.posexplode(_band_values(F.col("wanted"))).alias("band", "value"))
    share = F.size(F.array_intersect("wanted", "held")) / F.size("wanted")
    return (found.join(bands, ["width", "size", "band", "value"]).withColumn("contained", share).filter(F.col("contained") >= CONTAINED)
            .groupBy("doc_id", "license").agg(F.min("start").alias("first_word"), F.max("contained").alias("contained")))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that documents name in one of the common ``NOTICES``; see :func:`find_licenses`."""
    notices = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(notice).alias("notice")) for name, notice in NOTICES])
    templates = spark.range(1).select(F.inline(notices))
    return find_licenses(spark.read.parquet(f"{folder}/documents.parquet"), templates)
