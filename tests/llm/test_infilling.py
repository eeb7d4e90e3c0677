"""Rearranged texts against a plain statement with a list of all units, on made-up texts."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from thermolog.llm.infilling import UnitTree, infill, original, rearrange

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]")


def long_text(seed, size):
    draw = random.Random(seed)
    return "".join(draw.choice(["word", "A", " ", "\n", "é", "日本", "🙂", "x" * 3000, "."]) for _ in range(size))


def test_every_cut_of_a_text_over_several_stretches():
    text = long_text(1, 9000)
    data = np.frombuffer(text.encode(), np.uint8)
    assert len(data) > 2 << 20
    tree, units = UnitTree(data), UNIT.findall(text)
    assert (tree.units, tree.points) == (len(units), len(text))
    for cut in [0, 1, 2, *range(50, len(units), 997), len(units)]:
        before = "".join(units[:cut])
        assert tree.cut(cut) == (len(before.encode()), len(before))


def test_forms_and_round_trip(spark):
    texts = [None, "", "one", "has <S> in it", "Zwei Wörter!", " ", "é" * 5000, long_text(2, 300), "<P", "S><M"]
    draws = [(a, b, c, d) for a, b in [(0, 0), (3, 1), (5, 4_000_000_000)] for c, d in [(0, 19), (89, 20), (90, 0)]]
    rows = [(t, list(d)) for t in texts for d in draws]
    got = (spark.createDataFrame(rows, "text string, draws array<long>").withColumn("cut", infill(F.col("text"), F.col("draws")))
           .select("text", "draws", "cut.*", original(F.col("cut.output"), F.col("cut.form")).alias("back")).collect())
    assert len(got) == len(rows)
    for r in got:
        text = r.text or ""
        units = UNIT.findall(text)
        assert r.back == text and r.n == len(units)
        if not text or "<S>" in text or r.draws[2] >= 90:
            assert (r.form, r.output, r.prefix_chars, r.middle_chars) == ("plain", text, None, None)
            continue
        low, high = sorted(d % (len(units) + 1) for d in r.draws[:2])
        prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
        assert (r.prefix_chars, r.middle_chars) == (len(prefix), len(middle))
        assert r.output == (f"<S>{suffix}<P>{prefix}<M>{middle}" if r.draws[3] < 20 else f"<P>{prefix}<S>{suffix}<M>{middle}")


def test_repeated_rows_and_clashing_columns(spark):
    rows = [(1, "some words here", "a"), (1, "some words here", "b"), (None, "some words here", "c")]
    got = rearrange(spark.createDataFrame(rows, "doc_id long, text string, output string")).collect()
    assert len(got) == 3 and got[0] == got[1]
    assert rearrange(spark.createDataFrame([], "doc_id long, text string")).count() == 0
