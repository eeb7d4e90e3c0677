"""Text operators on stored documents and pages against plain loops, and what they do with odd input."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from thermolog.llm import language_id, quality, quality_rules, secrets, url_filter
from thermolog.llm.shingle_join import shingle_sets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["mid_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def rows(spark, folder, table):
    return spark.read.parquet(f"{folder}/{table}.parquet").collect()


def test_quality_statistics(spark, folder):
    expected = {}
    for r in rows(spark, folder, "documents"):
        text = r.text or ""
        words = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)})
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        expected[r.doc_id] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed)
    got = quality_rules.document_rules(spark, folder).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in got} == expected
    assert not any(r.kept and r.base_failed for r in got)
    # A made-up outlier: the verdict follows from the distance alone.
    assert all(r.kept == (r.distance <= quality_rules.FARTHEST) for r in got if not r.base_failed)


ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def test_secrets_of_known_forms(spark, folder):
    expected = {}
    for r in rows(spark, folder, "documents"):
        text = r.text or ""
        found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        digest = hashlib.sha256(",".join(x for _, _, x in sorted(found)).encode()).hexdigest()
        expected[r.doc_id] = (*[sum(k == kind for _, k, _ in found) for kind in range(3)], digest)
    got = secrets.document_secrets(spark, folder).collect()
    assert {r.doc_id: (r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in got} == expected


def test_random_runs_are_told_from_ordinary_ones(spark, mid_dir):
    """The runs are made up for the test; none has a known form of secrets."""
    draw = random.Random(5)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    odd = ["".join(draw.choices(letters, k=40)) for _ in range(50)]
    ordinary = ["internationalisation_of_user_interfaces", "getElementsByClassNameAndAttribute", "https://example.org/articles/morning/river"] * 5
    model = secrets.train_randomness(secrets.random_samples(), secrets.ordinary_samples(spark.read.parquet(f"{mid_dir}/documents.parquet")))
    texts = spark.createDataFrame([(k, f"see {run} here") for k, run in enumerate(odd + ordinary)], "k int, text string")
    found = {r.k for r in texts.select("k", secrets.find_secrets(F.col("text"), model).alias("spans")).where(F.size("spans") > 0).collect()}
    assert len(found & set(range(50))) >= 45 and not found & set(range(50, 65))


def test_held_out_languages_and_quality(spark, mid_dir):
    documents = {r.doc_id: r for r in rows(spark, mid_dir, "documents")}
    found = language_id.document_languages(spark, mid_dir).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in found)
    tested = [r.lang_pred == documents[r.doc_id].lang for r in found if r.held_out and documents[r.doc_id].lang and (documents[r.doc_id].text or "").strip()]
    assert np.mean(tested) > 0.97
    scores = {r.doc_id: r for r in quality.document_quality(spark, mid_dir).collect()}
    labels = [(scores[r.doc_id].score, r.quality) for r in rows(spark, mid_dir, "labels") if r.quality is not None and scores[r.doc_id].held_out]
    good, bad = ([s for s, q in labels if q == k] for k in (1, 0))
    assert good and bad and np.mean([a > b for a in good for b in bad]) > 0.95
    assert all(r.predicted == (r.score >= 0.3) for r in scores.values())


def test_listed_addresses_with_and_without_a_scheme(spark):
    urls = ["http://bad.org/p", "https://www.bad.org/p/?ref=x", "bad.org/p", "", None, "http://good.org/", "http:///p", "http://m.worse.org"]
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id int, url string, address string")
    listed = spark.createDataFrame([("bad.org/p",), ("",), (None,), ("http://worse.org/",), ("bad.org/p",)], "url string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, [], listed).collect()}
    assert [got[k] for k in range(len(urls))] == ["block", "block", "allow", "allow", "allow", "allow", "allow", "block"]
    assert url_filter.judge_urls(pages.limit(0), [], listed.limit(0)).count() == 0


@pytest.mark.parametrize("block", [64, 100, 1024])
def test_words_are_whole_however_texts_are_cut(block):
    draw = random.Random(1)
    texts = ["".join(draw.choice(["a", "b", " ", "Xyz" * 40, "é"]) for _ in range(300)) for _ in range(50)]
    texts = pa.array([*texts, "q" * 5000, "q" * 5000 + " r", "", None, "  ", "w " * 10 + "z" * 900 + " v" * 9])
    whole, cut = dict(shingle_sets(texts, 3)), dict(shingle_sets(texts, 3, block))
    assert whole.keys() == cut.keys() and all(np.array_equal(whole[k], cut[k]) for k in whole)
    assert len(whole[50]) == len(whole[51]) == 1


def test_stages_keep_columns_of_any_name_and_take_empty_tables(spark, mid_dir):
    """Columns named like the helpers of the stages hold made-up values."""
    names = ["copy", "_copy", "spans", "_found", "row", "_row", "text_", "found", "label", "n"]
    documents = spark.read.parquet(f"{mid_dir}/documents.parquet").where("doc_id % 10 = 0").withColumns({n: F.lit(n) for n in names})
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, documents, mid_dir)
        assert stage(spark, documents.limit(0), mid_dir).count() == 0
        if name != "tokens":
            assert kept.columns == documents.columns
            assert kept.select(names).distinct().collect() == [tuple(names)]
