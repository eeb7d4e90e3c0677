"""The Merkle manifest against a tree built in plain Python, on made-up rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from thermolog.llm.manifest import check_received, folded, with_proofs

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received long, _place string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.fixture(scope="module")
def rows():
    """Languages with 0 to 21 documents, null values, a null id and a repeated row."""
    found = [(i, "web", ("en", "de", "zz", "é")[(i % 5) // 2 if i < 50 else 3], i, f"text ü {i}", i + (i % 7 == 0), "x") for i in range(51)]
    found += [(60, None, None, None, None, None, None), (61, "", "", 0, "", 0, ""), (None, "web", "en", 1, "no id", 1, "x")]
    return found + [found[3]]


def test_roots_and_received_rows(spark, rows):
    got = check_received(spark.createDataFrame(rows, SCHEMA), {"n_chars": "received"}).collect()
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    subroots = {}
    for lang, members in groups.items():
        members.sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r[:5])))
        subroots[lang] = root_of([leaf(r[:5]) for r in members])
    root = root_of([subroots[k] for k in sorted(groups, key=lambda k: (k is not None, (k or "").encode()))])
    assert len(got) == len(rows)
    assert {r.root for r in got} == {root}
    by_leaf = {leaf(r[:5]): r for r in rows}
    for r in got:
        sent = by_leaf[r.leaf]
        assert (r.doc_id, r.subroot) == (sent[0], subroots[sent[2]])
        assert (r.folded_root == root) == (sent[3] == sent[5])


@pytest.mark.parametrize("count", [1, 5, 16, 70])
def test_proofs_across_blocks(spark, count):
    leaves = spark.range(count).select("id", F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    got = with_proofs(leaves, ["id"], levels=2).select("id", "root", "proof", folded(F.col("leaf"), F.col("proof")).alias("again")).collect()
    root = root_of([digest(str(i)) for i in range(count)])
    assert sorted(r.id for r in got) == list(range(count))
    assert {r.root for r in got} | {r.again for r in got} == {root}
    assert {len(r.proof) for r in got} == {(count - 1).bit_length()}


def test_empty_table(spark):
    assert check_received(spark.createDataFrame([], SCHEMA)).count() == 0
