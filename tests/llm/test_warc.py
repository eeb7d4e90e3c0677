"""Web archives: what is written comes back, on made-up pages."""

import glob
import gzip
import hashlib

import pytest

from thermolog.llm.warc import archive_record, archive_records, archived_pages, page_of, read_archives, write_archives

SCHEMA = "page_id long, url string, html string, payload string"


@pytest.fixture(scope="module")
def pages():
    """Copies short and long, nulls, a page over 16 MiB, an odd address and a repeated row."""
    long = "<p>é</p>" * 200
    rows = [(1, "http://a.example/1", long), (2, "http://a.example/2", long), (7, "http://a.example/7", long), (7, "http://a.example/7", long),
            (3, "http://b.example/", "short"), (4, "http://b.example/", "short"), (5, None, None), (6, "http://c.example/a b\r\nX: y", ""),
            (8, "http://c.example/é", "\r\n\r\n\0" * 300), (9, "http://d.example/", "0123456789abcdef" * (1 << 20) + "!")]
    return [(*r, "x") for r in rows]


def test_round_trip(spark, pages, tmp_path):
    folder = str(tmp_path / "archives")
    write_archives(spark.createDataFrame(pages, SCHEMA).coalesce(2), folder)
    got = read_archives(spark, folder).withColumn("page_id", page_of("record_id")).withColumn("other", page_of("refers_to")).collect()
    assert len(got) == len(pages) and all(r.intact for r in got)
    stored = {r.page_id: bytes(r.payload) for r in got if r.type == "response"}
    assert {r.page_id: r.other for r in got if r.type == "revisit"} == {1: 7, 2: 7}
    for page, url, html, _ in pages:
        row = next(r for r in got if r.page_id == page)
        content = (html or "").encode()
        assert stored[row.other or page] == content
        assert (row.payload_bytes, row.payload_digest) == (len(content), hashlib.sha1(content).hexdigest())
        assert row.url == (url and url.replace(" ", "%20").replace("\r\n", "%0D%0A"))
    for path in glob.glob(f"{folder}/part-*"):
        with open(path, "rb") as f:
            assert gzip.decompress(f.read()).startswith(b"WARC/1.1\r\nWARC-Type: re")


def test_damage_is_noticed():
    digest = hashlib.sha1(b"content").digest()
    record = archive_record(1, "http://a.example/", b"content", digest, None, False, "2024-03-05T00:00:00Z")
    good, altered = gzip.compress(record), gzip.compress(record.replace(b"\ncontent", b"\nContent"))
    assert [r["intact"] for r in archive_records(good + b"\0" + altered + good)] == [True, False, True]
    with pytest.raises(ValueError, match="cut off"):
        list(archive_records(good + good[:-20]))
    with pytest.raises(ValueError, match="should"):
        list(archive_records(gzip.compress(record.replace(b"content\r\n\r\n", b"contents\r\n\r\n"))))


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert archived_pages(spark, str(tmp_path)).count() == 0
