"""Web pages as WARC archives: written and read back record by record.

Every record is a gzip member of its own, as the format asks, so a reader can
start at any of them. A page whose content another page has too is stored as a
``revisit`` that names the other one.

Spark's text writer puts the records into files: it works on every file system
that Spark knows, and a lost task leaves no half-written archive behind. It ends
each row with a separator. Here that is a zero byte, which is also how a gzip
member of less than 16 MiB ends; larger ones are followed by a byte of padding,
which readers of gzip files skip.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermolog.session import new_work_dir

#: Contents of fewer bytes are stored anew each time.
LEAST_SHARED = 1000
PAGE = "urn:page:"
SAME_CONTENT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = b"\r\n\r\n"
#: Bytes handed to the decompressor at a time, and bytes of content in one batch of records read.
PIECE, BATCH = 1 << 14, 1 << 22

RECORD = T.StructType([
    T.StructField("archive", T.StringType()), T.StructField("offset", T.LongType()), T.StructField("type", T.StringType()),
    T.StructField("record_id", T.StringType()), T.StructField("url", T.StringType()), T.StructField("refers_to", T.StringType()),
    T.StructField("payload_bytes", T.LongType()), T.StructField("payload_digest", T.StringType()),
    T.StructField("intact", T.BooleanType()), T.StructField("payload", T.BinaryType()),
])


def header(first: str, fields: dict[str, object]) -> bytes:
    """A first line and named fields, those that are None left out, up to the empty line."""
    return "\r\n".join([first, *[f"{k}: {v}" for k, v in fields.items() if v is not None]]).encode() + END


def archive_record(page_id: int | None, url: str | None, payload: bytes, digest: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One page as a record. Control characters and blanks of an address are percent-encoded."""
    address = None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    answer = header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = answer if revisit else answer + payload
    return header("WARC/1.1", {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{PAGE}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": address,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(digest).decode(),
        "WARC-Profile": SAME_CONTENT if revisit else None,
        "WARC-Refers-To": f"<{PAGE}{refers_to}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }) + block + END


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write page_id, url and html of every page into archives below ``folder``, one for each task.

    Of pages with equal content of ``LEAST_SHARED`` bytes or more, the one with the
    largest page_id is stored (each time, where its row is repeated) and the others
    refer to it. A null html is stored as an empty one; a null url leaves its field
    out. ``date`` is the time of the crawl, which every record states.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.unhex(F.sha1(payload)).alias("digest"))
    shared = (rows.filter(F.length("payload") >= LEAST_SHARED).groupBy("digest")
              .agg(F.max("page_id").alias("stored"), F.count("*").alias("pages")).filter("pages > 1").drop("pages"))

    @F.arrow_udf(T.BinaryType())
    def member(ids: pa.Array, urls: pa.Array, contents: pa.Array, digests: pa.Array, stored: pa.Array) -> pa.Array:
        out = []
        for row in zip(ids, urls, contents, digests, stored, strict=True):
            page, url, content, digest, other = (x.as_py() for x in row)
            record = archive_record(page, url, content, digest, other, other is not None and other != page, date)
            packed = gzip.compress(record, 6, mtime=0)
            out.append(packed[:-1] if packed[-1] == 0 else packed)
        return pa.array(out, pa.binary())

    (rows.join(shared, "digest", "left").select(member("page_id", "url", "payload", "digest", "stored").cast("string"))
     .write.option("lineSep", "\0").text(folder))


class Member:
    """One gzip member of an archive, decompressed only as far as it is read."""

    def __init__(self, archive: memoryview, at: int):
        self.archive, self.at = archive, at
        self.inflater, self.ready = zlib.decompressobj(31), bytearray()

    def _more(self) -> None:
        piece = self.archive[self.at:self.at + PIECE]
        if self.inflater.eof or not piece:
            raise ValueError("the record is cut off")
        self.ready += self.inflater.decompress(piece)
        self.at += len(piece) - len(self.inflater.unused_data)

    def until(self, mark: bytes) -> bytes:
        """What comes before ``mark``; goes on behind it."""
        seen = 0
        while (found := self.ready.find(mark, seen)) < 0:
            seen = max(0, len(self.ready) - len(mark) + 1)
            self._more()
        taken = bytes(self.ready[:found])
        del self.ready[:found + len(mark)]
        return taken

    def take(self, count: int) -> Iterator[bytes]:
        """The next ``count`` bytes, piece by piece."""
        while count:
            if not self.ready:
                self._more()
            part = bytes(self.ready[:count])
            del self.ready[:count]
            count -= len(part)
            yield part

    def close(self) -> int:
        """The place behind this member; raises if it holds more than was read."""
        while not self.inflater.eof:
            self._more()
        if self.ready:
            raise ValueError("the record is longer than it states")
        return self.at


def fields_of(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def archive_records(archive: bytes, contents: bool = True) -> Iterator[dict]:
    """The records of an archive in order; ``payload`` is None unless ``contents`` are wanted.

    A response's digest is computed from what was read, and ``intact`` tells whether
    it is the stated one. A revisit has no content; its size and digest are those
    it states. Raises ValueError or zlib.error where framing or compression is broken.
    """
    view, at = memoryview(archive), 0
    while at < len(view):
        if view[at] == 0:  # padding
            at += 1
            continue
        member = Member(view, at)
        fields = fields_of(member.until(END))
        left = int(fields["content-length"])
        size = None
        if left and fields.get("content-type", "").startswith("application/http"):
            answer = member.until(END)
            left -= len(answer) + len(END)
            size = fields_of(answer).get("content-length")
        digest, parts, length = hashlib.sha1(), [], left
        for part in member.take(left):
            digest.update(part)
            if contents:
                parts.append(part)
        if b"".join(member.take(len(END))) != END:
            raise ValueError("the record doesn't end where it should")
        stated = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        stated = stated.lower() if len(stated) == 40 else base64.b32decode(stated).hex()
        revisit = fields["warc-type"] == "revisit"
        yield {
            "offset": at, "type": fields["warc-type"], "record_id": fields["warc-record-id"].strip("<>"), "url": fields.get("warc-target-uri"),
            "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
            "payload_bytes": int(size or 0) if revisit else length, "payload_digest": stated if revisit else digest.hexdigest(),
            "intact": revisit or stated in ("", digest.hexdigest()), "payload": b"".join(parts) if contents and not revisit else None,
        }
        at = member.close()


def read_archives(spark: SparkSession, folder: str, contents: bool = True) -> DataFrame:
    """All records of the archives below ``folder``; see :func:`archive_records`.

    Each archive is read from front to back by one task, which holds it compressed
    in memory: up to 2 GB, and as many small ones as Spark puts into one partition.
    """
    kinds = pa.schema([("archive", pa.string()), ("offset", pa.int64()), ("type", pa.string()), ("record_id", pa.string()), ("url", pa.string()),
                       ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("intact", pa.bool_()),
                       ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                rows, held = [], 0
                for record in archive_records(content.as_buffer(), contents):
                    rows.append(record | {"archive": path.as_py()})
                    held += 1000 + len(record["payload"] or b"")
                    if held > BATCH:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, kinds)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(read, RECORD)


def page_of(record_id: Column | str) -> Column:
    """The page_id that a record's name stands for; null for none."""
    return F.nullif(F.substring(record_id, len(PAGE) + 1, 20), F.lit("")).cast("long")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page into archives in the shared folder and read these: what is stored of each page, and how."""
    archives = new_work_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), archives)
    return read_archives(spark, archives, contents=False).select(
        page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        page_of("refers_to").alias("refers_to"), "intact")
