"""Web pages as Zstandard-compressed WARC archives, written and read by Spark tasks.

Each archive begins with a skippable frame that holds a compression dictionary; every record after it is a frame
of its own, so that any record can be decoded alone. Archives are written by Spark's text writer, one per task:
a row is a record's frame, and the line separator is an empty skippable frame, which readers pass over. Thus
they go wherever Spark can write, and a lost task's archive is written anew.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A skippable frame with this number that leads an archive holds its dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: An empty skippable frame; all its bytes are ASCII, so it can be a line separator.
SEPARATOR = struct.pack("<II", 0x184D2A50, 0)

#: Pages that the dictionary is trained on, and its size.
DICTIONARY_PAGES = 400
DICTIONARY_BYTES = 65_536

RESPONSE, REVISIT = "response", "revisit"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NAME = "urn:page:"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def train_dictionary(pages: DataFrame, html: str) -> bytes:
    """A dictionary from a bounded sample of pages; empty if they are too few or too short for one."""
    texts = pages.select(F.substring(html, 1, 20_000)).where(F.length(html) > 0).limit(DICTIONARY_PAGES).collect()
    samples = [r[0].encode() for r in texts]
    if len(samples) < 20 or sum(map(len, samples)) < 8 * 1024:
        return b""
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, samples)) // 8), samples).as_bytes()
    except zstandard.ZstdError:  # samples too much alike
        return b""


def record(page: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, revisit: bool) -> bytes:
    """One WARC record; a revisit has the response's headers only."""
    block = HTTP.format(len(payload)).encode() + (b"" if revisit else payload)
    head = {
        "WARC-Type": REVISIT if revisit else RESPONSE,
        "WARC-Record-ID": f"<{NAME}{page or ''}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    } | ({"WARC-Refers-To": f"<{NAME}{refers_to or ''}>", "WARC-Profile": PROFILE} if revisit else {})
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


#: Records in an archive at most; each archive begins with the dictionary.
ARCHIVE_RECORDS = 10_000


def write_archives(pages: DataFrame, folder: str, id: str = "page_id", url: str = "url", html: str = "html",
                   least_bytes: int = 0) -> None:
    """Write each row of `pages` as one record into archives in `folder`.

    Of the rows with equal payloads of at least `least_bytes`, those with the smallest id are responses and the
    others revisit it. A null page has an empty payload; a null id is larger than any other.
    """
    rows = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).alias("html"))
    rows = rows.withColumn("sha1", F.sha1(F.col("html").cast("binary")))
    long_enough = F.octet_length("html") >= least_bytes
    narrow = rows.where(long_enough).select("id", "sha1").distinct()
    first = narrow.groupBy("sha1").agg(F.min("id").alias("first"))
    repeats = (narrow.join(first, "sha1").where(~F.col("id").eqNullSafe(F.col("first")))
               .select(F.col("id").alias("of"), F.col("sha1").alias("of_sha1"), F.col("first").cast("string")))
    rows = (rows.join(repeats, F.col("id").eqNullSafe(F.col("of")) & (F.col("sha1") == F.col("of_sha1")), "left")
            .select(F.col("id").cast("string"), "url", "html", "first", F.col("of_sha1").isNotNull().alias("revisit")))
    dictionary = train_dictionary(pages, html)

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lead = struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary if dictionary else b""
        pack = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None,
                                        write_checksum=True).compress
        written = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                out = []
                for r in batch.slice(at, 256).to_pylist():
                    payload = r["html"].encode()
                    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    starts_file = written % ARCHIVE_RECORDS == 0
                    out.append((lead if starts_file else b"") + pack(record(r["id"], r["url"], payload, digest, r["first"], r["revisit"])))
                    written += 1
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["frame"])

    (rows.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string").alias("value"))
     .write.option("lineSep", SEPARATOR.decode()).option("compression", "none")
     .option("maxRecordsPerFile", ARCHIVE_RECORDS).text(folder))


def frame_end(data: memoryview, at: int) -> int:
    """Where the frame that begins at `at` ends, by its block headers."""
    flags = data[at + 4]
    at += zstandard.frame_header_size(data[at:at + 18])
    last = False
    while not last:
        head = int.from_bytes(data[at:at + 3], "little")
        last, kind, size = head & 1, head >> 1 & 3, head >> 3
        at += 3 + (1 if kind == 1 else size)  # a run-length block holds one byte
    return at + (4 if flags & 4 else 0)


def records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive; a malformed one raises ValueError."""
    data, at, unpack = memoryview(archive), 0, zstandard.ZstdDecompressor().decompress
    while at < len(data):
        if len(data) - at < 8:
            raise ValueError(f"the archive breaks off at byte {at}")
        magic, size = struct.unpack_from("<II", data, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if at == 0 and magic == DICTIONARY_FRAME:
                content = bytes(data[8:8 + size])
                if content[:4] == struct.pack("<I", zstandard.MAGIC_NUMBER):  # itself compressed
                    content = zstandard.ZstdDecompressor().decompress(content)
                unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content)).decompress
            at += 8 + size
            continue
        if magic != zstandard.MAGIC_NUMBER:
            raise ValueError(f"no frame begins at byte {at}")
        end = frame_end(data, at)
        yield parsed(unpack(data[at:end]))
        at = end


def parsed(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and block of a record whose version and lengths are right."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines if ": " in line)
    length = headers.get("Content-Length", "")
    if not found or not version.startswith("WARC/1.") or not length.isdigit() or not headers.get("WARC-Type"):
        raise ValueError(f"malformed record: {head[:80]!r}")
    if rest[int(length):] != b"\r\n\r\n":
        raise ValueError(f"the record's block isn't {length} bytes long")
    return headers, rest[:int(length)]


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: id, url, payload_bytes, payload_digest, record_type, refers_to (ids as strings).

    A payload's length and SHA-1 are compared with its record's headers; a difference raises ValueError.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                rows = [row(*r) for r in records(archive.as_py())]
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("id", pa.string()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string())])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    return files.mapInArrow(read, "id string, url string, payload_bytes long, payload_digest string, record_type string, "
                                  "refers_to string")


def row(headers: dict[str, str], block: bytes) -> dict:
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(http.rpartition(b"Content-Length: ")[2].split(b"\r\n")[0])
    digest, kind = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"]
    if kind == RESPONSE and (len(payload) != length or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"the payload of {headers['WARC-Record-ID']} isn't the one its headers name")
    name = lambda key: headers.get(key, "")[len(NAME) + 1:-1] or None
    return {"id": name("WARC-Record-ID"), "url": headers["WARC-Target-URI"], "payload_bytes": length,
            "payload_digest": digest, "record_type": kind, "refers_to": name("WARC-Refers-To")}
