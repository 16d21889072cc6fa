"""WARC archives in Zstandard frames: writer and reader.

An archive begins with a skippable frame that holds a compression dictionary; each record is one frame of its own,
compressed with it, so that a reader can start at any record. Records of equal payloads are kept once: the others
refer to it (``revisit``).

Archives are written and listed by Spark, so they can lie in any store that Spark reaches. Spark's text writer ends each row with a
line separator; ours is an empty skippable frame, which Zstandard decoders pass over.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from sightline.llm.storage import store
from sightline.session import run_folder

LEAST_SHARED_BYTES = 1000
ARCHIVE_BYTES = 32 << 20
DICTIONARY_BYTES = 64 << 10
DICTIONARY_PAGES = 100
LEVEL = 3
READ_BYTES = 16 << 10

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
FRAME_MAGIC = 0xFD2FB528
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
#: Stands for a missing page_id where records are matched.
UNNAMED = -(2**63)
NO_DATE = "1970-01-01T00:00:00Z"


class ArchiveError(ValueError):
    """An archive that breaks the format."""


def skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def record(kind: str, name: str, url: str | None, digest: str, payload: bytes | None, length: int, refers_to: str | None) -> bytes:
    """A WARC record around an HTTP response; ``payload`` is None for a revisit, which keeps the response's header only."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode() + (payload or b"")
    fields = [("WARC-Type", kind), ("WARC-Record-ID", f"<{name}>"), ("WARC-Date", NO_DATE), ("WARC-Payload-Digest", f"sha1:{digest}")]
    if url is not None:  # white space and control characters would end the header line
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    if kind == "revisit":
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), ("WARC-Refers-To", f"<{refers_to}>")]
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def _headers(text: bytes, first: bytes) -> dict[str, str]:
    lines = text.split(b"\r\n")
    if not lines[0].startswith(first):
        raise ArchiveError(f"no {first.decode()} line: {lines[0][:40]!r}")
    pairs = [line.decode().partition(":") for line in lines[1:]]
    if any(not colon for _, colon, _ in pairs):
        raise ArchiveError("a header line without a colon")
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The WARC header, the HTTP header and the payload of one record; raises ``ArchiveError`` if lengths disagree."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    header = _headers(head, b"WARC/1.1")
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - set(header):
        raise ArchiveError(f"missing header fields: {sorted(missing)}")
    size = int(header["content-length"])
    if not gap or len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ArchiveError(f"the block of {header['warc-record-id']} does not have its {size} bytes")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    response = _headers(http, b"HTTP/1.1")
    if header["warc-type"] == "response" and len(payload) != int(response["content-length"]):
        raise ArchiveError(f"the payload of {header['warc-record-id']} does not have its length")
    return header, response, payload


def read_archive(content: bytes) -> Iterator[bytes]:
    """The decompressed records of an archive, one frame each."""
    reader = zstandard.ZstdDecompressor()
    at = 0
    while at < len(content):
        if len(content) - at < 8:
            raise ArchiveError("the archive ends within a frame")
        magic, size = struct.unpack_from("<II", content, at)
        if magic in SKIPPABLE:
            if at + 8 + size > len(content):
                raise ArchiveError("the archive ends within a skippable frame")
            if magic == DICTIONARY_MAGIC and at == 0:
                raw = content[8:8 + size]
                if raw[:4] == struct.pack("<I", FRAME_MAGIC):  # the dictionary may itself be compressed
                    raw = reader.decompress(raw)
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(raw))
            at += 8 + size
        elif magic == FRAME_MAGIC:
            frame, parts, begin = reader.decompressobj(), [], at
            while not frame.eof:
                if at >= len(content):
                    raise ArchiveError("the archive ends within a record")
                try:
                    parts.append(frame.decompress(content[at:at + READ_BYTES]))
                except zstandard.ZstdError as error:
                    raise ArchiveError(f"a damaged frame at byte {begin}") from error
                at = min(len(content), at + READ_BYTES)
            at -= len(frame.unused_data)
            yield b"".join(parts)
        else:
            raise ArchiveError(f"no frame at byte {at}")


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from the first pages at hand; which ones only changes the archives' size. Empty if they are too few."""
    rows = pages.select(F.substring("html", 1, 20_000).alias("html")).where("html is not null").limit(DICTIONARY_PAGES).collect()
    samples = [record("response", f"urn:page:{k}", "https://example.com/", "0" * 40, r["html"].encode(), 0, None) for k, r in enumerate(rows)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes() if len(samples) >= 10 else b""
    except zstandard.ZstdError:  # too little text to learn from
        return b""


def _compress(dictionary: bytes):
    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
        compressor = zstandard.ZstdCompressor(level=LEVEL, write_checksum=True, **shared)
        opened = False
        for batch in batches:
            frames = [] if opened else [skippable_frame(DICTIONARY_MAGIC if dictionary else SKIPPABLE[0], dictionary)]
            opened = True
            for row in batch.to_pylist():
                whole = row["refers_to"] is None
                payload = (row["html"] or "").encode() if whole else None
                frames.append(compressor.compress(record(
                    "response" if whole else "revisit", f"urn:page:{'' if row['page_id'] is None else row['page_id']}", row["url"],
                    row["digest"], payload, row["bytes"], None if whole else f"urn:page:{row['refers_to']}")))
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])

    return compress


def write_archives(spark: SparkSession, pages: DataFrame, folder: str) -> None:
    """Write every row of ``pages`` (``page_id``, ``url``, ``html``) as a record below ``folder``, which must not exist.

    Of equal payloads with 1000 bytes or more, the one with the largest page_id is a response and the others revisit it; rows that
    repeat this page_id are responses too. A null html has an empty payload, a null url no target. Payloads of rows without page_id
    are never referred to. Other columns are ignored. Archives hold about 32 MB of payload each.
    """
    length = F.coalesce(F.octet_length("html"), F.lit(0)).cast("long")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", length.alias("bytes"),
                        F.sha1(F.coalesce("html", F.lit(""))).alias("digest"),
                        F.coalesce(F.col("page_id").cast("long"), F.lit(UNNAMED)).alias("name"))
    # Which records refer to which is settled without the payloads; these move once, into their archives.
    payloads = store(spark, rows.select("name", "digest", "bytes"), "archive-payloads")
    repeated = payloads.where(F.col("bytes") >= LEAST_SHARED_BYTES).groupBy("digest").agg(
        F.max("name").alias("newest"), F.count("*").alias("copies")).where((F.col("copies") > 1) & (F.col("newest") != UNNAMED))
    older = payloads.join(store(spark, repeated.drop("copies"), "archive-repeated"), "digest").where("name != newest")
    older = store(spark, older.select("digest", "name", F.col("newest").alias("refers_to")).distinct(), "archive-revisits")
    archives = 1 + (payloads.agg(F.sum("bytes")).first()[0] or 0) // ARCHIVE_BYTES
    (rows.repartition(archives, "digest", "name").join(older, ["digest", "name"], "left")
     .select("page_id", "url", "html", "bytes", "digest", "refers_to").mapInArrow(_compress(train_dictionary(pages)), "frame binary")
     .select(F.col("frame").cast("string").alias("value")).write.option("lineSep", EMPTY_FRAME).text(folder))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def page(name: str | None) -> int | None:
        number = (name or "").strip("<>").removeprefix("urn:page:")
        return int(number) if number else None

    for batch in batches:
        for content in batch.column("content"):
            rows, size = [], 0
            for data in read_archive(content.as_buffer().to_pybytes()):
                header, response, payload = parse_record(data)
                rows.append((page(header["warc-record-id"]), header.get("warc-target-uri"), int(response["content-length"]),
                             header["warc-payload-digest"].removeprefix("sha1:"), header["warc-type"], page(header.get("warc-refers-to")),
                             payload if header["warc-type"] == "response" else None))
                size += len(payload)
                if size > 4 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives below ``folder``: ``page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload``.

    A revisit has no payload of its own; its length and digest are those of the payload it refers to. Damaged archives and records whose
    headers or lengths are wrong raise ``ArchiveError``; a response's payload is not hashed again here.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    return files.mapInArrow(_parse, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
                                    "refers_to long, payload binary")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives in the checkpoint folder and list what the archives hold; payloads are hashed anew."""
    archives = run_folder(spark, "archives")
    write_archives(spark, spark.read.parquet(f"{folder}/pages.parquet"), archives)
    found = read_archives(spark, archives)
    digest = F.when(F.col("record_type") == "response", F.sha1("payload")).otherwise(F.col("payload_digest"))
    return found.select("page_id", "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to", "url")
