"""Web archives: a writer that stores equal pages once, and a reader that survives damage.

The reader takes plain records and gzip members. A record counts if its header is whole,
its length leads to the record end and its payload has the stated digest. After a failed
check it searches for the next version line or gzip member that passes, goes on from
there, and reports the bytes between as a quarantined gap.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import prepare, scratch_path

END = b"\r\n\r\n"
LEAST_SHARED_BYTES = 100
FILE_BYTES = 32 * 1024 * 1024
_BATCH_BYTES = 8 * 1024 * 1024
_PIECE = 16 * 1024
_START = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
_SCHEMA = "file string, offset long, length long, problem string, headers map<string,string>, payload binary"


def _record(data: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """Headers, payload and end of the plain record at ``at``; ValueError if a check fails."""
    if not re.compile(rb"WARC/1\.[01]\r\n").match(data, at):
        raise ValueError("no version line")
    body = data.find(END, at)
    if body < 0:
        raise ValueError("header without end")
    lines = data[at:body].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    start = body + len(END)
    end = start + int(headers["content-length"])
    if data[end : end + len(END)] != END:
        raise ValueError("no record end where the length leads")
    payload = data[start:end]
    stated = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") != "revisit" and stated.startswith("sha256:") and stated[7:] != sha256(payload).hexdigest():
        raise ValueError("payload digest differs")
    return headers, payload, end + len(END)


def _inflated(data: bytes, at: int) -> tuple[bytes, int, str | None]:
    """Text of the gzip member at ``at``, where it ends, and what is wrong with it; of a damaged one, all before the damage."""
    inflate, texts, end = zlib.decompressobj(31), [], at
    while not inflate.eof and end < len(data):
        before, piece = inflate.copy(), data[end : end + _PIECE]
        try:
            texts.append(inflate.decompress(piece))
        except zlib.error as error:
            try:
                for end in range(end, end + len(piece)):
                    texts.append(before.decompress(data[end : end + 1]))
            except zlib.error:
                pass
            return b"".join(texts), end, f"gzip: {error}"
        end += len(piece)
    return b"".join(texts), end - len(inflate.unused_data), None if inflate.eof else "gzip member without end"


def _verified(headers: dict[str, str] | None) -> bool:
    """Whether a record that was read has a payload digest that was compared."""
    return headers is not None and headers.get("warc-type") != "revisit" and headers.get("warc-payload-digest", "").startswith("sha256:")


def salvage(data: bytes) -> Iterator[tuple[int, int, str | None, dict[str, str] | None, bytes | None]]:
    """(offset, length, problem, headers, payload) of each record and of each gap between records.

    Line ends alone between records are no gap. A gzip member may hold any number of
    records; they and the gaps between them have the member's offset and length. Of a
    damaged member only records with a payload digest count, and the rest is a gap.
    """
    at = gap = 0
    problem = None
    while at < len(data):
        broken = None
        try:
            if data[at : at + 1] == b"\x1f":
                text, end, broken = _inflated(data, at)
                found = salvage(text)
                if broken:
                    found = [f for f in found if _verified(f[3])]
                    if not found:
                        raise ValueError(broken)
                    found.append((0, 0, broken, None, None))
            else:
                headers, payload, end = _record(data, at)
                found = [(0, 0, None, headers, payload)]
        except ValueError as error:
            problem = problem or str(error)
            start = _START.search(data, at + 1)
            at = start.start() if start else len(data)
            continue
        if data[gap:at].strip(b"\r\n"):
            yield gap, at - gap, problem, None, None
        for _, _, why, headers, payload in found:
            yield at, end - at, why, headers, payload
        at, gap, problem = end, end, broken
    if data[gap:].strip(b"\r\n"):
        yield gap, len(data) - gap, problem, None, None


def write_archives(pages: DataFrame, path: str) -> None:
    """One record for each row of ``page_id``, ``url`` and ``html`` under a new folder ``path``, each a gzip member.

    Of equal payloads from ``LEAST_SHARED_BYTES`` on, that with the least id is a response and
    the others are revisits without content. A null html is an empty payload.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html")).withColumn("digest", F.sha2("html", 256)).withColumn("bytes", F.octet_length("html"))
    light = pages.select("page_id", F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("bytes"))
    shared = light.where(F.col("bytes") >= LEAST_SHARED_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    rows = rows.join(shared.drop("n"), "digest", "left")
    again = F.col("first") < F.col("page_id")
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.col("page_id"), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"\s+", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.concat(F.lit("WARC-Payload-Length: "), F.col("bytes")),
        F.when(again, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("first"), F.lit(">"))),
        F.concat(F.lit("Content-Length: "), F.when(again, 0).otherwise(F.col("bytes"))),
    ]
    record = F.concat(F.concat_ws("\r\n", *lines), F.lit(END.decode()), F.when(again, "").otherwise(F.col("html")), F.lit(END.decode()))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, held = [], 0
        for batch in batches:
            for value in batch["record"]:
                packer = zlib.compressobj(wbits=31)
                members.append(packer.compress(value.as_buffer()) + packer.flush())
                held += len(members[-1])
                if held >= FILE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(members)])], ["file"])
                    members, held = [], 0
        if members:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(members)])], ["file"])

    prepare(pages.sparkSession)
    files = rows.select(record.cast("binary").alias("record")).mapInArrow(compress, "file binary")
    # A text row is written as its bytes and a line end, so one row to a file gives binary files on any file system.
    files.select(F.col("file").cast("string").alias("value")).write.option("maxRecordsPerFile", 1).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and quarantined gaps of all archives under ``path``.

    Gaps have a ``problem`` and neither headers nor payload. Header names are lower case.
    """
    prepare(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.map_(pa.string(), pa.string()), pa.binary()]
        names = [c.split()[0] for c in _SCHEMA.split(", ")]
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows, held = [], 0
                for offset, length, problem, headers, payload in salvage(content.as_py()):
                    rows.append((file, offset, length, problem, list(headers.items()) if headers else None, payload))
                    held += len(payload or b"") + 400
                    if held >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, _SCHEMA)


def archived_pages(records: DataFrame) -> DataFrame:
    """What the archives hold of each page: size and digest of the full payload, and where it is stored."""
    header = lambda name: F.col("headers")[name]
    number = lambda name: F.regexp_extract(header(name), r"<urn:page:(-?\d+)>", 1).cast("long")
    again = header("warc-type") == "revisit"
    return records.where("headers is not null").select(
        number("warc-record-id").alias("page_id"),
        F.when(again, header("warc-payload-length").cast("long")).otherwise(F.octet_length("payload").cast("long")).alias("payload_bytes"),
        F.when(again, F.substring_index(header("warc-payload-digest"), ":", -1)).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        header("warc-type").alias("record_type"),
        F.when(again, number("warc-refers-to")).alias("refers_to"),
    )


def archives_query(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to archives and read back."""
    path = scratch_path(spark, "archives")
    write_archives(spark.read.parquet(f"{root}/pages.parquet"), path)
    return archived_pages(read_archives(spark, path))
