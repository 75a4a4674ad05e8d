"""Web archives: pages as WARC records, and a normaliser for archives compressed in one piece.

Spark writes an archive as one gzip stream, from which no record can be read on its own. The normaliser
inflates each such file once, writes every record as a gzip member of its own, and puts an index beside it
(offset and length of each record). Any gzip reader still sees the same bytes. Files end in an empty member,
as block-gzip files do; that lets Spark's text writer, which ends each row with a separator, write them whole.

Payloads that several pages share are stored once: the page with the smallest id has them in a ``response``
record, the others have a ``revisit`` record that refers to it.
"""

from __future__ import annotations

import gzip
import json
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LEAST_REVISIT = 100  # bytes of payload from which a copy refers to the first page
END_MEMBER = gzip.compress(b"", mtime=0)
STEP = 1 << 20


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html",
    date: str = "1970-01-01T00:00:00Z", pages_per_file: int = 5_000,
) -> None:
    """Write one record for each page to ``path``, each file compressed in one piece.

    A null body counts as empty, a null address has no header. Pages with the same id as the first one of a
    payload are responses too, so repeated rows keep full records.
    """
    body = F.coalesce(F.col(body_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), body.alias("body"))
    rows = rows.withColumn("digest", F.sha2("body", 256)).withColumn("n", F.octet_length("body"))
    shared = rows.where(F.col("n") >= LEAST_REVISIT).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("pages"))
    rows = rows.join(shared.where("pages > 1").select("digest", "first"), "digest", "left")
    again = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("id"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("n"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(again, "").otherwise(F.col("body")))
    address = F.regexp_replace(F.col("url").cast("string"), "[\\x00-\\x20]+", "%20")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name("id"), F.lit(f"\r\nWARC-Date: {date}"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), address), F.lit("")),
        F.when(again, F.concat(F.lit(f"\r\nWARC-Profile: {PROFILE}\r\nWARC-Refers-To: "), name("first"))).otherwise(""),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block), F.lit("\r\n\r\n"),
    )
    (rows.select(F.concat(head, block)).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", pages_per_file).text(path))


def headers(head: bytes) -> dict[str, str]:
    """Header lines of a record by name, the first line left out."""
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)


def split_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and bytes of every record in a gzip file, inflated piece by piece."""
    stream, buffer, at = zlib.decompressobj(31), bytearray(), 0
    while True:
        while (end := buffer.find(b"\r\n\r\n")) >= 0:
            found = headers(bytes(buffer[:end]))
            size = end + 4 + int(found["Content-Length"]) + 4
            if len(buffer) < size:
                break
            yield found, bytes(buffer[:size])
            del buffer[:size]
        if at >= len(data) and not stream.unconsumed_tail:
            if buffer:
                raise ValueError("the archive ends within a record")
            return
        buffer += stream.decompress(stream.unconsumed_tail or data[at : at + STEP], 8 * STEP)
        at += 0 if stream.unconsumed_tail else STEP


def normalise_archives(spark: SparkSession, source: str, target: str) -> None:
    """Rewrite every archive below ``source`` with one gzip member for each record.

    ``target`` gets a folder for each archive under ``kind=records`` and its index, gzip-compressed JSON lines
    (``offset``, ``length``, ``id``), under ``kind=index``.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                members, index, offset = [], [], 0
                for found, record in split_records(batch.column(1)[i].as_py()):
                    members.append(gzip.compress(record, 6, mtime=0))
                    index.append(json.dumps({"offset": offset, "length": len(members[-1]), "id": found["WARC-Record-ID"]}))
                    offset += len(members[-1])
                name = batch.column(0)[i].as_py().rsplit("/", 1)[-1].split(".")[0]
                both = [b"".join(members), gzip.compress("\n".join(index).encode(), mtime=0)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(["records", "index"]), pa.array([name] * 2), pa.array(both, pa.binary())], ["kind", "archive", "data"])

    files = spark.read.format("binaryFile").load(source).select("path", "content")
    rows = files.mapInArrow(rewrite, "kind string, archive string, data binary").withColumn("data", F.col("data").cast("string"))
    (rows.write.partitionBy("kind", "archive").option("encoding", "ISO-8859-1")
     .option("lineSep", END_MEMBER.decode("latin-1")).text(target))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of normalised archives, found by its index entry.

    ``id``, ``type``, ``refers_to``, ``url``, ``digest`` (SHA-256 from the header), ``payload_bytes`` (of the
    full payload) and ``payload`` (null in revisits).
    """
    files = spark.read.format("binaryFile").load(path)
    both = files.where("kind = 'records'").select("archive", "content").join(
        files.where("kind = 'index'").select("archive", F.col("content").alias("index")), "archive")
    fields = ["id", "type", "refers_to", "url", "digest", "payload_bytes", "payload"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def page(name: str | None) -> int | None:
        digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                data, rows = memoryview(batch.column(1)[i].as_buffer()), []
                for line in gzip.decompress(batch.column(2)[i].as_py()).splitlines():
                    entry = json.loads(line)
                    record = gzip.decompress(data[entry["offset"] : entry["offset"] + entry["length"]])
                    head, http, payload = record[:-4].split(b"\r\n\r\n", 2)
                    found = headers(head)
                    full = found["WARC-Type"] == "response"
                    rows.append((page(found["WARC-Record-ID"]), found["WARC-Type"], page(found.get("WARC-Refers-To")),
                                 found.get("WARC-Target-URI"), found["WARC-Payload-Digest"].removeprefix("sha256:"),
                                 int(headers(http)["Content-Length"]), payload if full else None))
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], fields)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], fields)

    return both.mapInArrow(records, "id long, type string, refers_to long, url string, digest string, payload_bytes long, payload binary")
