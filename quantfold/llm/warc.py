"""Web archives as seekable Zstandard bundles, with repeated payloads stored once."""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfold.session import fresh_dir

BUNDLE_SCHEMA = "archive binary, records array<struct<page_id: long, frame: int, start: int, size: int>>"
# Marks of the seekable format: a skippable frame that holds the seek table, and the table's last four bytes.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record: a response with the payload, or a revisit that names the response holding it."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    body = http if refers_to is not None else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
            "WARC-Target-URI: " + "".join((url or "").split()), f"WARC-Payload-Digest: sha1:{digest}",
            f"X-Payload-Length: {len(payload)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The footer that lists each frame's stored and full size."""
    table = b"".join(struct.pack("<II", *x) for x in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(table)) + table


def frame_offsets(archive: bytes) -> list[tuple[int, int]]:
    """Start and stored size of every frame, from the footer alone."""
    count, _, mark = struct.unpack("<IBI", archive[-9:])
    if mark != SEEKABLE:
        raise ValueError("the archive has no seek table")
    at, out = 0, []
    for stored, _ in struct.iter_unpack("<II", archive[-9 - 8 * count:-9]):
        out.append((at, stored))
        at += stored
    return out


def _bundle(records: list[tuple[int, bytes]], frame_bytes: int, level: int) -> dict:
    """One archive of independent frames, and where in them each record lies."""
    packer, frames, parts, index, open_ = zstandard.ZstdCompressor(level=level), [], [], [], []
    size = 0
    for k, (page_id, record) in enumerate(records):
        index.append({"page_id": page_id, "frame": len(frames), "start": size, "size": len(record)})
        open_.append(record)
        size += len(record)
        if size >= frame_bytes or k == len(records) - 1:
            parts.append(packer.compress(b"".join(open_)))
            frames.append((len(parts[-1]), size))
            open_, size = [], 0
    return {"archive": b"".join(parts) + seek_table(frames), "records": index}


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, frame_bytes: int = 1 << 18,
                   bundle_bytes: int = 1 << 23, level: int = 3, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per page to seekable bundles in the table at ``path`` and return that table.

    Of equal payloads of at least ``min_revisit_bytes``, the one with the
    largest ``page_id`` is stored and the others refer to it; rows that repeat
    that ``page_id`` are stored as well.  Null html is an empty payload, and a
    row without a ``page_id`` refers to a stored equal payload if there is one.
    ``date`` is the capture date written to every record.  A bundle is a
    complete archive file in the column ``archive``; ``records`` locates each
    page in it by frame and offset.  Spark's writer commits the table, so a lost
    executor leaves no partial bundle.  Other columns of ``pages`` are not read.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    first = (rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest")
             .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.join(first, "digest", "left").selectExpr(
        "page_id", "url", "html", "if(first = page_id, null, first) as refers_to")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("archive", pa.binary()), ("records", pa.list_(pa.struct(
            [("page_id", pa.int64()), ("frame", pa.int32()), ("start", pa.int32()), ("size", pa.int32())])))])
        waiting, size = [], 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                waiting.append((page_id, warc_record(page_id, url, html.encode(), refers_to, date)))
                size += len(waiting[-1][1])
                if size >= bundle_bytes:
                    yield pa.RecordBatch.from_pylist([_bundle(waiting, frame_bytes, level)], schema)
                    waiting, size = [], 0
        if waiting:
            yield pa.RecordBatch.from_pylist([_bundle(waiting, frame_bytes, level)], schema)

    rows.mapInArrow(run, BUNDLE_SCHEMA).write.option("compression", "uncompressed").parquet(path)
    return pages.sparkSession.read.schema(BUNDLE_SCHEMA).parquet(path)


def read_archives(bundles: DataFrame) -> DataFrame:
    """Every record of the bundles: page_id, url, type, digest, payload length, reference and payload.

    Only frames that hold a listed record are unpacked, so a caller who
    filters the ``records`` column reads just those pages.
    """
    schema = ("page_id long, url string, record_type string, payload_digest string, payload_bytes long, "
              "refers_to long, payload binary")
    def number(urn: str | None) -> int | None:
        return None if urn is None or urn.endswith(":None>") else int(urn[len("<urn:page:"):-1])


    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                         ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("refers_to", pa.int64()),
                         ("payload", pa.binary())])
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for archive, records in zip(batch.column("archive"), batch.column("records")):
                archive, rows, frame, data = archive.as_py(), [], -1, b""
                offsets = frame_offsets(archive)
                for r in records.as_py():
                    if r["frame"] != frame:
                        frame = r["frame"]
                        at, stored = offsets[frame]
                        data = unpacker.decompress(archive[at:at + stored])
                    fields, payload = parse_record(data[r["start"]:r["start"] + r["size"]])
                    rows.append({"page_id": number(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"],
                                 "record_type": fields["WARC-Type"],
                                 "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                                 "payload_bytes": int(fields["X-Payload-Length"]),
                                 "refers_to": number(fields.get("WARC-Refers-To")), "payload": payload})
                yield pa.RecordBatch.from_pylist(rows, out)

    return bundles.mapInArrow(run, schema)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives, read these back and list their records."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    bundles = write_archives(pages, fresh_dir(spark, "archives"))
    return read_archives(bundles).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
