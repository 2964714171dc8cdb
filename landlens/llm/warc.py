"""Web archives as seekable Zstandard bundles.

Records are grouped into frames that can be decompressed alone. A table of frame sizes, in a
frame that ordinary decoders skip, ends each archive; an index maps every record to the frame
that holds it and to its offset there. Pages whose payload another page already has are stored
as revisits, without the payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from landlens.llm.texts import read_table, stored
from landlens.session import fresh_path

FRAME_BYTES = 1 << 20
#: Magic numbers of Zstandard's skippable frames and of its seekable format.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "archive string, page_id long, frame_offset long, frame_bytes long, record_offset long, record_bytes long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long"


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
            revisit: bool, captured: str) -> bytes:
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {captured}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7F]", lambda c: f"%{ord(c[0]):02X}", url))
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _parsed(frame: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """Headers and payload of the record that starts at ``at``, and where the next one starts."""
    block = frame.index(b"\r\n\r\n", at) + 4
    fields = dict(line.split(": ", 1) for line in frame[at:block - 4].decode().split("\r\n")[1:])
    end = block + int(fields["Content-Length"])
    http, _, payload = frame[block:end].partition(b"\r\n\r\n")
    fields["payload_bytes"] = re.search(rb"Content-Length: (\d+)", http)[1].decode()
    return fields, payload, end + 4


def _page(field: str | None) -> int | None:
    found = re.search(r"page:(-?\d+)>", field or "")
    return int(found[1]) if found else None


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, frame_bytes: int = FRAME_BYTES,
                   captured: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages(page_id, url, html)`` below ``path``, and return the index of the records.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the
    smallest page_id is the response and the others are revisits of it. NULL html is an empty
    payload. Rows that repeat the smallest page_id are responses too; pages without page_id
    are revisits where a page with one has the payload, else responses. Each task streams one
    archive under a name of its own, so a repeated task leaves an archive that no index names.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    keyed = pages.select("page_id", "url", payload.alias("payload")) \
        .withColumns({"sha1": F.sha1("payload"), "size": F.octet_length("payload")})
    # Written first, so that the join of a payload with very many copies is split.
    first = stored(pages.sparkSession, keyed.groupBy("sha1", "size").agg(F.min("page_id").alias("first_id")),
                   "first-payloads")
    joined = keyed.join(first, ["sha1", "size"]).select("page_id", "url", "payload", "sha1", "first_id")

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next((b for b in batches if b.num_rows), None)
        if batch is None:
            return
        system, folder = fs.FileSystem.from_uri(path)
        system.create_dir(folder, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"
        press, frames, at = zstandard.ZstdCompressor(level=3), [], 0
        with system.open_output_stream(f"{folder}/{name}", compression=None) as out:
            held, rows = [], []

            def flush() -> Iterator[pa.RecordBatch]:
                nonlocal at, held, rows
                whole = b"".join(held)
                frame = press.compress(whole)
                out.write(frame)
                yield pa.RecordBatch.from_pylist(
                    [{"archive": f"{path}/{name}", "page_id": i, "frame_offset": at, "frame_bytes": len(frame),
                      "record_offset": o, "record_bytes": n} for i, o, n in rows], index_schema)
                frames.append((len(frame), len(whole)))
                at, held, rows = at + len(frame), [], []

            size = 0
            while batch is not None:
                for page_id, url, body, sha1, first_id in zip(*(c.to_pylist() for c in batch.columns)):
                    revisit = first_id is not None and page_id != first_id and len(body) >= min_revisit_bytes
                    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                    record = _record(page_id, url, body, digest, first_id, revisit, captured)
                    if held and size + len(record) > frame_bytes:
                        yield from flush()
                        size = 0
                    rows.append((page_id, size, len(record)))
                    held.append(record)
                    size += len(record)
                batch = next(batches, None)
            yield from flush()
            table = b"".join(struct.pack("<II", *f) for f in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE)
            out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)

    index_schema = pa.schema([("archive", pa.string())] + [
        (c, pa.int64()) for c in ("page_id", "frame_offset", "frame_bytes", "record_offset", "record_bytes")])
    joined.mapInArrow(store, INDEX).write.parquet(f"{path}/index")
    return pages.sparkSession.read.parquet(f"{path}/index")


def frame_table(archives: DataFrame) -> DataFrame:
    """``(archive, frame_offset, frame_bytes)`` of every frame, read from the archives' last bytes."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                system, name = fs.FileSystem.from_uri(archive)
                with system.open_input_file(name) as f:
                    count, _, magic = struct.unpack("<IBI", f.read_at(9, f.size() - 9))
                    if magic != SEEKABLE:
                        raise ValueError(f"{archive} has no seek table")
                    sizes = [s for s, _ in struct.iter_unpack("<II", f.read_at(8 * count, f.size() - 9 - 8 * count))]
                starts = [0, *accumulate(sizes)][:count]
                yield pa.RecordBatch.from_arrays([pa.array([archive] * count), pa.array(starts, pa.int64()),
                                                  pa.array(sizes, pa.int64())],
                                                 ["archive", "frame_offset", "frame_bytes"])

    return archives.select("archive").distinct().mapInArrow(
        scan, "archive string, frame_offset long, frame_bytes long")


def _frames(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
    """Each row's frame, decompressed; neighbouring rows of one frame read it once."""
    last, whole = None, b""
    for i, key in enumerate(zip(*(batch.column(c).to_pylist() for c in ("archive", "frame_offset", "frame_bytes")))):
        if key != last:
            system, name = fs.FileSystem.from_uri(key[0])
            with system.open_input_file(name) as f:
                whole = zstandard.ZstdDecompressor().decompress(f.read_at(key[2], key[1]))
            last = key
        yield i, whole


def read_archives(archives: DataFrame) -> DataFrame:
    """One row for every record of the archives named in column ``archive``.

    Frames are spread over the tasks. A response whose payload differs from its digest
    fails the job.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, whole in _frames(batch):
                rows, at = [], 0
                while at < len(whole):
                    fields, payload, at = _parsed(whole, at)
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if fields["WARC-Type"] == "response" \
                            and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
                    rows.append({"page_id": _page(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
                                 "record_type": fields["WARC-Type"], "refers_to": _page(fields.get("WARC-Refers-To")),
                                 "payload_digest": digest, "payload_bytes": int(fields["payload_bytes"])})
                yield pa.RecordBatch.from_pylist(rows, record_schema)

    record_schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                               ("refers_to", pa.int64()), ("payload_digest", pa.string()),
                               ("payload_bytes", pa.int64())])
    # A frame's row is short and its frame is long: by the rows' size alone, one task would read all frames.
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return frame_table(archives).repartition(tasks, "archive", "frame_offset").mapInArrow(scan, RECORD)


def fetch_payloads(index: DataFrame) -> DataFrame:
    """``(page_id, payload)`` of the given rows of an index, reading only the frames that hold them.

    Revisits have no payload of their own: look up the page that they refer to.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = batch.column("record_offset").to_pylist()
            for i, whole in _frames(batch):
                fields, payload, _ = _parsed(whole, offsets[i])
                yield pa.RecordBatch.from_pylist(
                    [{"page_id": _page(fields["WARC-Record-ID"]),
                      "payload": payload if fields["WARC-Type"] == "response" else None}],
                    pa.schema([("page_id", pa.int64()), ("payload", pa.binary())]))

    return index.mapInArrow(scan, "page_id long, payload binary")


def page_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and list the records as read back from the archives."""
    index = write_archives(read_table(spark, folder, "pages"), fresh_path(spark, "warc"))
    return read_archives(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                                       "url")
