"""WARC archives in seekable Zstandard bundles.

Records are packed into frames that decompress on their own. A bundle ends with a seek table
(a skippable frame with the compressed and plain size of each frame), so any Zstandard tool
reads it whole, and a reader that knows a record's frame and its offset there reads just that
frame. Of records with equal payloads one is stored; the others are revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.session import cut_lineage
from meteospark.sources.storage import file_system, qualified

FRAME_BYTES, BUNDLE_BYTES = 1 << 18, 1 << 27
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "id long, bundle string, frame int, offset long, length long"


def record(page: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC/1.1 record around an HTTP response; a revisit has its headers only."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {re.sub(r'[\r\n]+', ' ', url or '')}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Bundle:
    """A bundle being written."""

    def __init__(self, folder: str) -> None:
        self.uri = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        system, path = file_system(self.uri)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self.out = system.open_output_stream(path, compression=None)
        self.pack = zstandard.ZstdCompressor(level=3)
        self.sizes: list[tuple[int, int]] = []
        self.held, self.written = bytearray(), 0

    def add(self, data: bytes) -> tuple[int, int, int]:
        place = len(self.sizes), len(self.held), len(data)
        self.held += data
        if len(self.held) >= FRAME_BYTES:
            self.flush()
        return place

    def flush(self) -> None:
        if self.held:
            frame = self.pack.compress(bytes(self.held))
            self.out.write(frame)
            self.sizes.append((len(frame), len(self.held)))
            self.written += len(frame)
            self.held = bytearray()

    def close(self) -> None:
        self.flush()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


def seek_table(file: pa.NativeFile) -> np.ndarray:
    """Where each frame of a bundle begins, and the end of the last."""
    file.seek(file.size() - 9)
    n, flags, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE or flags:
        raise ValueError("the bundle has no seek table")
    file.seek(file.size() - 9 - 8 * n)
    return np.concatenate(([0], np.cumsum(np.frombuffer(file.read(8 * n), "<u4").reshape(n, 2)[:, 0].astype(np.int64))))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes a record for every row of ``pages`` and returns the index ``(id, bundle, frame, offset,
    length)`` of all records.

    ``folder`` must be storage that all executors share. Of pages with equal payloads of at least
    ``min_bytes`` the smallest id is stored in full. Null pages have an empty payload. Rows
    without an id are left out: a record needs one. Rows that repeat an id are records of their
    own. Bundles of failed task attempts stay in the folder, but the index never names them.
    """
    folder = qualified(pages.sparkSession, folder)
    own = pages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    digests = own.where(F.octet_length("html") >= min_bytes).select("id", F.unhex(F.sha1("html")).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("id").alias("refers_to"), F.max("id").alias("high")).where("refers_to < high")
    revisits = cut_lineage(
        digests.join(first, "digest").where("id > refers_to").select("id", "refers_to").distinct(), "revisits")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, rows = None, []

        def closed() -> pa.RecordBatch:
            bundle.close()
            ids, places = [r[0] for r in rows], list(zip(*(r[1] for r in rows)))
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([bundle.uri] * len(rows), pa.string()), pa.array(places[0], pa.int32()),
                 pa.array(places[1], pa.int64()), pa.array(places[2], pa.int64())], names=["id", "bundle", "frame", "offset", "length"])

        for batch in batches:
            for page, url, html, refers_to in zip(*batch.columns):
                bundle = bundle or _Bundle(folder)
                page = page.as_py()
                data = record(page, url.as_py(), html.as_buffer().to_pybytes(), refers_to.as_py(), date)
                rows.append((page, bundle.add(data)))
                if bundle.written >= BUNDLE_BYTES:
                    yield closed()
                    bundle, rows = None, []
        if bundle:
            yield closed()

    return cut_lineage(own.join(revisits.hint("merge"), "id", "left").select("id", "url", "html", "refers_to").mapInArrow(write, INDEX), "index")


def read_records(index: DataFrame) -> DataFrame:
    """The records that an index names: ``id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes`` and
    ``payload_digest`` (of the full payload, also for revisits) and ``payload`` (null for revisits)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file, starts, at, plain = None, None, None, None, b""
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            rows = []
            for bundle, frame, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if bundle != name:
                    system, path = file_system(bundle)
                    name, file, at = bundle, system.open_input_file(path), None
                    starts = seek_table(file)
                if frame != at:
                    file.seek(int(starts[frame]))
                    at, plain = frame, unpack.decompress(file.read(int(starts[frame + 1] - starts[frame])))
                head, _, block = plain[offset : offset + length].partition(b"\r\n\r\n")
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                http, _, payload = block.partition(b"\r\n\r\n")
                size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                number = lambda key: int(fields[key][len("<urn:page:") : -1]) if key in fields else None
                kind = fields["WARC-Type"]
                rows.append((number("WARC-Record-ID"), fields["WARC-Target-URI"], kind, number("WARC-Refers-To"), size,
                             fields["WARC-Payload-Digest"].removeprefix("sha1:"), payload[:size] if kind == "response" else None))
            columns = list(zip(*rows)) or [()] * 7
            kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=RECORD)

    return index.select("bundle", "frame", "offset", "length").repartition("bundle", F.floor(F.col("frame") / 16)).sortWithinPartitions(
        "bundle", "frame", "offset").mapInArrow(
        read, "id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")


RECORD = ["id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
