"""Web pages as WARC records in seekable Zstandard bundles.

A bundle holds records in independent Zstandard frames of about ``FRAME_BYTES``,
and ends with a seek table in a frame that ordinary decoders skip. An index
maps every record to its bundle, frame and place within the frame, so one
record costs one frame to read. Of pages with equal payloads, the one with the
largest id is stored whole and the others refer to it.

Tasks write bundles to a folder that all executors share, under names of their
own. Only bundles named in the index count, so files of lost or repeated tasks
do no harm.

Defined results for odd rows: a null payload is empty; a null id is stored as
an id of its own and never referred to; rows that repeat an id and a payload
are records of their own; an empty table gives an empty index.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragility.llm.storage import new_folder, stored
from fragility.llm.text import slices

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, bundle string, frame int, offset long, length long"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload when ``refers_to`` is given."""
    block = b"" if refers_to is not None else HTTP_HEAD + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "").split()), "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one record; a payload that doesn't match its digest is an error."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[: int(headers["Content-Length"])][len(HTTP_HEAD) :]
    if headers["WARC-Type"] == "response" and headers["WARC-Payload-Digest"] != f"sha1:{payload_digest(payload)}":
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    return headers, payload


class BundleWriter:
    """Writes records to one bundle at a time and says where each went."""

    def __init__(self, folder: str):
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.store.create_dir(self.folder, recursive=True)
        self.file, self.packer = None, zstandard.ZstdCompressor(level=3)

    def add(self, data: bytes) -> tuple[str, int, int, int]:
        if self.file is None:
            self.name, self.frames, self.buffer, self.held, self.size = f"{uuid.uuid4().hex}.warc.zst", [], [], 0, 0
            self.file = self.store.open_output_stream(f"{self.folder}/{self.name}", compression=None)
        at = self.name, len(self.frames), self.held, len(data)
        self.buffer.append(data)
        self.held += len(data)
        if self.held >= FRAME_BYTES:
            self._end_frame()
            if self.size >= BUNDLE_BYTES:
                self.close()
        return at

    def _end_frame(self) -> None:
        packed = self.packer.compress(b"".join(self.buffer))
        self.file.write(packed)
        self.frames.append(struct.pack("<II", len(packed), self.held))
        self.size, self.buffer, self.held = self.size + len(packed), [], 0

    def close(self) -> None:
        if self.file is None:
            return
        if self.buffer:
            self._end_frame()
        table = b"".join(self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.file.close()
        self.file = None


class BundleReader:
    """Reads single frames of one bundle by its seek table."""

    def __init__(self, store: fs.FileSystem, path: str):
        self.file = store.open_input_file(path)
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        self.sizes = np.frombuffer(self.file.read_at(8 * count, size - 9 - 8 * count), "<u4").reshape(-1, 2)[:, 0].astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def frame(self, number: int) -> bytes:
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(int(self.sizes[number]), int(self.starts[number])))


def write_bundles(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes a record for each row of ``pages`` (page_id, url, html) below ``folder`` and returns the index.

    Equal payloads of at least ``least_bytes`` bytes are stored once.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn("digest", F.sha1("payload"))
    long_enough = rows.where(F.octet_length("payload") >= least_bytes)
    repeated = long_enough.groupBy("digest").agg(F.max("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1 and first_id is not null")
    repeated = stored(repeated.select(F.col("digest").alias("same"), "first_id"), "repeated-payloads")
    planned = rows.join(repeated, F.col("digest") == F.col("same"), "left").select(
        "page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")).alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = BundleWriter(folder)
        for batch in slices(batches, "payload"):
            ids = batch.column("page_id")
            at = [writer.add(record(*row, date)) for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "refers_to")))]
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, zip(*at))], names=["page_id", "bundle", "frame", "offset", "length"]).cast(
                pa.schema([("page_id", pa.int64()), ("bundle", pa.string()), ("frame", pa.int32()), ("offset", pa.int64()), ("length", pa.int64())])
            )
        writer.close()

    return stored(planned.mapInArrow(write, INDEX), "bundle-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` names: page_id, record_type, payload_digest, payload_bytes, refers_to and payload.

    Rows of the index that follow each other in a frame share its decompression.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        name, number, reader, frame = None, None, None, b""
        for batch in batches:
            out, held = [], 0
            for row in batch.select(["bundle", "frame", "offset", "length"]).to_pylist():
                if row["bundle"] != name:
                    name, number, reader = row["bundle"], None, BundleReader(store, f"{path}/{row['bundle']}")
                if row["frame"] != number:
                    number, frame = row["frame"], reader.frame(row["frame"])
                headers, payload = parse(frame[row["offset"] : row["offset"] + row["length"]])
                out.append((_id(headers["WARC-Record-ID"]), headers["WARC-Type"], headers["WARC-Payload-Digest"][5:], int(headers["Payload-Length"]), _id(headers.get("WARC-Refers-To")), payload))
                held += len(payload)
                if held >= 8 << 20:
                    yield _batch(out)
                    out, held = [], 0
            if out:
                yield _batch(out)

    return index.mapInArrow(read, "page_id long, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary")


def _id(urn: str | None) -> int | None:
    return int(urn[10:-1]) if urn and urn[10:-1] else None


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"page_id": pa.int64(), "record_type": pa.string(), "payload_digest": pa.string(), "payload_bytes": pa.int64(), "refers_to": pa.int64(), "payload": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), kinds.values())], names=list(kinds))


def new_archive(spark) -> str:
    """A folder for bundles below the shared checkpoint folder, as a URI."""
    folder = new_folder(spark, "warc")
    return folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
