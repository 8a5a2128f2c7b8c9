"""Web archives as seekable Zstandard bundles of WARC records.

Records are grouped into frames that decompress on their own; a bundle ends with a table of its
frames' sizes in the seekable format, and an index maps each page to its record's place inside
its frame.  Pages whose payload was already stored become revisit records.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.common import keyed_side, stored

FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 64 << 20
#: Shorter payloads are stored again rather than referred to.
LEAST_REVISIT_BYTES = 100
#: Marks of the seekable format: the skippable frame that holds the seek table, and the table's end.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1

INDEX = "id long, bundle string, frame_start long, frame_bytes long, record_start long, record_bytes long"
RECORD = "id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _target(page: int | None, url: str | None) -> str:
    """A page's address as one printable word; a page without one is named by its id."""
    return "".join(c if c.isprintable() and c != " " else f"%{ord(c):02X}" for c in (f"urn:page:{page}" if url is None else url))


def warc_record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, refers_to_url: str | None, written: str) -> bytes:
    """One record: the page's HTTP response, or for a revisit only the response's header.

    ``written`` is the archive's time.  Page ids stand in fields of their own, since record ids are new for every record.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>",
        f"WARC-Date: {written}", f"WARC-Target-URI: {_target(page, url)}",
    ]
    if page is not None:
        lines.append(f"Page-ID: {page}")
    if refers_to is not None:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To-Target-URI: {_target(refers_to, refers_to_url)}",
            f"WARC-Refers-To-Date: {written}", f"Refers-To-Page-ID: {refers_to}",
        ]
    lines += [f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Header fields, HTTP header and payload of each record in a decompressed frame."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        block = data[end + 4 : end + 4 + int(fields["Content-Length"])]
        header, _, payload = block.partition(b"\r\n\r\n")
        yield fields, header, payload
        at = end + 4 + len(block) + 4


class _Bundle:
    """Writes one archive file frame by frame and remembers where each record went."""

    def __init__(self, folder: str) -> None:
        files, path = fs.FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        # A repeated task writes new files; the index names only those of the attempt that counted.
        self.name = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        self.file = files.open_output_stream(fs.FileSystem.from_uri(self.name)[1], compression=None)
        self.packer, self.frames, self.written = zstandard.ZstdCompressor(level=3), [], 0
        self.records, self.size, self.places, self.index = [], 0, [], []

    def add(self, page: int | None, record: bytes) -> None:
        self.places.append((page, self.size, len(record)))
        self.records.append(record)
        self.size += len(record)
        if self.size >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        if self.records:
            frame = self.packer.compress(b"".join(self.records))
            self.file.write(frame)
            self.index += [(page, self.name, self.written, len(frame), start, size) for page, start, size in self.places]
            self.frames.append((len(frame), self.size))
            self.written += len(frame)
            self.records, self.size, self.places = [], 0, []

    def close(self) -> list[tuple]:
        self.end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.file.close()
        return self.index


def _table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if kind == "long" else pa.string()) for c, (_, kind) in zip(columns, fields)], [n for n, _ in fields])


def _writer(folder: str, written: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            for page, url, html, digest, *refers_to in zip(*[batch.column(i) for i in range(6)]):
                bundle = bundle or _Bundle(folder)
                payload = html.as_buffer().to_pybytes()
                bundle.add(page.as_py(), warc_record(page.as_py(), url.as_py(), payload, digest.as_py(), *[r.as_py() for r in refers_to], written))
                if bundle.written >= BUNDLE_BYTES:
                    yield _table(bundle.close(), INDEX)
                    bundle = None
        if bundle:
            yield _table(bundle.close(), INDEX)

    return write


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Writes a WARC record per row into bundles under ``folder`` (shared by all executors); returns the index.

    Of pages with equal payloads of at least 100 bytes the one with the smallest id keeps it and the
    others refer to it.  A null page is an empty payload.  Rows with a null id are always written
    whole; rows that repeat an id and payload count as one page, written each time.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    long_ones = rows.where(F.octet_length("html") >= LEAST_REVISIT_BYTES).select("id", "digest", "url")
    lowest = F.min(F.when(F.col("id").isNotNull(), F.struct("id", "url")))
    first = long_ones.groupBy("digest").agg(lowest.alias("first"), F.max("id").alias("last")).where("first.id < last")
    first = first.select("digest", F.col("first.id").alias("refers_to"), F.col("first.url").alias("refers_to_url"))
    revisits = long_ones.join(keyed_side(first), "digest").where("id != refers_to").drop("url").distinct()
    records = rows.join(revisits, ["id", "digest"], "left").select("id", "url", "html", "digest", "refers_to", "refers_to_url")
    written = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(records.mapInArrow(_writer(folder, written), INDEX), "archive-index")


def _read(name: str, start: int, size: int) -> bytes:
    files, path = fs.FileSystem.from_uri(name)
    with files.open_input_file(path) as file:
        return file.read_at(size, start)


def frames_of(name: str) -> list[tuple[int, int]]:
    """Start and compressed size of every frame of a bundle, from the table at its end."""
    files, path = fs.FileSystem.from_uri(name)
    end = files.get_file_info(path).size
    count, _, mark = struct.unpack("<IBI", _read(name, end - 9, 9))
    if mark != SEEKABLE:
        raise ValueError(f"{name} has no seek table")
    sizes = [packed for packed, _ in struct.iter_unpack("<II", _read(name, end - 9 - 8 * count, 8 * count))]
    return [(sum(sizes[:i]), size) for i, size in enumerate(sizes)]


def read_record(name: str, frame_start: int, frame_bytes: int, record_start: int, record_bytes: int) -> tuple[dict[str, str], bytes, bytes]:
    """One record by its index entry, decompressing only its frame."""
    frame = zstandard.ZstdDecompressor().decompress(_read(name, frame_start, frame_bytes))
    return next(parse_records(frame[record_start : record_start + record_bytes]))


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import hashlib

    number = lambda text: None if text is None else int(text)
    for batch in batches:
        for name in batch.column("bundle").to_pylist():
            for start, size in frames_of(name):
                rows = []
                for fields, header, payload in parse_records(zstandard.ZstdDecompressor().decompress(_read(name, start, size))):
                    length = int(header.rpartition(b"Content-Length: ")[2])
                    stated = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    if fields["WARC-Type"] == "response" and (len(payload), hashlib.sha256(payload).hexdigest()) != (length, stated):
                        raise ValueError(f"damaged record {fields['WARC-Record-ID']} in {name}")
                    rows.append((number(fields.get("Page-ID")), length, stated, fields["WARC-Type"], number(fields.get("Refers-To-Page-ID"))))
                yield _table(rows, RECORD)


def read_archives(index: DataFrame, id_col: str = "page_id") -> DataFrame:
    """Reads every bundle that ``index`` names, checking payloads against their digests.

    Returns per record: ``id_col``, ``payload_bytes`` and ``payload_digest`` of the full payload,
    ``record_type`` and ``refers_to``.
    """
    return index.select("bundle").distinct().mapInArrow(_summaries, RECORD).withColumnRenamed("id", id_col)
