"""Web archives (WARC 1.1) compressed with a Zstandard dictionary.

Each task writes archives of its own. A dictionary is built from records of the
archive and stands in front of them in a skippable frame; each record is a frame by
itself, so that one record can be read without the others. Pages with equal payloads
are stored once: the others become revisit records that name it.

Archives go to a folder that all machines share. A task writes under a name of its
own and the list of archives is taken from finished tasks only, so a lost or repeated
task leaves no record twice.

Defined results: a null page is an empty payload; a null URL leaves the target out;
a null key is written as an empty one and read back as null. If several rows repeat
the key of a response, each is a response. Archives whose records are too few or
too small for a dictionary have none.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import join_common, stored

#: Skippable frame that holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 * 1024
#: Records gathered to build an archive's dictionary, and the length at which the next archive begins.
SAMPLE_BYTES = 4 * 1024 * 1024
ARCHIVE_BYTES = 1 << 30
#: Payloads from this length on are stored once.
REVISIT_BYTES = 1000
LEVEL = 3
#: Compressed bytes read at once.
CHUNK = 1 << 18
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(key: object, url: str | None, payload: bytes, refers_to: object, date: str) -> bytes:
    """One response record, or a revisit record if ``refers_to`` names another page."""
    revisit = refers_to is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:page:{'' if key is None else key}>"),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if url is not None:
        fields.insert(2, ("WARC-Target-URI", quote(url, safe=":/?#[]@!$&'()*+,;=%~")))
    if revisit:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", _REVISIT_PROFILE)]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder, for Python tasks, and the folder's path in it."""
    return fs.FileSystem.from_uri("file://" + uri[5:] if uri.startswith("file:/") and not uri.startswith("file://") else uri)


class ArchiveWriter:
    """Writes records into one archive, after a dictionary built from the first of them."""

    def __init__(self, out: io.RawIOBase):
        self.out, self.waiting, self.size, self.count, self.compressor = out, [], 0, 0, None

    def add(self, data: bytes) -> None:
        self.count += 1
        if self.compressor:
            self._write(self.compressor.compress(data))
            return
        self.waiting.append(data)
        self.size += len(data)
        if self.size >= SAMPLE_BYTES:
            self._begin()

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.size += len(data)

    def _begin(self) -> None:
        self.size = 0
        try:
            dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, [w[:DICTIONARY_BYTES] for w in self.waiting], k=256, d=8)
            content = dictionary.as_bytes()
            self._write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
        except zstandard.ZstdError:
            dictionary = None
        self.compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_checksum=True)
        for data in self.waiting:
            self._write(self.compressor.compress(data))
        self.waiting = []

    def close(self) -> None:
        if not self.compressor:
            self._begin()
        self.out.close()


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    system, root = file_system(folder)
    done, writer, path = [], None, ""
    for batch in batches:
        for key, url, page, refers in zip(*batch.columns):
            if writer is None:
                path = f"{root}/{uuid.uuid4().hex}.warc.zst"
                writer = ArchiveWriter(system.open_output_stream(path, compression=None))
            writer.add(record(key.as_py(), url.as_py(), page.as_py() or b"", refers.as_py(), date))
            if writer.compressor and writer.size >= ARCHIVE_BYTES:
                writer.close()
                done.append((path, writer.count, writer.size))
                writer = None
    if writer:
        writer.close()
        done.append((path, writer.count, writer.size))
    yield pa.RecordBatch.from_arrays(
        [pa.array([d[k] for d in done], kind) for k, kind in enumerate((pa.string(), pa.int64(), pa.int64()))], ["path", "records", "bytes"])


def with_revisits(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """``key``, ``url``, ``payload`` and ``refers_to``: of equal long payloads, the page with the largest key keeps its own."""
    rows = pages.select(pages[key].alias("key"), pages[url].alias("url"), F.coalesce(pages[page], F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.when(F.length("payload") >= REVISIT_BYTES, F.sha1("payload")))
    # Copies meet by their digests alone. Payloads only meet the few columns about their own page.
    digests = stored(rows.filter("digest is not null").select("key", "digest"), "payload-digests")
    repeated = stored(digests.groupBy("digest").agg(F.max("key").alias("response"), F.count("*").alias("copies")).filter(
        "copies > 1 and response is not null"), "repeated-payloads")
    revisits = join_common(digests, repeated, "digest", "copies").filter(~F.col("key").eqNullSafe(F.col("response"))).select(
        F.col("key").alias("_key"), F.col("digest").alias("_digest"), F.col("response").alias("refers_to")).distinct()
    joined = rows.join(revisits, rows.key.eqNullSafe(revisits["_key"]) & (rows.digest == revisits["_digest"]), "left")
    return joined.select("key", "url", "payload", "refers_to")


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """Write all pages to archives in ``folder``; the list of finished archives with their records and bytes."""
    system, root = file_system(folder)
    system.create_dir(root, recursive=True)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(with_revisits(pages, key, url, page).mapInArrow(
        partial(_write, folder=folder, date=date), "path string, records long, bytes long"), "archive-list")


def read_records(source: io.RawIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an archive."""
    lead, dictionary = source.read(8), None
    if len(lead) == 8 and struct.unpack("<II", lead)[0] == DICTIONARY_FRAME:
        dictionary = zstandard.ZstdCompressionDict(source.read(struct.unpack("<II", lead)[1]))
    else:
        source.seek(0)
    opener, text, at = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj(read_across_frames=True), b"", 0

    def more() -> bool:
        nonlocal text, at
        chunk = source.read(CHUNK)
        text, at = text[at:] + opener.decompress(chunk) if chunk else text[at:], 0
        return bool(chunk)

    while True:
        while (end := text.find(b"\r\n\r\n", at)) < 0:
            if not more():
                return
        fields = dict(line.split(": ", 1) for line in text[at:end].decode().split("\r\n")[1:])
        at, length = end + 4, int(fields["Content-Length"])
        while len(text) - at < length + 4 and more():
            pass
        yield fields, text[at:at + length]
        at += length + 4


def _page(urn: str | None) -> str | None:
    return urn[len("<urn:page:"):-1] or None if urn else None


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    system, _ = file_system(folder)
    names = ["key", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    kinds = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
    for path in (p.as_py() for batch in batches for p in batch.column(0)):
        rows: list[tuple] = []
        with system.open_input_file(path) as source:
            for fields, block in read_records(source):
                http, _, payload = block.partition(b"\r\n\r\n")
                digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
                if fields["WARC-Type"] == "response" and hashlib.sha1(payload).digest() != digest:
                    raise ValueError(f"damaged record {fields['WARC-Record-ID']} in {path}")
                rows.append((_page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), int(http.rpartition(b": ")[2]),
                             digest.hex(), fields["WARC-Type"], _page(fields.get("WARC-Refers-To"))))
                if len(rows) == 10_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                    rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def read_archives(archives: DataFrame, folder: str, key_type: str = "long") -> DataFrame:
    """One row for each record, with the length and SHA-1 of the full payload. Payloads are checked against their digest."""
    count = archives.count()
    rows = archives.select("path").repartition(max(1, count)).mapInArrow(
        partial(_read, folder=folder), "key string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string")
    return rows.withColumns({"key": F.col("key").cast(key_type), "refers_to": F.col("refers_to").cast(key_type)})
