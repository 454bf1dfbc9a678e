"""Web archives: write pages as WARC records and read them back one by one."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.batches import sliced
from tidewater.llm.components import stored
from tidewater.session import read_table, scratch_path

#: Payloads from this size on are stored once.
LEAST_REVISIT = 100
CHUNK = 1 << 18
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One WARC record as a gzip member; ``first`` is the page that a revisit refers to."""
    block = HTTP if first is not None else HTTP + payload
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>",
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "X-Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if first is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{first}>", "WARC-Profile": SAME_PAYLOAD}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(head.encode()) + packer.compress(block) + packer.compress(b"\r\n\r\n") + packer.flush()


class Member:
    """Reads one gzip member of an archive, a piece at a time."""

    def __init__(self, file: BinaryIO, rest: bytes):
        self.file, self.unpack, self.packed, self.ready = file, zlib.decompressobj(31), rest, b""

    def more(self) -> bool:
        """Unpack another piece; false at the end of the member."""
        while not self.unpack.eof:
            self.packed = self.packed or self.file.read(CHUNK)
            if not self.packed:
                raise EOFError("the archive ends within a record")
            piece = self.unpack.decompress(self.packed, CHUNK)
            self.packed = self.unpack.unconsumed_tail
            if piece:
                self.ready += piece
                return True
        return False

    def until(self, mark: bytes) -> bytes:
        while mark not in self.ready:
            if not self.more():
                raise ValueError("a record has no end of its header")
        found, self.ready = self.ready.split(mark, 1)
        return found

    def take(self, size: int) -> Iterator[bytes]:
        while size:
            if not self.ready and not self.more():
                raise EOFError("a record is shorter than its content length")
            piece, self.ready = self.ready[:size], self.ready[size:]
            size -= len(piece)
            yield piece

    def close(self) -> bytes:
        """Check the end of the record; return what was read of the next one."""
        while self.more():
            pass
        if self.ready != b"\r\n\r\n":
            raise ValueError("a record is longer than its content length")
        return self.unpack.unused_data


def read_records(file: BinaryIO, payloads: bool = False) -> Iterator[tuple[dict[str, str], int, bytes | None]]:
    """Header fields, payload length and, if asked for, payload of each record of an archive.

    A response's payload is checked against its digest and length as it is unpacked.
    """
    rest = file.read(CHUNK)
    while rest:
        member = Member(file, rest)
        version, *lines = member.until(b"\r\n\r\n").decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        fields = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines)
        member_block = member.take(int(fields["Content-Length"]))
        head, kept, digest, size = b"", [], hashlib.sha256(), 0
        inside = False
        for piece in member_block:
            if not inside:
                head += piece
                inside = b"\r\n\r\n" in head
                piece = head.split(b"\r\n\r\n", 1)[1] if inside else b""
            digest.update(piece)
            size += len(piece)
            if payloads:
                kept.append(piece)
        if fields["WARC-Type"] == "response" and (
                fields["WARC-Payload-Digest"] != f"sha256:{digest.hexdigest()}" or size != int(fields["X-Payload-Length"])):
            raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
        rest = member.close() or file.read(CHUNK)
        yield fields, int(fields["X-Payload-Length"]), b"".join(kept) if payloads else None


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives; return their ``path`` and ``records``.

    Each task writes one file under a name of its own, and the list names the files of the
    attempts that succeeded. Of equal payloads from ``LEAST_REVISIT`` bytes on, only that of
    the smallest page id is stored; the others are revisits.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    digested = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    long = F.length("payload") >= LEAST_REVISIT
    repeats = stored(digested.where(long).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
                     .where("n > 1").select("digest", "first"), "repeats")
    planned = digested.join(repeats, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        task = TaskContext.get()
        path, count = f"pages-{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz", 0
        with store.open_output_stream(f"{base}/{path}", compression=None) as file:
            for batch in sliced(batches, 2):
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    file.write(record(*row, date))
                    count += 1
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{path}"]), pa.array([count])], ["path", "records"])

    return stored(planned.mapInArrow(run, "path string, records bigint"), "archives")


def read_archives(archives: DataFrame, payloads: bool = False) -> DataFrame:
    """A row for each record of the archives in ``path``, each file read by one task.

    ``payload`` is null unless ``payloads`` is set, and always for revisits.
    """
    schema = ("page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, "
              "url string, payload binary")
    number = lambda text: int(text[len("<urn:page:"):-1]) if text and text != "<urn:page:>" else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in schema.split(", ")]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            store, name = fs.FileSystem.from_uri(path)
            rows, held = [], 0
            with store.open_input_stream(name, compression=None) as file:
                for fields, size, payload in read_records(file, payloads):
                    revisit = fields["WARC-Type"] == "revisit"
                    rows.append((number(fields["WARC-Record-ID"]), size, fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                                 fields["WARC-Type"], number(fields.get("WARC-Refers-To")), fields["WARC-Target-URI"],
                                 None if revisit else payload))
                    held += 200 + len(payload or b"")
                    if held > CHUNK * 16:
                        yield pack(rows)
                        rows, held = [], 0
            if rows:
                yield pack(rows)

    files = max(archives.count(), 1)
    return archives.select("path").repartition(files).mapInArrow(run, schema)


def round_trip(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives in the shared folder and return what they hold.

    A null page is an empty payload. Repeated rows each give a record; those that share the
    smallest page id are all responses. Columns other than page_id, url and html are ignored;
    an empty table gives an empty result.
    """
    return read_archives(write_archives(pages, scratch_path(pages.sparkSession, "warc")))


def run_archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its archive record."""
    return round_trip(read_table(spark, tables_dir, "pages")).drop("payload")
