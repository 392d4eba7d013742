"""Web archives (WARC 1.1) of crawled pages: a distributed writer and a sequential reader.

Each task writes one archive, one gzip member per record, into a folder that all executors
share. A page whose payload equals that of another page with a smaller id is written as a
``revisit`` record, which holds only its HTTP headers and refers to the first page's record.

The reader inflates an archive piece by piece, frames each record by its ``Content-Length``,
checks that every record fills exactly one gzip member, and verifies block and payload digests.
Neither side holds more than one payload in memory.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsight.llm.batches import slices

READ_BYTES = 1 << 16
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class DamagedArchive(ValueError):
    """An archive that breaks its framing or a digest."""


def digest(data: bytes) -> str:
    """The SHA-1 digest in base32, as WARC headers state it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _open_folder(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if "://" in folder or folder.startswith("file:"):
        return pyarrow.fs.FileSystem.from_uri(folder)
    return pyarrow.fs.LocalFileSystem(), folder


# -- writing --------------------------------------------------------------------------------

def encode_record(page_id: int | None, url: str | None, payload: bytes,
                  refers_to: int | None) -> bytes:
    """One record as a gzip member; with ``refers_to`` a revisit without its payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    headers = [("WARC-Type", "response" if refers_to is None else "revisit"),
               ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
               ("WARC-Target-URI", " ".join((url or "").split())),
               ("Content-Type", "application/http; msgtype=response"),
               ("WARC-Block-Digest", f"sha1:{digest(block)}"),
               ("WARC-Payload-Digest", f"sha1:{digest(payload)}")]
    if refers_to is not None:
        headers += [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                    ("WARC-Profile", REVISIT_PROFILE)]
    headers.append(("Content-Length", str(len(block))))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", min_revisit_bytes: int = 0) -> DataFrame:
    """Write every page into archives under ``folder``; returns (path, records) per archive.

    Of the pages with equal payloads of at least ``min_revisit_bytes``, the one with the
    smallest id is a response and the others are revisits of it. A null payload is empty, a
    null url likewise; pages without an id are responses unless a page with an id has the same
    payload. An empty table writes no archive. The manifest is computed once and checkpointed:
    a task that is run again writes an archive of its own, and only finished ones are listed.
    """
    rows = pages.select(pages[id_col].cast("bigint").alias("id"), pages[url_col].alias("url"),
                        F.coalesce(pages[payload_col].cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("sha", F.sha1("payload"))
    firsts = rows.groupBy("sha").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    firsts = firsts.where("n > 1").select("sha", "first")
    rows = rows.join(firsts, "sha", "left").select(
        "id", "url", "payload", F.when(
            ~F.col("first").eqNullSafe(F.col("id"))
            & (F.length("payload") >= min_revisit_bytes), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open_folder(folder)
        task = TaskContext.get()
        path = f"{root}/pages-{task.partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
        out, count = None, 0
        for part in slices(batches, "payload"):
            if out is None:
                files.create_dir(root, recursive=True)
                out = files.open_output_stream(path, compression=None)
            for row in zip(*(part.column(c).to_pylist() for c in
                             ("id", "url", "payload", "refers_to")), strict=True):
                out.write(encode_record(*row))
                count += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    return rows.mapInArrow(write, "path string, records bigint").checkpoint()


# -- reading --------------------------------------------------------------------------------

class _Member:
    """The bytes of one gzip member, inflated as they are asked for."""

    def __init__(self, source: io.RawIOBase, rest: bytes):
        self.source, self.rest, self.plain = source, rest, b""
        self.inflate = zlib.decompressobj(wbits=31)

    def _more(self) -> bool:
        if self.inflate.eof:
            return False
        data = self.rest or self.source.read(READ_BYTES)
        if not data:
            raise DamagedArchive("the archive ends inside a record")
        self.plain += self.inflate.decompress(data, READ_BYTES)
        self.rest = self.inflate.unconsumed_tail or self.inflate.unused_data
        return True

    def head(self) -> bytes:
        """What stands before the next empty line, which is skipped."""
        while (end := self.plain.find(b"\r\n\r\n")) < 0:
            if not self._more():
                raise DamagedArchive("a record has no end of headers")
        head, self.plain = self.plain[:end], self.plain[end + 4:]
        return head

    def read(self, size: int) -> bytes:
        """At most ``size`` bytes; none only at the end of the member."""
        while not self.plain and self._more():
            pass
        piece, self.plain = self.plain[:size], self.plain[size:]
        return piece


def _headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")
    return {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}


def read_records(source: io.RawIOBase, with_payload: bool = True) -> Iterator[dict]:
    """The records of one archive in order, each verified; raises ``DamagedArchive``."""
    rest = source.read(READ_BYTES)
    while rest:
        member = _Member(source, rest)
        warc = _headers(member.head())
        left = int(warc["content-length"])
        http = member.head()
        block, payload, kept = hashlib.sha1(http + b"\r\n\r\n"), hashlib.sha1(), []
        left -= len(http) + 4
        size = 0
        while left > 0:
            piece = member.read(min(left, READ_BYTES))
            if not piece:
                raise DamagedArchive("a record is shorter than its content length")
            left -= len(piece)
            size += len(piece)
            block.update(piece)
            payload.update(piece)
            if with_payload:
                kept.append(piece)
        end = b""
        while piece := member.read(READ_BYTES):
            end += piece
            if len(end) > 4:
                break
        if left or end != b"\r\n\r\n":
            raise DamagedArchive("a record does not fill its gzip member")
        revisit = warc["warc-type"] == "revisit"
        stated = warc["warc-payload-digest"].removeprefix("sha1:")
        found = base64.b32encode(payload.digest()).decode()
        if base64.b32encode(block.digest()).decode() != warc["warc-block-digest"][5:] or (
                not revisit and found != stated):
            raise DamagedArchive(f"record {warc['warc-record-id']} breaks its digest")
        yield {"page_id": _page(warc["warc-record-id"]), "url": warc["warc-target-uri"],
               "record_type": warc["warc-type"],
               "payload_bytes": int(_headers(http)["content-length"]) if revisit else size,
               "payload_digest": stated, "refers_to": _page(warc.get("warc-refers-to", "")),
               "payload": b"".join(kept) if with_payload and not revisit else None}
        rest = member.rest or source.read(READ_BYTES)


def _page(urn: str) -> int | None:
    number = urn.strip("<>").rpartition(":")[2]
    return int(number) if number else None


_RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                     ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("refers_to", pa.int64()), ("payload", pa.binary())])


def read_archives(manifest: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives listed in ``manifest`` (a column ``path``).

    Revisits state the size and digest of the payload they refer to and have no payload
    themselves. An empty manifest gives an empty result; a damaged archive raises an error.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = _open_folder(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with files.open_input_stream(path, compression=None) as source:
                    rows, size = [], 0
                    for record in read_records(source, with_payload):
                        rows.append(record)
                        size += 200 + len(record["payload"] or b"")
                        if size > (8 << 20):
                            yield pa.RecordBatch.from_pylist(rows, schema=_RECORD)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema=_RECORD)

    return manifest.select("path").mapInArrow(
        read, "page_id bigint, url string, record_type string, payload_bytes bigint, "
              "payload_digest string, refers_to bigint, payload binary")
