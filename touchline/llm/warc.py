"""Write web pages as WARC archives and read such archives in sequence.

An archive holds one gzip member per record, so a reader can go through it
with bounded memory and a tool can cut out single records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import read_table, stored
from touchline.session import run_folder

BLOCK = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REVISIT_FROM_BYTES = 1000
ARCHIVE_BYTES = 1 << 30

MANIFEST = "archive string, records long"
RECORDS = "record_id string, page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, intact boolean, payload binary"


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(urn: str | None) -> int | None:
    """The number in an identifier made by ``_urn``; other tools name records in other ways."""
    number = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(number[1]) if number else None


def _sha1(digest: str | None) -> str | None:
    """A stated SHA-1 digest (base 32 or hex) as hex; None if there is none or it is of another kind."""
    name, _, value = (digest or "").partition(":")
    if name.lower() not in ("sha1", "sha-1"):
        return None
    if re.fullmatch("[0-9A-Fa-f]{40}", value):
        return value.lower()
    return base64.b32decode(value.upper()).hex() if re.fullmatch("[2-7A-Za-z]{32}", value) else None


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _urn(page_id),
        "WARC-Date": "1970-01-01T00:00:00Z",  # the pages carry no fetch time
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        head["WARC-Target-URI"] = re.sub(r"[\x00-\x1f\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    if revisit:
        head |= {"WARC-Refers-To": _urn(refers_to), "WARC-Profile": REVISIT_PROFILE}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


class Member:
    """The decompressed bytes of one gzip member, read in pieces."""

    def __init__(self, stream, head: bytes):
        self.stream, self.raw, self.out = stream, head, b""
        self.z = zlib.decompressobj(31)

    def _more(self) -> bool:
        while not self.out and not self.z.eof:
            self.raw = self.raw or self.stream.read(BLOCK)
            if not self.raw:
                raise ValueError("the archive ends within a record")
            self.out = self.z.decompress(self.raw, BLOCK)
            self.raw = self.z.unused_data if self.z.eof else self.z.unconsumed_tail
        return bool(self.out)

    def line(self, most: int = BLOCK) -> bytes:
        """The next line with its end, or ``most`` bytes of it."""
        line = b""
        while len(line) < most and not line.endswith(b"\n") and self._more():
            end = min(self.out.find(b"\n") + 1 or len(self.out), most - len(line))
            line, self.out = line + self.out[:end], self.out[end:]
        return line

    def pieces(self, size: int) -> Iterator[bytes]:
        while size:
            if not self._more():
                raise ValueError("a record is shorter than its Content-Length")
            piece, self.out = self.out[:size], self.out[size:]
            size -= len(piece)
            yield piece

    def rest(self) -> bytes:
        """Skip to the end of the member; what follows it in the file."""
        while self._more():
            self.out = b""
        return self.raw


def _headers(member: Member, most: int = BLOCK) -> tuple[dict[str, str], int]:
    """Header lines up to an empty one, within ``most`` bytes, and how many bytes they take."""
    found, size = {}, 0
    while line := member.line(most - size):
        size += len(line)
        name, _, value = line.decode("utf-8", "replace").partition(":")
        if not name.strip():
            break
        found[name.strip().lower()] = value.strip()
    return found, size


def read_records(stream, payloads: bool = False) -> Iterator[dict]:
    """The records of one archive in file order, as dictionaries with the columns of ``RECORDS``.

    Archives of other tools may hold records of all types. The payload of an
    HTTP message is what follows its headers, that of any other record its
    whole block. ``intact`` tells whether the payload has the length and the
    SHA-1 digest that its headers state; what they do not state is measured,
    and is null for a revisit. A cut-off archive raises ValueError.
    """
    raw = stream.read(BLOCK)
    while raw:
        member = Member(stream, raw)
        if not member.line().startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        head, _ = _headers(member)
        block = int(head["content-length"])
        is_http = head.get("content-type", "").lower().startswith("application/http")
        http, http_size = _headers(member, block) if is_http else ({}, 0)
        sha1, size, kept = hashlib.sha1(), 0, []
        for piece in member.pieces(block - http_size):
            sha1.update(piece)
            size += len(piece)
            if payloads:
                kept.append(piece)
        raw = member.rest() or stream.read(BLOCK)
        revisit = head["warc-type"] == "revisit"
        length = http.get("content-length", "")
        stated = int(length) if re.fullmatch("[0-9]{1,18}", length) else None
        digest = _sha1(head.get("warc-payload-digest"))
        measured = (None, None) if revisit else (size, sha1.hexdigest())
        told = (measured[0] if stated is None else stated, digest or measured[1])
        yield {
            "record_id": head.get("warc-record-id"),
            "page_id": _page_id(head.get("warc-record-id")),
            "url": head.get("warc-target-uri"),
            "record_type": head["warc-type"],
            "refers_to": _page_id(head.get("warc-refers-to")),
            "payload_bytes": told[0],
            "payload_digest": told[1],
            "intact": size == 0 if revisit else measured == told,
            "payload": b"".join(kept) if payloads and not revisit else None,
        }


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``pages`` below ``folder``; one row per finished archive (archive, records).

    ``pages`` has page_id, url, html, digest (hex SHA-1 of the html), revisit
    and refers_to. Every attempt of a task writes files of its own, and only
    those of attempts that end well are listed, so a lost executor leaves no
    gap and no repeated record.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = _filesystem(folder)
        files.create_dir(root)
        name, out, records = "", None, 0
        for batch in batches:
            columns = [batch[c] for c in ("page_id", "url", "html", "digest", "refers_to", "revisit")]
            for page_id, url, html, digest, refers_to, revisit in zip(*columns):
                if out is None:
                    name, records = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                data = record(
                    None if pd.isna(page_id) else int(page_id), url, (html or "").encode(), digest,
                    None if pd.isna(refers_to) else int(refers_to), bool(revisit),
                )
                out.write(gzip.compress(data, 6, mtime=0))
                records += 1
                if out.tell() >= archive_bytes:
                    out.close()
                    out = None
                    yield pd.DataFrame({"archive": [f"{folder}/{name}"], "records": [records]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"archive": [f"{folder}/{name}"], "records": [records]})

    ids = [F.col(c).cast("string").alias(c) for c in ("page_id", "refers_to")]  # pandas has no whole numbers with gaps
    return pages.select(*ids, "url", "html", "digest", "revisit").mapInPandas(write, MANIFEST)


def read_archives(archives: DataFrame, payloads: bool = False) -> DataFrame:
    """Every record of the listed archives, one task reading one archive after another."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["archive"]:
                files, path = _filesystem(archive)
                with files.open_input_stream(path, compression=None) as stream:
                    rows, held = [], 0
                    for row in read_records(stream, payloads):
                        rows.append(row)
                        held += len(row["payload"] or b"") + 500
                        if held > 16 * BLOCK:
                            yield _frame(rows)
                            rows, held = [], 0
                    yield _frame(rows)

    return archives.select("archive").mapInPandas(read, RECORDS)


def _frame(rows: list[dict]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in RECORDS.split(", ")])
    return frame.astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "Int64"})


def mark_revisits(pages: DataFrame, from_bytes: int = REVISIT_FROM_BYTES) -> DataFrame:
    """Add digest, revisit and refers_to to page_id, url and html.

    Among equal payloads of at least ``from_bytes`` the largest page_id is kept
    in full and the others revisit it; rows that repeat that page_id are kept
    in full too. A null html is an empty payload.
    """
    hashed = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("digest"))
    long_ones = hashed.where(F.octet_length("html") >= from_bytes)
    repeated = (
        long_ones.groupBy(F.col("digest").alias("d"))
        .agg(F.count(F.lit(1)).alias("copies"), F.max("page_id").alias("latest"))
        .where("copies > 1")
        .drop("copies")
    )
    older = F.coalesce(~F.col("page_id").eqNullSafe(F.col("latest")), F.lit(False)) & F.col("latest").isNotNull()
    return hashed.join(stored(repeated, "warc-repeated"), F.col("digest") == F.col("d"), "left").select(
        "page_id", "url", "html", "digest", older.alias("revisit"), F.when(older, F.col("latest")).alias("refers_to")
    )


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Do all pages survive the way into WARC archives and back?"""
    pages = mark_revisits(read_table(spark, folder, "pages"))
    archives = stored(write_archives(pages, run_folder(spark, "warc-archives")), "warc-manifest")
    spread = archives.repartition(spark.sparkContext.defaultParallelism * 4, "archive")
    return read_archives(spread).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact"
    )
