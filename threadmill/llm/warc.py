"""Web archives as Zstandard-compressed WARC, written and read by Spark tasks.

An archive starts with a skippable frame holding the compression dictionary,
followed by one frame per record, so that any record can be read by itself.
Archives travel as rows ``(archive, content)``, which any shared storage can
hold; ``binaryFile`` sources give the same columns for files.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.llm.texts import written

DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_BYTES = 1 << 15
ARCHIVE_BYTES = 8 << 20
REVISIT_BYTES = 1000  # shorter payloads are stored every time
SALTS = 16
READ_BYTES = 1 << 14
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_FIELDS = (
    "archive string, page_id bigint, url string, record_type string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, payload binary, problem string"
)


class Record(NamedTuple):
    """One record as read; ``problem`` says what is wrong with it, or is None."""

    page_id: int | None = None
    url: str | None = None
    record_type: str | None = None
    refers_to: int | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    payload: bytes | None = None
    problem: str | None = None


def record_bytes(page_id: int, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None) -> bytes:
    """A response record, or a revisit record without the payload when ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def train_dictionary(samples: list[bytes]) -> bytes:
    """A compression dictionary for records like ``samples``; with too few, their own bytes."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:] or b"WARC/1.1\r\n"


def parse_record(data: bytes) -> Record:
    """Read one decompressed record and check its version, headers, lengths and digest."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    if not gap or not lines[0].startswith("WARC/1."):
        return Record(problem="no WARC header")
    try:
        page_id = int(fields["warc-record-id"].removeprefix("<urn:page:").removesuffix(">"))
        kind = fields["warc-type"]
        length = int(fields["content-length"])
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        refers = fields["warc-refers-to"].removeprefix("<urn:page:").removesuffix(">") if kind == "revisit" else None
        refers_to = None if refers is None else int(refers)
    except (KeyError, ValueError) as error:
        return Record(problem=f"bad header: {error}")
    record = Record(page_id, fields.get("warc-target-uri"), kind, refers_to, payload_digest=digest)
    if len(rest) != length + 4 or not rest.endswith(b"\r\n\r\n"):
        return record._replace(problem="the block is not as long as its header says")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    sizes = [line[15:] for line in http.lower().split(b"\r\n") if line.startswith(b"content-length:")]
    size = int(sizes[0]) if sizes and sizes[0].strip().isdigit() else len(payload)
    record = record._replace(payload_bytes=size)
    if kind == "revisit":
        return record
    if size != len(payload) or hashlib.sha1(payload).hexdigest() != digest.lower():
        return record._replace(problem="the payload does not match its length or digest")
    return record._replace(payload=payload)


def read_archive(content: bytes) -> Iterator[Record]:
    """Every record of an archive, decoding one frame at a time.

    The dictionary may itself be compressed. A damaged frame gives one record
    with a problem and ends the archive, since nothing after it can be found.
    """
    view, position, decoder = memoryview(content), 0, zstandard.ZstdDecompressor()
    while position < len(view):
        if len(view) - position >= 8:
            magic, size = struct.unpack_from("<II", view, position)
            if 0x184D2A50 <= magic <= 0x184D2A5F:
                if magic == DICTIONARY_MAGIC and position == 0:
                    data = bytes(view[8 : 8 + size])
                    if data.startswith(FRAME_MAGIC):
                        data = zstandard.ZstdDecompressor().decompressobj().decompress(data)
                    decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data))
                position += 8 + size
                continue
        frame, parts = decoder.decompressobj(), []
        try:
            while not frame.eof and position < len(view):
                chunk = view[position : position + READ_BYTES]
                parts.append(frame.decompress(chunk))
                position += len(chunk) - len(frame.unused_data)
        except zstandard.ZstdError as error:
            yield Record(problem=f"bad frame: {error}")
            return
        if not frame.eof:
            yield Record(problem="the archive ends within a frame")
            return
        yield parse_record(b"".join(parts))


def with_revisits(pages: DataFrame) -> DataFrame:
    """``(page_id, url, html, size, digest, refers_to)``: who stores each payload.

    Of pages with the same payload of at least ``REVISIT_BYTES``, the largest
    ``page_id`` keeps it and the others refer to it. A digest may belong to a
    large share of all pages, so pages meet their keeper under a salt.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).cast("bigint").alias("size"))
    rows = rows.withColumn("digest", F.sha1(F.encode("html", "UTF-8")))
    groups = rows.where(F.col("size") >= REVISIT_BYTES).groupBy("digest")
    keepers = groups.agg(F.max("page_id").alias("keeper"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    salted = keepers.select("digest", "keeper", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    rows = rows.withColumn("salt", F.pmod(F.hash("page_id"), F.lit(SALTS)))
    joined = rows.join(salted, ["digest", "salt"], "left")
    refers = F.when(F.col("keeper") != F.col("page_id"), F.col("keeper"))
    return joined.select("page_id", "url", "html", "size", "digest", refers.alias("refers_to"))


def write_archives(pages: DataFrame, sample_rows: int = 300) -> DataFrame:
    """``(archive, content)`` for ``pages``; the dictionary is trained on ``sample_rows`` of them.

    Null html is an empty payload. Repeated rows become records of their own.
    """
    rows = with_revisits(pages)
    shown = pages.select("page_id", F.substring("html", 1, 20_000).alias("html")).limit(sample_rows).collect()
    samples = [(r["html"] or "").encode("utf-8", "surrogatepass") for r in shown]
    dictionary = train_dictionary([record_bytes(0, "https://", s, len(s), "0" * 40, None) for s in samples])
    start = struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        frames, size, name = [start], len(start), None
        for batch in batches:
            for page_id, url, html, length, digest, refers_to in zip(*batch.columns):
                payload = b"" if refers_to.is_valid else html.as_py().encode("utf-8", "surrogatepass")
                record = record_bytes(
                    page_id.as_py(), url.as_py(), payload, length.as_py(), digest.as_py(), refers_to.as_py()
                )
                frames.append(packer.compress(record))
                size += len(frames[-1])
                name = name or f"pages-{page_id.as_py()}.warc.zst"
                if size >= ARCHIVE_BYTES:
                    yield pa.RecordBatch.from_pydict({"archive": [name], "content": [b"".join(frames)]})
                    frames, size, name = [start], len(start), None
        if name:
            yield pa.RecordBatch.from_pydict({"archive": [name], "content": [b"".join(frames)]})

    return written(rows.mapInArrow(run, "archive string, content binary"), "archives")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per record of archives given as ``(archive, content)``.

    With ``payloads`` false the payload is checked but not returned. Null or
    empty contents have no records.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["archive", *Record._fields]
        types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.string()]
        for batch in batches:
            for name, content in zip(*batch.columns):
                rows, size = [], 0
                for record in read_archive(content.as_py() or b""):
                    size += len(record.payload or b"")
                    rows.append((name.as_py(), *(record if payloads else record._replace(payload=None))))
                    if size >= ARCHIVE_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return archives.select("archive", "content").mapInArrow(run, RECORD_FIELDS)
