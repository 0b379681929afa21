"""Write pages as WARC 1.1 archives (ISO 28500) and read archive records, recovering from corruption.

Each archive is a row of ``name`` and ``content``, the format that :mod:`tallyhouse.storage.files` reads and writes.
A ``.gz`` suffix means that each record is compressed as a separate gzip member.
"""

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sha2,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType

from tallyhouse.llm.expressions import null_to_empty
from tallyhouse.operators.frames import filter_not_null
from tallyhouse.sources.schemas import LONG, TEXT, schema_of

ARCHIVE_PATTERN = "*.{warc,warc.gz}"
RECORD_SCHEMA = schema_of(
    archive=TEXT,
    offset=LONG,
    length=LONG,
    digest=TEXT,
    record_type=TEXT,
    record_id=TEXT,
    url=TEXT,
    block=BinaryType(),
)

_VERSION = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_MAX_HEADER_BYTES = 1 << 16
_INFLATE_STEP = 1 << 14
_BYTES_PER_BATCH = 4 << 20
_HEADER_FIELD_PATTERN = re.compile(
    rb"\r\n(warc-type|warc-record-id|warc-target-uri|content-length):[ \t]*([^\r\n]*)",
    re.IGNORECASE,
)
_IDENTITY_FIELDS = (b"warc-type", b"warc-record-id", b"warc-target-uri")


class Span(NamedTuple):
    """A byte range of an archive: one record or, if ``fields`` is empty, the corrupt bytes up to the next record."""

    start: int
    stop: int
    fields: dict[bytes, str]
    block: bytes | None


def pack_archives(
    pages: DataFrame,
    captured_at: str,
    archive_bytes: int = 16 << 20,
    prefix: str = "pages",
) -> DataFrame:
    """Pack ``pages`` into compressed archives of about ``archive_bytes`` each, with one resource record per row.

    ``captured_at`` is a UTC timestamp such as ``2024-01-31T00:00:00Z``. A null ``html`` produces an empty record, a
    null ``url`` becomes ``about:blank``, and line breaks in URLs are percent-encoded. The record id is derived from
    ``page_id``, ``url`` and ``html``, so duplicate rows produce duplicate records. Each task packs its own partition,
    so no shuffle is needed.
    """

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _deflate(record.as_buffer())
            for batch in batches
            for record in batch["record"]
        )
        for index, content in enumerate(_concat_members(members, archive_bytes)):
            name = f"{prefix}-{TaskContext.get().partitionId():05}-{index:05}.warc.gz"
            yield pa.record_batch({"name": [name], "content": [content]})

    sorted_pages = pages.select("page_id", "url", "html").sortWithinPartitions(
        "page_id", "url", "html"
    )
    return sorted_pages.select(
        _build_resource_record(captured_at).alias("record")
    ).mapInArrow(pack_partition, "name string, content binary")


def read_records(archives: DataFrame, blocks: bool = True) -> DataFrame:
    """Parse archives into ``RECORD_SCHEMA`` rows that cover every byte, each with the SHA-256 of its raw bytes.

    ``block`` is the record's content, or null if ``blocks`` is false. A corrupt byte range, or an empty or null
    archive, produces a row with a null type, id, url and block. Archives with a null name are skipped.
    """
    schema = to_arrow_schema(RECORD_SCHEMA)

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(zip(*rows, strict=True)), schema=schema)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (
            archive for batch in batches for archive in batch.to_struct_array()
        ):
            name = archive["name"].as_py()
            content = archive["content"].as_py() or b""
            rows, batch_bytes = [], 0
            for span in iter_spans(content, compressed=name.endswith(".gz")):
                if batch_bytes > _BYTES_PER_BATCH:
                    yield to_record_batch(rows)
                    rows, batch_bytes = [], 0
                raw_bytes = content[span.start : span.stop]
                block = span.block if blocks else None
                span_metadata = (
                    name,
                    span.start,
                    len(raw_bytes),
                    hashlib.sha256(raw_bytes).hexdigest(),
                )
                rows.append(
                    (*span_metadata, *map(span.fields.get, _IDENTITY_FIELDS), block)
                )
                batch_bytes += len(raw_bytes) + len(block or b"")
            yield to_record_batch(rows)

    return (
        filter_not_null(archives, "name")
        .select("name", "content")
        .mapInArrow(read_partition, RECORD_SCHEMA)
    )


def iter_spans(content: bytes, compressed: bool) -> Iterator[Span]:
    """Yield the records and corrupt ranges of one archive, resuming at the next valid record after corruption."""
    marker, parse_at = (
        (_GZIP_MAGIC, _parse_gzip_member) if compressed else (_VERSION, _parse_record)
    )
    last_stop, position = 0, content.find(marker)
    while position >= 0:
        if record := parse_at(content, position):
            if last_stop < position:
                yield Span(last_stop, position, {}, None)
            yield record
            last_stop = record.stop
        position = content.find(marker, max(last_stop, position + 1))
    if last_stop < len(content) or not content:
        yield Span(last_stop, len(content), {}, None)


def _parse_record(content: bytes, start: int) -> Span | None:
    header_end = content.find(_BLANK_LINE, start, start + _MAX_HEADER_BYTES)
    if header_end < 0 or not content.startswith(_VERSION, start):
        return None
    matches = _HEADER_FIELD_PATTERN.findall(content, start, header_end)
    fields = {name.lower(): value.decode(errors="replace") for name, value in matches}
    length = fields.get(b"content-length", "").strip()
    if not (length.isascii() and length.isdigit() and len(length) < 20):
        return None
    block_start = header_end + len(_BLANK_LINE)
    block_stop = block_start + int(length)
    if not content.startswith(_BLANK_LINE, block_stop):
        return None
    return Span(
        start, block_stop + len(_BLANK_LINE), fields, content[block_start:block_stop]
    )


def _parse_gzip_member(content: bytes, start: int) -> Span | None:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    chunks = []
    position = start
    try:
        while not decompressor.eof and position < len(content):
            chunks.append(
                decompressor.decompress(content[position : position + _INFLATE_STEP])
            )
            position = min(position + _INFLATE_STEP, len(content))
    except zlib.error:
        return None
    decompressed = b"".join(chunks)
    record = _parse_record(decompressed, 0) if decompressor.eof else None
    if not record or record.stop < len(decompressed):
        return None
    return Span(
        start, position - len(decompressor.unused_data), record.fields, record.block
    )


def _build_resource_record(captured_at: str) -> Column:
    html = null_to_empty("html")
    url = coalesce("url", lit("about:blank"))
    digest = sha2(html, 256)
    record_hash = md5(concat_ws(" ", "page_id", url, digest))
    uuid = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-8$3-8$4-$5"
    )
    fields = {
        "WARC-Type": lit("resource"),
        "WARC-Record-ID": concat(lit("<urn:uuid:"), uuid, lit(">")),
        "WARC-Date": lit(captured_at),
        "WARC-Target-URI": replace(
            replace(url, lit("\r"), lit("%0D")), lit("\n"), lit("%0A")
        ),
        "WARC-Block-Digest": concat(lit("sha256:"), digest),
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": octet_length(html).cast("string"),
    }
    header = [concat(lit(f"{name}: "), value) for name, value in fields.items()]
    return concat_ws("\r\n", lit("WARC/1.1"), *header, lit(""), html, lit("\r\n")).cast(
        "binary"
    )


def _deflate(record: pa.Buffer) -> bytes:
    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def _concat_members(members: Iterable[bytes], target_bytes: int) -> Iterator[bytes]:
    archive = bytearray()
    for member in members:
        archive += member
        if len(archive) >= target_bytes:
            yield bytes(archive)
            archive.clear()
    if archive:
        yield bytes(archive)
