"""Read and write WARC files (ISO 28500) with one row per record.

A record is stored in two binary columns. ``head`` holds the exact bytes of the WARC header and the
HTTP header, if present, and ``payload`` holds the rest of the content block.
"""

import gzip
import io
import re
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.sources.folders import HadoopFolder

LINE_END = "\r\n"
BLANK_LINE = 2 * LINE_END

_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d+)[ \t]*\r\n", re.IGNORECASE
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\r\ncontent-type:[ \t]*application/http", re.IGNORECASE
)
_HTTP_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")
_BATCH_BYTES = 1 << 22


def build_warc_header(fields: Mapping[str, Column]) -> Column:
    """Build a WARC header from the non-null fields. Line breaks in values are percent-encoded."""

    def format_field(name: str, value: Column) -> Column:
        escaped = F.replace(
            F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")),
            F.lit("\n"),
            F.lit("%0A"),
        )
        return F.concat(F.lit(f"{name}: "), escaped)

    return F.concat_ws(
        LINE_END,
        F.lit("WARC/1.1"),
        *(format_field(*field) for field in fields.items()),
        F.lit(LINE_END),
    )


def extract_header_field(name: str, header_col: str = "head") -> Column:
    """Return a WARC header field's value, or null. Names are case-insensitive. The HTTP header is not searched."""
    header = F.substring_index(F.col(header_col).cast("string"), BLANK_LINE, 1)
    return F.get(
        F.regexp_extract_all(header, F.lit(rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r\n]*)"), 1),
        0,
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files, each with its source ``file`` and ``position`` in that file.

    A task loads one raw file into memory, which must be under 2 GB, and decompresses it incrementally.
    A corrupt or truncated record fails the job with an error naming the file.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(
        _parse_warc_files, "file string, position long, head binary, payload binary"
    )


def write_warc_files(records: DataFrame, path: str, compress: bool = True) -> None:
    """Write a ``.warc.gz`` or ``.warc`` file per partition of ``records`` into the new folder ``path``."""
    serialized_records = records.select(F.concat("head", "payload").cast("string"))
    serialized_records.write.text(
        path, compression="gzip" if compress else "none", lineSep=BLANK_LINE
    )
    folder = HadoopFolder(records.sparkSession, path)
    for name in folder.names():
        if name.startswith("part-"):
            folder.rename(name, name.replace(".txt", ".warc"))


def _parse_warc_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for batch in batches:
        for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
            raw_stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            stream = (
                gzip.open(raw_stream)
                if raw_stream.peek(2).startswith(_GZIP_MAGIC)
                else raw_stream
            )
            for position, (head, payload) in enumerate(
                _split_records(stream, file_path)
            ):
                records.append(
                    {
                        "file": file_path,
                        "position": position,
                        "head": head,
                        "payload": payload,
                    }
                )
                buffered_bytes += len(head) + len(payload)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records)
                    records, buffered_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records)


def _split_records(stream: BinaryIO, file_path: str) -> Iterator[tuple[bytes, bytes]]:
    while version_line := stream.readline():
        lines = [version_line]
        while lines[-1] not in (LINE_END.encode(), b""):
            lines.append(stream.readline())
        header = b"".join(lines)
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        if not (version_line.startswith(b"WARC/") and length_match):
            raise ValueError(f"{file_path} has a damaged WARC header")
        block = stream.read(int(length_match[1]))
        if stream.read(len(BLANK_LINE)) != BLANK_LINE.encode():
            raise ValueError(
                f"{file_path} has a WARC record that does not end where it should"
            )
        payload_start = (
            _HTTP_HEADER_END_PATTERN.search(block).end()
            if _HTTP_CONTENT_TYPE_PATTERN.search(header)
            else 0
        )
        yield header + block[:payload_start], block[payload_start:]
