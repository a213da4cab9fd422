"""A content-addressed archive of WARC records.

An archive is a folder with two Parquet tables. ``payloads`` stores deduplicated, compressed payloads
keyed by SHA-256 ``digest``. ``heads`` stores the exact header bytes of every record and the digest
of its payload, if it has one. Joining them reconstructs the records byte for byte. Digests are
verified on both write and read, and a mismatch fails the job.
"""

from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.text import sha256_digest
from eventloom.llm.warc_records import (
    BLANK_LINE,
    extract_header_field,
    build_warc_header,
)
from eventloom.operators.lookup import join_lookup_table
from eventloom.schema import Columns
from eventloom.sources.folders import HadoopFolder
from eventloom.sources.tables import read_parquet
from eventloom.workspace import materialize

# Below this payload size, a revisit record saves almost no space.
MIN_REVISIT_BYTES = 1000

_TABLE_SCHEMAS: dict[str, Columns] = {
    "heads": {
        "file": "string",
        "position": "bigint",
        "head": "binary",
        "digest": "binary",
    },
    "payloads": {"digest": "binary", "packed": "binary"},
}
# The standard WARC profile URI for a revisit with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_PAGE_ID_FIELD = "Page-ID"


class WebArchive:
    """A web archive stored under ``path``. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path.rstrip("/")

    def add_records(self, records: DataFrame) -> None:
        """Store rows of ``file``, ``position``, ``head`` and ``payload``. A null payload is treated as empty."""
        normalized = records.select(
            "file",
            "position",
            "head",
            F.coalesce("payload", F.lit(b"")).alias("payload"),
        )
        self._add(normalized.withColumn("digest", sha256_digest("payload")), normalized)

    def add_pages(
        self,
        pages: DataFrame,
        captured_at: datetime,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
    ) -> None:
        """Store a record for each row of ``page_id``, ``url`` and ``html``, including duplicate rows.

        Among pages sharing a payload of at least ``min_revisit_bytes``, exactly one becomes a response
        and the rest become revisits. The response has the highest id, then the highest url, with nulls lowest.
        Null html is stored as an empty payload, and a null id or url omits that header field.
        """
        payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
        captures = pages.select("page_id", "url", payload)
        page_digests = captures.select(
            F.struct(
                "page_id", "url", F.monotonically_increasing_id().alias("position")
            ).alias("page"),
            F.length("payload").alias("size"),
            F.sha1("payload").alias("sha1"),
            sha256_digest("payload").alias("digest"),
        )
        page_digests = materialize(page_digests, "page-digests")
        originals = (
            page_digests.filter(F.col("size") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.max("page").alias("original"), F.count("*").alias("pages"))
            .filter("pages > 1")
        )
        headers = join_lookup_table(
            page_digests, materialize(originals, "revisited"), ["digest"], "left"
        ).select(
            F.lit(None).cast("string").alias("file"),
            "page.position",
            _build_page_headers(captured_at).alias("head"),
            F.when(_is_revisit(), None).otherwise(F.col("digest")).alias("digest"),
        )
        self._add(headers, captures)

    def records(self) -> DataFrame:
        """Return every record exactly as it was stored: ``file``, ``position``, ``head`` and ``payload``."""
        return self._with_payloads(self._table("heads")).withColumn(
            "payload", F.coalesce("payload", F.lit(b""))
        )

    def pages(self) -> DataFrame:
        """Return ``page_id``, ``url``, ``record_type``, ``refers_to`` and the full ``payload`` of each response and revisit.

        A revisit resolves to the payload of the response it references, with that page's id in ``refers_to``.
        Both are null if the response is missing from the archive. An empty archive returns no rows.
        """
        captures = self._table("heads").select(
            extract_header_field(_PAGE_ID_FIELD).try_cast("long").alias("page_id"),
            extract_header_field("WARC-Target-URI").alias("url"),
            extract_header_field("WARC-Type").alias("record_type"),
            extract_header_field("WARC-Record-ID").alias("record_id"),
            extract_header_field("WARC-Refers-To").alias("original_id"),
            "digest",
        )
        captures = materialize(captures, "captures")
        responses = captures.filter("record_type = 'response'")
        originals = responses.groupBy(F.col("record_id").alias("original_id")).agg(
            F.max(F.struct(F.col("page_id").alias("refers_to"), "digest")).alias(
                "original"
            )
        )
        page_cols = ["page_id", "url", "record_type"]
        revisits = captures.filter("record_type = 'revisit'").select(
            *page_cols, "original_id"
        )
        resolved_revisits = join_lookup_table(
            revisits, originals, ["original_id"], "left"
        ).select(*page_cols, "original.*")
        resolved_captures = resolved_revisits.unionByName(
            responses.select(*page_cols, "digest"), allowMissingColumns=True
        )
        return self._with_payloads(materialize(resolved_captures, "resolved-captures"))

    def _add(self, headers: DataFrame, payloads: DataFrame) -> None:
        """Append new payloads before headers, so that a crash between the writes leaves no orphaned headers."""
        collision_error = F.raise_error(
            F.concat(F.lit("different payloads have the digest "), F.hex("digest"))
        )
        verified_payload = F.when(
            F.min("check") == F.max("check"), F.any_value("packed")
        ).otherwise(collision_error)
        for table in _TABLE_SCHEMAS:
            HadoopFolder(self._spark, f"{self._path}/{table}").create()
        new_payloads = (
            payloads.select(
                sha256_digest("payload").alias("digest"),
                F.xxhash64("payload").alias("check"),
                _compress_payload().alias("packed"),
            )
            .groupBy("digest")
            .agg(verified_payload.alias("packed"))
            .join(self._table("payloads").select("digest"), "digest", "left_anti")
        )
        new_payloads.write.parquet(
            f"{self._path}/payloads", mode="append", compression="none"
        )
        headers.select(*_TABLE_SCHEMAS["heads"]).write.parquet(
            f"{self._path}/heads", mode="append", compression="zstd"
        )

    def _table(self, name: str) -> DataFrame:
        return read_parquet(self._spark, f"{self._path}/{name}", _TABLE_SCHEMAS[name])

    def _with_payloads(self, df: DataFrame) -> DataFrame:
        """Replace each ``digest`` with its verified ``payload``. Skewed digests are spread across partitions."""
        joined = join_lookup_table(
            df, self._table("payloads"), ["digest"], "left"
        ).withColumn("payload", _decompress_payload())
        integrity_error = F.raise_error(
            F.concat(
                F.lit("the archive has lost or damaged the payload "), F.hex("digest")
            )
        )
        is_valid = F.isnull("digest") | (sha256_digest("payload") == F.col("digest"))
        verified_payload = F.when(is_valid, F.col("payload")).otherwise(integrity_error)
        return joined.withColumn("payload", verified_payload).drop("digest", "packed")


def _is_revisit() -> Column:
    return F.col("original.position") != F.col("page.position")


def _build_page_headers(captured_at: datetime) -> Column:
    warc_date = F.lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    is_revisit = _is_revisit()

    def build_record_id(page_col: str) -> Column:
        record_hash = F.sha1(F.concat(warc_date, F.hex("digest"), F.to_json(page_col)))
        return F.regexp_replace(
            record_hash,
            "(.{8})(.{4})(.{3})(.{3})(.{12}).*",
            "<urn:uuid:$1-$2-5$3-8$4-$5>",
        )

    http_header = F.concat(
        F.lit(_HTTP_HEADER), F.col("size").cast("string"), F.lit(BLANK_LINE)
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": F.col("page.url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, build_record_id("original")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        _PAGE_ID_FIELD: F.col("page.page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    return F.concat(build_warc_header(fields), http_header).cast("binary")


def _compress_payload() -> Column:
    """Compress each ``payload`` individually, so that it is both shuffled and stored in compressed form."""

    @F.arrow_udf("binary")
    def compress(payloads: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor()
        return pa.array(
            (compressor.compress(payload.as_py()) for payload in payloads), pa.binary()
        )

    return compress("payload")


def _decompress_payload() -> Column:
    """Decompress the ``packed`` column, returning null for missing or corrupt values."""

    @F.arrow_udf("binary")
    def decompress(frames: pa.Array) -> pa.Array:
        decompressor = zstandard.ZstdDecompressor()

        def try_decompress(frame: bytes | None) -> bytes | None:
            try:
                return frame and decompressor.decompress(frame)
            except zstandard.ZstdError:
                return None

        return pa.array(
            (try_decompress(frame.as_py()) for frame in frames), pa.binary()
        )

    return decompress("packed")
