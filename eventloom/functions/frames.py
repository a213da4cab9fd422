"""Schema registry wire format: magic byte 0, a 4-byte big-endian schema id, then the Avro body."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAGIC_BYTE = b"\x00"
SCHEMA_ID_BYTES = 4
HEADER_BYTES = len(MAGIC_BYTE) + SCHEMA_ID_BYTES


def encode_frame(schema_id: int, body: Column) -> Column:
    """Prefix the body with the magic byte and schema id."""
    return F.concat(
        F.lit(MAGIC_BYTE + schema_id.to_bytes(SCHEMA_ID_BYTES, "big")), body
    )


def frame_status(message: Column) -> Column:
    """Validate the header and return ``ok``, ``no_value``, ``too_short`` or ``bad_magic``."""
    return (
        F.when(F.isnull(message), "no_value")
        .when(F.length(message) < HEADER_BYTES, "too_short")
        .when(_has_header(message), "ok")
        .otherwise("bad_magic")
    )


def frame_schema_id(message: Column) -> Column:
    """Return the schema id from the header, or null if the header is invalid."""
    id_bytes = F.substring(message, len(MAGIC_BYTE) + 1, SCHEMA_ID_BYTES)
    return F.when(_has_header(message), F.conv(F.hex(id_bytes), 16, 10).cast("bigint"))


def frame_body(message: Column) -> Column:
    """Return the bytes after the header, or null if the header is invalid."""
    return F.when(_has_header(message), F.substr(message, F.lit(HEADER_BYTES + 1)))


def _has_header(message: Column) -> Column:
    return (F.length(message) >= HEADER_BYTES) & F.startswith(
        message, F.lit(MAGIC_BYTE)
    )
