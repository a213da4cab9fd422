"""Helpers for string and binary columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(column: str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(column, F.lit(WHITESPACE))


def is_utf8(column: str) -> Column:
    """Return whether the bytes are valid UTF-8."""
    # ASCII fast path: only ASCII keeps its byte length when decoded as Latin-1, and that check is several times faster.
    is_ascii = F.octet_length(F.decode(column, "ISO-8859-1")) == F.length(column)
    return is_ascii | F.is_valid_utf8(F.col(column).cast("string"))


def try_decode_utf8(column: str) -> Column:
    """Decode the bytes as UTF-8, returning null if they are invalid."""
    return F.when(is_utf8(column), F.col(column).cast("string"))


def is_non_empty(column: str) -> Column:
    """Return a filter predicate for strings that are neither null nor empty."""
    return F.col(column) != ""


def empty_to_null(column: str) -> Column:
    """Replace empty strings with null so that aggregates skip them."""
    return F.nullif(column, F.lit(""))


def mask_digits(text: Column) -> Column:
    """Replace every ASCII digit with 9."""
    return F.translate(text, "012345678", "999999999")


def sha256_digest(*values: Column | str) -> Column:
    """Hash long strings or bytes with SHA-256 for compact join keys and state. Null and empty values differ."""
    return F.unhex(
        F.concat(*(F.coalesce(F.sha2(value, 256), F.lit("0" * 64)) for value in values))
    )
