"""Near-duplicate detection with SimHash (Charikar, 2002).

Documents whose fingerprints are within a small Hamming distance are linked, and each connected
component forms a group. Fingerprints are deduplicated first, so exact duplicates add no search cost.
"""

from collections.abc import Sequence
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.functions.text import sha256_digest
from eventloom.llm.anchors import find_spanning_edges
from eventloom.llm.rows import (
    PASSTHROUGH_COLUMN,
    DOC_ID,
    pack_passthrough_columns,
    prepare_fit_and_transform_inputs,
    unpack_passthrough_columns,
    sanitize_text,
)
from eventloom.operators.graph import find_connected_components
from eventloom.operators.lookup import join_lookup_table
from eventloom.workspace import materialize

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash as a long, setting each bit that is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A shingle is ``shingle_words``
    words joined by spaces, or all words of a shorter text. Repeated shingles count each time. Null
    text or text without words returns 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_compute_simhash(text.as_py() or b"", shingle_words) for text in texts),
            pa.int64(),
        )

    return compute_fingerprints(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    *,
    keep: Sequence[str] = DOC_ID,
) -> DataFrame:
    """Return each document's ``fingerprint`` (16 hex digits) and ``component_id`` (its group's minimum ``doc_id``).

    Null and empty texts have fingerprint 0 and are linked like any other. ``component_id`` is null only
    if every ``doc_id`` in the group is null. Duplicate rows are preserved. Empty input returns no rows.
    """
    hashed_df = docs.select(
        pack_passthrough_columns(keep),
        "doc_id",
        simhash(sanitize_text(), shingle_words).alias("bits"),
    )
    materialized_df, hashed_df = prepare_fit_and_transform_inputs(
        hashed_df, "simhashes"
    )
    clustered_df = _cluster_fingerprints(materialized_df, F.col("doc_id"), max_distance)
    component_ids = clustered_df.groupBy("component").agg(
        F.min("least").alias("component_id")
    )
    component_lookup = materialize(
        join_lookup_table(clustered_df, component_ids, ["component"]).select(
            "bits", "component_id"
        ),
        "simhash-groups",
    )
    fingerprint = F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint")
    return unpack_passthrough_columns(
        join_lookup_table(
            hashed_df, component_lookup, ["bits"], "left", counted_in=materialized_df
        ),
        fingerprint,
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group as defined by ``find_near_duplicate_groups``.

    The row with the smallest ``doc_id`` is kept, with nulls last. Ties are broken by the smallest text
    digest, then by the smallest string representation of the other columns.
    """
    row_key = F.concat(
        sha256_digest("text"), F.array("doc_id").cast("string").cast("binary")
    ).alias("identity")
    hashed_df = docs.select(
        "doc_id", row_key, simhash(sanitize_text(), shingle_words).alias("bits")
    )
    groups = _cluster_fingerprints(
        hashed_df, F.struct(F.isnull("doc_id"), "doc_id", "identity"), max_distance
    ).groupBy("component")
    tiebreaker = (
        pack_passthrough_columns([name for name in docs.columns if name != "text"])
        .cast("string")
        .alias("others")
    )
    return (
        docs.select(row_key, tiebreaker, pack_passthrough_columns(docs.columns))
        .groupBy("identity")
        .agg(F.min_by(PASSTHROUGH_COLUMN, "others").alias(PASSTHROUGH_COLUMN))
        .join(
            groups.agg(F.min("least")["identity"].alias("identity")),
            "identity",
            "left_semi",
        )
        .select(f"{PASSTHROUGH_COLUMN}.*")
    )


def _cluster_fingerprints(
    hashed_df: DataFrame, sort_key: Column, max_distance: int
) -> DataFrame:
    """Return each distinct ``bits`` value with its minimum ``sort_key`` (``least``) and its ``component`` label."""
    distinct_df = materialize(
        hashed_df.groupBy("bits").agg(F.min(sort_key).alias("least")),
        "distinct-simhashes",
    )
    components = find_connected_components(
        find_spanning_edges(distinct_df.select("bits"), max_distance)
    ).withColumnRenamed("member", "bits")
    clustered_df = distinct_df.join(components, "bits", "left").withColumn(
        "component", F.coalesce("component", "bits")
    )
    return materialize(clustered_df, "simhash-components")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )
