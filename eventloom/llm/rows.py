"""Helpers for passing caller columns through an operator and processing texts in chunks in Python."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.workspace import materialize

PASSTHROUGH_COLUMN = "carried"
DOC_ID = ("doc_id",)


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def pack_passthrough_columns(columns: Sequence[str]) -> Column:
    """Pack columns into a struct to avoid name collisions with an operator's intermediate columns."""
    return F.struct(*map(quoted, columns)).alias(PASSTHROUGH_COLUMN)


def sanitize_text(column: str = "text") -> Column:
    """Coerce a text column to valid UTF-8 and replace nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(column), F.lit("")).alias(column)


def unpack_passthrough_columns(
    df: DataFrame, *result_columns: Column | str
) -> DataFrame:
    """Select the passthrough columns followed by ``result_columns``, which take precedence on name collisions."""
    result_names = {name.lower() for name in df.select(*result_columns).columns}
    passthrough_names = [
        name
        for name in df.schema[PASSTHROUGH_COLUMN].dataType.names
        if name.lower() not in result_names
    ]
    return df.select(
        *(F.col(PASSTHROUGH_COLUMN)[name].alias(name) for name in passthrough_names),
        *result_columns
    )


def prepare_fit_and_transform_inputs(
    features_df: DataFrame, label: str
) -> tuple[DataFrame, DataFrame]:
    """Return materialized features for fitting a model, and features with passthrough columns for applying it.

    Text is never written to the scratch directory. If it is a passthrough column, the features are
    recomputed for the transform instead.
    """
    if "text" in features_df.schema[PASSTHROUGH_COLUMN].dataType.names:
        return materialize(features_df.drop(PASSTHROUGH_COLUMN), label), features_df
    materialized_df = materialize(features_df, label)
    return materialized_df, materialized_df


def iter_chunk_slices(texts: pa.Array, chunk_bytes: int = 1 << 22) -> Iterator[slice]:
    """Iterate over consecutive slices of ``texts``, each at most ``chunk_bytes`` bytes excluding its last text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    _, starts = np.unique(
        (lengths.cumsum() - lengths) // chunk_bytes, return_index=True
    )
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(texts)])


def get_offsets_and_bytes(values: pa.BinaryArray) -> tuple[np.ndarray, memoryview]:
    """Return zero-copy views of the array's offsets (including the final end offset) and data buffer."""
    _, offsets, data = values.buffers()
    return np.frombuffer(
        offsets, np.int32, len(values) + 1, 4 * values.offset
    ), memoryview(data or b"")
