"""Lookup joins that handle skewed join keys by broadcasting or salting.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle.
That excludes the most common case here: joining a DataFrame to an aggregate of itself.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.workspace import can_broadcast, materialize

ROWS_PER_SALT_BUCKET = 50_000

# Cap the number of salted keys to bound the hot key table. Any other key holds at most 1/10,000 of
# the rows and is joined without salting.
_MAX_HOT_KEYS = 10_000


def join_lookup_table(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    counted_in: DataFrame | None = None,
    rows_per_piece: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key. Supports inner joins and all left join types.

    The lookup table is broadcast if it passes the size check. Otherwise hot keys are salted, and their
    lookup rows are replicated to every salt bucket. Detecting hot keys scans ``df`` a second time; if
    that is expensive (e.g. after another join), pass its source table as ``counted_in`` to count the
    keys there instead.
    """
    keys = list(keys)
    if can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)
    add_bucket_count = make_salt_bucket_counter(
        df if counted_in is None else counted_in, keys, rows_per_piece
    )
    # Derive the salt from the Spark partition id. This also spreads identical rows and, unlike a
    # random salt, is stable across task retries.
    salt = F.spark_partition_id() % F.col("_pieces")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
    salted = add_bucket_count(df).select(*df.columns, salt.alias("_piece"))
    replicated = add_bucket_count(lookup_df).select(
        *lookup_df.columns, all_salts.alias("_piece")
    )
    return salted.join(replicated, [*keys, "_piece"], how).drop("_piece")


def make_salt_bucket_counter(
    df: DataFrame,
    keys: Sequence[str],
    rows_per_piece: int = ROWS_PER_SALT_BUCKET,
    *,
    store: bool = False,
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds a ``_pieces`` column: the number of salt buckets each key needs in ``df``.

    Set ``store`` to materialize the counts once when the function is reused across jobs.
    """
    bucket_counts = _find_hot_keys(df, keys, rows_per_piece)
    hot_keys = F.broadcast(
        materialize(bucket_counts, "hot-keys") if store else bucket_counts
    )
    # Struct fields compare null-safely, so null keys are salted like any other key.
    return (
        lambda table: table.withColumn("_key", F.struct(*keys))
        .join(hot_keys, "_key", "left")
        .fillna(1, ["_pieces"])
    )


def _find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_piece: int
) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(F.ceil(F.count("*") / rows_per_piece).cast("int").alias("_pieces"))
        .filter("_pieces > 1")
        .orderBy(F.desc("_pieces"), *keys)
        .limit(_MAX_HOT_KEYS)
        .select(F.struct(*keys).alias("_key"), "_pieces")
    )
