"""Hamming-distance similarity join on 64-bit fingerprints, using covering-code anchor points (Afrati et al., 2012).

Every word is within the covering radius of some anchor, called its home anchor. Any word within
distance t of it is within radius + t of that anchor. Each word is therefore replicated to the anchors
within radius + t (the probe side) and compared with the words that have that home anchor (the build
side). A pair could match at either word's home anchor, so only the greater is used, halving replication.

A code on all 64 bits would need over 100,000 replicas for a distance of 4. However, two fingerprints
that close differ in at most 2 bits of their low halves or at most 1 bit of their high halves. Each half
is therefore covered separately, by the Hamming code of length 31 with one free bit: radius 1, 2 ** 27
anchors and about 95 replicas in total. No match is missed, and each is verified on the full fingerprints.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.functions.forests import united
from eventloom.operators.lookup import join_lookup_table
from eventloom.workspace import (
    build_nested_literal,
    materialize,
    get_shuffle_partitions,
)

COVERING_RADIUS = 1
# Replicas per fingerprint grow about eightfold for every two bits of distance, reaching 1,300 at this limit.
MAX_DISTANCE = 7
ROWS_PER_CELL = 4096

_HALF_BITS = 32
_SAMPLES_PER_CELL = 16


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, rows_per_cell: int = ROWS_PER_CELL
) -> DataFrame:
    """Return (``node``, ``other``) edges that connect distinct ``bits`` values within ``max_distance``.

    Each task emits a spanning forest instead of all matching pairs, which preserves the connected
    components. To handle skew, each hot anchor is salted into a grid of cells, each with about
    ``rows_per_cell`` build rows and as many probe rows.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be between 0 and {MAX_DISTANCE} bits")
    grid_sizes = materialize(
        _estimate_grid_sizes(fingerprints, max_distance, rows_per_cell),
        "crowded-anchors",
    )
    # Repartition first: one file holds millions of fingerprints, too many to replicate in a single task.
    repartitioned = fingerprints.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "bits"
    )
    replicas = join_lookup_table(
        _replicate_to_anchors(repartitioned, max_distance),
        grid_sizes,
        ["anchor"],
        "left",
    ).fillna(1, ["height", "width"])
    is_build = F.col("at_home")
    salt = F.pmod(
        F.xxhash64("bits", "anchor"),
        F.when(is_build, F.col("height")).otherwise(F.col("width")),
    )
    other_side_salts = F.explode(
        F.sequence(
            F.lit(0), F.when(is_build, F.col("width")).otherwise(F.col("height")) - 1
        )
    )
    cell_index = F.when(is_build, salt * F.col("width") + F.col("each")).otherwise(
        F.col("each") * F.col("width") + salt
    )
    return (
        replicas.withColumn("each", other_side_salts)
        .select(
            (F.shiftleft(cell_index, _HALF_BITS + 1) + F.col("anchor")).alias("cell"),
            "at_home",
            "bits",
        )
        .repartition("cell")
        .sortWithinPartitions("cell", F.desc("at_home"))
        .mapInArrow(
            lambda batches: _build_spanning_forests(batches, max_distance),
            "node long, other long",
        )
    )


def masks_by_syndrome(max_weight: int) -> list[list[int]]:
    """Return, for each syndrome, the XOR masks of at most ``max_weight`` set bits that map its words to anchors.

    A word's syndrome is the XOR of the positions of its set bits, and anchors have syndrome 0. The
    first mask in each list has the lowest Hamming weight and maps a word to its home anchor.
    """
    masks = [[] for _ in range(_HALF_BITS)]
    for weight in range(max_weight + 1):
        for positions in combinations(range(_HALF_BITS), weight):
            masks[reduce(xor, positions, 0)].append(
                sum(1 << position for position in positions)
            )
    return masks


def _compute_syndrome(word: Column) -> Column:
    parity_masks = {
        bit: sum(1 << position for position in range(_HALF_BITS) if position & bit)
        for bit in (1, 2, 4, 8, 16)
    }
    return sum(
        F.bit_count(word.bitwiseAND(mask)) % 2 * bit
        for bit, mask in parity_masks.items()
    )


def _replicate_to_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Emit a build row (``at_home``) per fingerprint half, and a probe row per candidate ``anchor``, home included."""

    def replicate_half(half: int, threshold: int) -> DataFrame:
        masks = [
            [syndrome_masks[0], *syndrome_masks]
            for syndrome_masks in masks_by_syndrome(COVERING_RADIUS + threshold)
        ]
        word = F.shiftrightunsigned("bits", half * _HALF_BITS).bitwiseAND(
            (1 << _HALF_BITS) - 1
        ) + (half << _HALF_BITS)
        anchor = F.col("word").bitwiseXOR(F.col("mask"))
        home_mask = F.get(
            build_nested_literal(
                [syndrome_masks[0] for syndrome_masks in masks], "array<long>"
            ),
            "syndrome",
        )
        exploded_masks = F.posexplode(
            F.get(build_nested_literal(masks, "array<array<long>>"), "syndrome")
        )
        return (
            fingerprints.select(
                "bits", word.alias("word"), _compute_syndrome(word).alias("syndrome")
            )
            .withColumn("home", F.col("word").bitwiseXOR(home_mask))
            .select("bits", "word", "home", exploded_masks.alias("index", "mask"))
            .filter(anchor >= F.col("home"))
            .select(
                anchor.alias("anchor"), (F.col("index") == 0).alias("at_home"), "bits"
            )
        )

    thresholds = (max_distance // 2, (max_distance - 1) // 2)
    halves = [
        replicate_half(half, threshold)
        for half, threshold in enumerate(thresholds)
        if threshold >= 0
    ]
    return reduce(DataFrame.unionByName, halves)


def _estimate_grid_sizes(
    fingerprints: DataFrame, max_distance: int, rows_per_cell: int
) -> DataFrame:
    """Estimate each hot anchor's grid ``height`` and ``width``. Sampling is safe because any grid finds all matches."""
    stride = max(rows_per_cell // _SAMPLES_PER_CELL, 1)

    def estimate_cell_count(condition: Column) -> Column:
        return F.greatest(
            F.ceil(F.count_if(condition) * stride / rows_per_cell), F.lit(1)
        )

    return (
        _replicate_to_anchors(
            fingerprints.filter(F.xxhash64("bits") % stride == 0), max_distance
        )
        .groupBy("anchor")
        .agg(
            estimate_cell_count(F.col("at_home")).alias("height"),
            estimate_cell_count(~F.col("at_home")).alias("width"),
        )
        .filter("height > 1 OR width > 1")
    )


def _build_spanning_forests(
    sorted_batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each probe row with the build rows in its cell, and yield a spanning forest per batch.

    Build rows sort first within a cell and are buffered across batches until the cell ends.
    """
    build_cells = build_bits = np.empty(0, np.int64)
    for batch in sorted_batches:
        cells, is_build, bits = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        carried_over = build_cells == cells[0]
        build_cells, build_bits = (
            np.r_[build_cells[carried_over], cells[is_build]],
            np.r_[build_bits[carried_over], bits[is_build]],
        )
        nodes = np.r_[build_bits, bits[~is_build]]
        roots = np.arange(len(nodes))
        probe_index = roots[len(build_bits) :]
        build_index, build_end = (
            np.searchsorted(build_cells, cells[~is_build], side)
            for side in ("left", "right")
        )
        while (active := build_index < build_end).any():
            probe_index = probe_index[active]
            build_index = build_index[active]
            build_end = build_end[active]
            distance = np.bitwise_count(
                (nodes[probe_index] ^ nodes[build_index]).view(np.uint64)
            )
            roots = united(
                roots, np.array([probe_index, build_index])[:, distance <= max_distance]
            )
            build_index = build_index + 1
        edges = np.unique(
            np.array([nodes, nodes[roots]])[:, nodes != nodes[roots]], axis=1
        )
        yield pa.record_batch({"node": edges[0], "other": edges[1]})
