"""Connected components and shortest paths on bipartite membership graphs.

A graph is a table of distinct ``member`` and ``link`` pairs, such as accounts and their devices.
Members of a link are never joined pairwise, so the row count is linear in a link's degree rather than
quadratic. Every step is materialized to the shared scratch directory, so it survives executor loss.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.functions.forests import united
from eventloom.operators.lookup import (
    ROWS_PER_SALT_BUCKET,
    join_lookup_table,
    make_salt_bucket_counter,
)
from eventloom.workspace import (
    materialize_bucketed,
    materialize,
    create_scratch_path,
    get_shuffle_partitions,
    materialize_to_path,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EDGE_COLUMNS = ("node", "other")
_INITIAL_HOPS = 4


def find_membership_components(memberships: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``member`` that shares a link. The label is one of the members."""
    hubs = memberships.groupBy("link").agg(
        F.min("member").alias("other"), F.count("*").alias("members")
    )
    return find_connected_components(
        join_lookup_table(memberships, hubs.filter("members > 1"), ["link"]).selectExpr(
            "member AS node", "other"
        )
    )


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Label the connected components of an edge list with ``node`` and ``other`` columns.

    Each step contracts every node into its neighbour with the lowest priority value and drops the
    resulting self-loops. Priorities are hashes that change with each step, so even a path graph shrinks
    by a constant factor per step, and the number of steps is logarithmic in the component size.
    """
    edges = _compact_edges(edge_list, 0)
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        min_endpoint = F.least(
            *(
                F.struct(_node_priority(col, len(steps)), F.col(col).alias("name"))
                for col in _EDGE_COLUMNS
            )
        )
        merges = (
            edges.select(
                F.explode(F.array(*_EDGE_COLUMNS)).alias("end"),
                min_endpoint.alias("lowest"),
            )
            .groupBy(F.col("end").alias("node"))
            .agg(F.min("lowest")["name"].alias("into"))
        )
        steps.append(materialize(merges, "merges"))
        edges = _compact_edges(
            _relabel_nodes(edges, _EDGE_COLUMNS, steps[-1]), len(steps)
        )

    labels = steps.pop() if steps else edges.toDF("node", "into")
    for step_merges in reversed(steps):
        labels = materialize(_relabel_nodes(step_merges, ["into"], labels), "labels")
    return labels.selectExpr("node AS member", "into AS component")


def _node_priority(node_col: str, step: int) -> Column:
    return F.xxhash64(node_col, F.lit(step))


def _compact_edges(edges: DataFrame, step: int) -> DataFrame:
    """Materialize an edge list with the same connectivity, shorter paths and no self-loops.

    Within each Arrow batch, every node is connected directly to the reachable node with the lowest
    priority value. This avoids a long tail of steps in which few edges remain.
    """

    def to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = pa.concat_arrays([batch["node"], batch["other"]])
            sorted_nodes = endpoints.take(
                np.argsort(np.concatenate([batch["node_lot"], batch["other_lot"]]))
            ).unique()
            edge_indices = (
                pc.index_in(endpoints, sorted_nodes).to_numpy().reshape(2, len(batch))
            )
            roots = united(np.arange(len(sorted_nodes)), edge_indices)
            yield pa.record_batch(
                {"node": sorted_nodes, "other": sorted_nodes.take(roots)}
            )

    ordered = edges.filter("node <> other").selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    )
    prioritized = ordered.distinct().withColumns(
        {f"{col}_lot": _node_priority(col, step) for col in _EDGE_COLUMNS}
    )
    return materialize(
        prioritized.mapInArrow(to_star_edges, ordered.schema).filter("node <> other"),
        "edges",
    )


def _relabel_nodes(
    df: DataFrame, columns: Sequence[str], merges: DataFrame
) -> DataFrame:
    """Replace each node in ``columns`` with the node it was merged into."""
    relabelled = df
    for column in columns:
        successors = merges.selectExpr(f"node AS {column}", "into AS successor")
        joined = join_lookup_table(
            relabelled, successors, [column], "left", counted_in=df
        )
        relabelled = joined.withColumn(column, F.coalesce("successor", column)).drop(
            "successor"
        )
    return relabelled


def find_nearest_origins(
    memberships: DataFrame,
    origins: DataFrame,
    rows_per_piece: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Return the nearest ``origin`` and its distance in ``hops`` for each ``member`` reachable from ``origins``.

    Ties go to the smallest origin. Runs a multi-source breadth-first search (BFS), periodically splitting
    the remaining graph into connected components and dropping the unreachable ones. A component with at
    most ``rows_per_piece`` memberships is finished in a single task, regardless of its diameter. Larger
    components continue with the distributed BFS, doubling the number of hops between splits.
    """
    spark = memberships.sparkSession
    results_path = create_scratch_path(spark, "reached")
    step_paths = (f"{results_path}/step={step}" for step in count())
    frontier = materialize_to_path(
        origins.selectExpr("member", "0 AS hops", "member AS origin"), next(step_paths)
    )
    for split_index in count():
        small_components, memberships = _split_reachable_components(
            memberships, frontier, rows_per_piece
        )
        local_results = (
            join_lookup_table(small_components, frontier, ["member"], "left")
            .groupBy("component")
            .applyInArrow(_run_local_bfs, frontier.schema)
        )
        local_results.write.parquet(next(step_paths))
        if memberships.isEmpty():
            break
        prev_frontier = frontier
        graph = _BucketedMemberships(memberships, rows_per_piece)
        for _ in range(_INITIAL_HOPS << split_index):
            # A neighbour of the frontier is unvisited unless it is in one of the last two BFS levels.
            unvisited = graph.neighbours(frontier).join(
                frontier.unionByName(prev_frontier), "member", "left_anti"
            )
            prev_frontier = frontier
            frontier = materialize_to_path(unvisited, next(step_paths))
            if frontier.isEmpty():
                break
        settled = (
            spark.read.schema(frontier.schema)
            .parquet(results_path)
            .join(frontier, "member", "left_anti")
        )
        memberships = materialize(
            join_lookup_table(
                memberships, settled.select("member"), ["member"], "left_anti"
            ),
            "unsettled",
        )
    return spark.read.schema(frontier.schema).parquet(results_path).drop("step")


def _split_reachable_components(
    memberships: DataFrame, frontier: DataFrame, max_size: int
) -> tuple[DataFrame, DataFrame]:
    """Split the memberships reachable from ``frontier`` into components of at most ``max_size`` rows and the rest."""
    labels = find_membership_components(memberships)
    reachable = (
        labels.join(frontier, "member", "left_semi").select("component").distinct()
    )
    labelled = materialize(
        join_lookup_table(memberships, labels, ["member"]), "labelled"
    )
    sizes = materialize(
        labelled.groupBy("component").count().join(reachable, "component"),
        "component-sizes",
    )
    small_components, large_components = (
        join_lookup_table(
            labelled, sizes.filter(size_filter).select("component"), ["component"]
        )
        for size_filter in (F.col("count") <= max_size, F.col("count") > max_size)
    )
    return small_components, materialize(
        large_components.drop("component"), "large-components"
    )


def _run_local_bfs(component: pa.Table) -> pa.Table:
    """Run an in-memory BFS from the members that have an origin. Smaller origins are queued first to break ties."""
    links = defaultdict(list)
    members = defaultdict(list)
    visited = {}
    for row in component.to_pylist():
        links[row["member"]].append(row["link"])
        members[row["link"]].append(row["member"])
        if row["origin"] is not None:
            visited[row["member"]] = row["hops"], row["origin"]
    queue = sorted(visited, key=visited.get)
    results = []
    for member in queue:
        hops, origin = visited[member]
        for neighbour in (
            node
            for link in links[member]
            for node in members.pop(link, ())
            if node not in visited
        ):
            visited[neighbour] = hops + 1, origin
            queue.append(neighbour)
            results.append({"member": neighbour, "hops": hops + 1, "origin": origin})
    return pa.Table.from_pylist(
        results, component.select(["member", "hops", "origin"]).schema
    )


class _BucketedMemberships:
    """Memberships bucketed once by member and once by link, so that each hop shuffles only the frontier.

    Each copy is salted with a ``piece`` column, using as many salt buckets as the member or link needs.
    """

    def __init__(self, memberships: DataFrame, rows_per_piece: int):
        self._with_pieces, self._stored = {}, {}
        for src_col, dst_col in (("member", "link"), ("link", "member")):
            self._with_pieces[src_col] = make_salt_bucket_counter(
                memberships, [src_col], rows_per_piece, store=True
            )
            salt = F.pmod(F.hash(dst_col), "_pieces").alias("piece")
            salted = self._with_pieces[src_col](memberships).select(
                src_col, dst_col, salt
            )
            repartitioned = salted.repartition(
                get_shuffle_partitions(memberships.sparkSession), src_col, "piece"
            )
            self._stored[src_col] = materialize_bucketed(
                repartitioned, [src_col, "piece"], f"by-{src_col}"
            )

    def neighbours(self, frontier: DataFrame) -> DataFrame:
        """Return the members sharing a link with ``frontier``, with ``hops`` incremented and the smallest origin."""
        reached = self._passed_on(
            self._passed_on(frontier, "member", "link"), "link", "member"
        )
        return reached.withColumn("hops", F.col("hops") + 1)

    def _passed_on(self, frontier: DataFrame, src_col: str, dst_col: str) -> DataFrame:
        all_salts = F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1)).alias("piece")
        return (
            self._stored[src_col]
            .join(
                self._with_pieces[src_col](frontier).select(
                    src_col, all_salts, "hops", "origin"
                ),
                [src_col, "piece"],
            )
            .groupBy(dst_col)
            .agg(F.min("hops").alias("hops"), F.min("origin").alias("origin"))
        )
