"""Test connected components and shortest paths against a reference breadth-first search."""

import random
from collections import defaultdict

import pytest

from eventloom.operators.graph import find_membership_components, find_nearest_origins
from tests.plans import executed_plans, find_file_scans, get_shuffle_keys
from tests.support import LARGE_DATA_CONF, create_df, settings, values


@pytest.fixture(autouse=True, params=[{}, LARGE_DATA_CONF], ids=["small", "as_if_huge"])
def planned_for_either_size(spark, request):
    with settings(spark, request.param):
        yield


def make_chain_edges(prefix, length):
    return {
        (f"{prefix}{i + offset:04}", f"{prefix}-link{i}")
        for i in range(length)
        for offset in (0, 1)
    }


def make_random_edges(num_members, num_samples):
    rng = random.Random(4)
    return {
        (f"m{rng.randrange(num_members)}", f"l{rng.randrange(num_members)}")
        for _ in range(num_samples)
    }


def create_edges_df(spark, edges):
    rows = [{"member": member, "link": link} for member, link in edges]
    return create_df(spark, rows, {"member": "string", "link": "string"})


def compute_shortest_distances(edges, origin):
    distances, frontier, hops = {origin: 0}, {origin}, 0
    while frontier:
        hops += 1
        links = {link for member, link in edges if member in frontier}
        frontier = {
            member for member, link in edges if link in links
        } - distances.keys()
        distances.update(dict.fromkeys(frontier, hops))
    return distances


def test_components_match_bfs_on_chain_star_and_random_graphs(spark):
    edges = (
        make_chain_edges("c", 1000)
        | {(f"h{i}", "hub") for i in range(2000)}
        | make_random_edges(300, 320)
        | {("alone", "own")}
    )
    components = defaultdict(set)
    for member, component in values(
        find_membership_components(create_edges_df(spark, edges)), "member", "component"
    ):
        components[component].add(member)
    for label, members in components.items():
        assert members == compute_shortest_distances(edges, label).keys()
    for unlabelled in {member for member, _ in edges}.difference(*components.values()):
        assert len(compute_shortest_distances(edges, unlabelled)) == 1


def test_members_differing_only_after_nul_character_are_not_merged(spark):
    edges = {("a\0b", "one"), ("x", "one"), ("a\0c", "two"), ("y", "two")}
    labels = dict(
        values(
            find_membership_components(create_edges_df(spark, edges)),
            "member",
            "component",
        )
    )
    assert labels["a\0b"] == labels["x"] != labels["y"] == labels["a\0c"]


def verify_search_and_get_plans(spark, edges, origins, **options):
    """Check the nearest-origin search against the reference BFS and return its executed plans."""
    nearest = {}
    for origin in origins:
        for member, hops in compute_shortest_distances(edges, origin).items():
            nearest[member] = min(nearest.get(member, (hops, origin)), (hops, origin))
    origins_df = create_df(
        spark, [{"member": origin} for origin in origins], {"member": "string"}
    )
    with executed_plans(spark) as plans:
        actual = values(
            find_nearest_origins(create_edges_df(spark, edges), origins_df, **options),
            "member",
            "hops",
            "origin",
        )
    assert actual == sorted(
        (member, *hops_and_origin) for member, hops_and_origin in nearest.items()
    )
    return plans


@pytest.mark.parametrize("rows_per_piece", [12, 1000])
def test_nearest_origin_breaks_ties_by_smallest_id(spark, rows_per_piece):
    edges = (
        make_chain_edges("c", 16)
        | make_random_edges(60, 160)
        | {(f"m{i}", "hub") for i in range(30, 70)}
    )
    plans = verify_search_and_get_plans(
        spark,
        edges,
        ["c0000", "c0008", "m1", "m2", "m3", "unlinked"],
        rows_per_piece=rows_per_piece,
    )
    hop_plans = [
        plan
        for plan in plans
        if find_file_scans([plan], "by-member") and find_file_scans([plan], "by-link")
    ]
    assert bool(hop_plans) == (rows_per_piece < 1000)
    # Only the frontier side of each join may be shuffled.
    assert all(
        get_shuffle_keys([plan]).count(keys) <= 1
        for plan in hop_plans
        for keys in ("member,piece", "link,piece")
    )


def test_long_chain_search_runs_far_fewer_queries_than_hops(spark):
    assert (
        len(verify_search_and_get_plans(spark, make_chain_edges("c", 500), ["c0000"]))
        < 50
    )
