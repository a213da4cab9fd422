"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force all-pairs comparison."""

import random

import pytest
import xxhash

from eventloom.llm.anchors import find_spanning_edges
from eventloom.llm.queries import near_duplicates
from eventloom.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.support import (
    make_document,
    make_documents_df,
    make_edge_case_documents,
    prose,
)
from tests.plans import executed_plans, get_shuffle_keys
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    create_df,
    records,
    settings,
    read_table_records,
    values,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    bit_columns = zip(
        *(
            f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}"
            for shingle in shingles
        )
    )
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(shingles)] for column in bit_columns
        ),
        2,
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def compute_expected_components(rows):
    fingerprints = [reference_simhash(row["text"]) for row in rows]
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(set(fingerprints), 4)
    )
    min_doc_ids = {}
    for doc_id, fingerprint in sorted(
        (row["doc_id"], fingerprint)
        for row, fingerprint in zip(rows, fingerprints)
        if row["doc_id"] is not None
    ):
        min_doc_ids.setdefault(components[fingerprint], doc_id)
    return [
        {
            "doc_id": row["doc_id"],
            "fingerprint": f"{fingerprint:016x}",
            "component_id": min_doc_ids.get(components[fingerprint]),
        }
        for row, fingerprint in zip(rows, fingerprints)
    ]


@pytest.mark.parametrize(
    ("distance", "rows_per_cell"), [(0, 4096), (3, 4096), (4, 16), (6, 4096)]
)
def test_spanning_edges_yield_same_components_as_all_pairs(
    spark, distance, rows_per_cell
):
    rng = random.Random(distance)

    def flip_bits(bits, count, positions=range(64)):
        return bits ^ sum(1 << position for position in rng.sample(positions, count))

    centres = [rng.getrandbits(64) for _ in range(150)]
    dense_cluster = [
        flip_bits(0, rng.randrange(9), range(0, 64, 3)) for _ in range(300)
    ]
    boundary_cases = [
        flip_bits(centre, distance + offset) for centre in centres for offset in (0, 1)
    ]
    signed_fingerprints = {
        (bits + 2**63) % 2**64 - 2**63
        for bits in centres + dense_cluster + boundary_cases
    }
    fingerprints_df = create_df(
        spark, [{"bits": bits} for bits in signed_fingerprints], {"bits": "bigint"}
    )
    with settings(spark, LARGE_DATA_CONF if rows_per_cell < 100 else {}):
        edges = values(
            find_spanning_edges(fingerprints_df, distance, rows_per_cell),
            "node",
            "other",
        )
    assert find_connected_components(
        signed_fingerprints, edges
    ) == find_connected_components(
        signed_fingerprints, find_near_duplicate_pairs(signed_fingerprints, distance)
    )


def test_groups_match_brute_force_for_edge_cases_and_chained_edits(spark):
    words, edited_docs = prose(7, 2000).split(), []
    for step in range(60):
        words[30 * step] = "edited"
        edited_docs.append(make_document(500 - step, " ".join(words)))
    rows = make_edge_case_documents() + edited_docs
    with settings(spark, LARGE_DATA_CONF):
        assert_same_rows(
            records(find_near_duplicate_groups(make_documents_df(spark, rows))),
            compute_expected_components(rows),
        )


def test_deduplication_keeps_one_row_per_group_despite_ties(spark):
    expected = [
        make_document(1, prose(1), source="a"),
        make_document(1, prose(2)),
        make_document(None, prose(3)),
        make_document(4, None),
    ]
    duplicates = [
        make_document(1, prose(1), source="b"),
        make_document(None, prose(1)),
        make_document(2, prose(2).upper()),
    ]
    duplicates.append(make_document(5, ""))
    with settings(spark, LARGE_DATA_CONF), executed_plans(spark) as plans:
        assert_same_rows(
            records(
                drop_near_duplicates(
                    make_documents_df(spark, duplicates + expected * 2)
                )
            ),
            expected,
        )
    # Expect one shuffle per side of the join: the texts and the keys of the retained rows.
    assert sum("identity" in keys for keys in get_shuffle_keys(plans)) == 2


def test_groups_match_brute_force_for_sample_corpus(spark, sample_dir):
    expected = compute_expected_components(read_table_records(sample_dir, "documents"))
    assert_same_rows(records(near_duplicates(spark, sample_dir)), expected)
