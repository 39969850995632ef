"""Test SimHash grouping against a brute-force pairwise comparison of fingerprints."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pagereel.llm import queries
from pagereel.llm.bk_tree import build_forest, search
from pagereel.llm.simhash import (
    block_masks,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from pagereel.scratch import scratch_tables
from pagereel.session import using_settings
from tests.compare import normalize_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    generate_text,
    stored,
    table,
    with_colliding_columns,
)


def expected_rows(docs):
    doc_fingerprints = [(doc_id, brute_force.simhash(text)) for doc_id, text in docs]
    rows = []
    for group in brute_force.hamming_groups(
        [fingerprint for _, fingerprint in doc_fingerprints], 4
    ):
        members = [
            (doc_id, fingerprint)
            for doc_id, fingerprint in doc_fingerprints
            if fingerprint in group
        ]
        canonical_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        rows += [(doc_id, fingerprint, canonical_id) for doc_id, fingerprint in members]
    return rows


@pytest.fixture(scope="module")
def odd_docs():
    medium_text = generate_text(1, 900)
    long_text = generate_text(2, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "A\tB C  D",
        "a b c d e",
        medium_text,
        f"{medium_text} end",
        long_text,
        f"new {long_text}",
    ]
    return [
        *enumerate(texts),
        *[(50, "row twice")] * 2,
        (50, "same id"),
        (None, medium_text),
        *[(None, "no id")] * 2,
    ]


def test_query_matches_brute_force(spark, smallest_dir):
    expected = expected_rows(stored(smallest_dir, "documents", "doc_id", "text"))
    result_df = queries.simhash_dedup(spark, str(smallest_dir))
    assert normalize_rows(result_df) == normalize_rows(
        (doc_id, f"{fingerprint:016x}", canonical_id)
        for doc_id, fingerprint, canonical_id in expected
    )


def test_edge_case_groups_match_brute_force(spark, odd_docs):
    result = near_duplicate_groups(
        with_colliding_columns(table(spark, odd_docs))
    ).collect()
    assert normalize_rows(
        (doc_id, fingerprint % 2**64, canonical_id)
        for doc_id, fingerprint, canonical_id in result
    ) == normalize_rows(expected_rows(odd_docs))


def test_keeps_exactly_one_row_per_group(spark, odd_docs):
    deduped = drop_near_duplicates(
        with_colliding_columns(table(spark, odd_docs))
    ).collect()
    canonical_docs = [odd_docs[doc_id] for doc_id in (0, 3, 4, 5, 6, 7, 8, 10, 11, 13)]
    assert normalize_rows(row[:2] for row in deduped) == normalize_rows(
        [*canonical_docs, (50, "row twice"), (50, "same id"), (None, "no id")]
    )
    assert_colliding_columns_preserved(deduped)


@pytest.mark.parametrize("max_broadcast_nodes", [0, 10**6])
def test_split_shards_preserve_connected_components_with_and_without_broadcast(
    spark, max_broadcast_nodes
):
    rng = random.Random(1)
    fingerprints = list(
        {sum(1 << bit for bit in rng.sample(range(38), 6)) - 2**63 for _ in range(500)}
    )
    fingerprints_df = table(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )

    with scratch_tables(spark, "test") as store, using_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        edges = link_fingerprints(
            fingerprints_df, 4, store, 150, max_broadcast_nodes
        ).collect()

    assert brute_force.connected_components(
        fingerprints, edges
    ) == brute_force.hamming_groups(fingerprints, 4)


@given(
    st.lists(st.tuples(st.integers(-1, 1), st.integers(-300, 300)), min_size=1),
    st.integers(0, 63),
)
def test_bk_tree_radius_search_is_exact(entries, radius):
    forest = build_forest(*np.array(entries).T)
    keys, values = np.array([*entries, (7, 0), (0, 2**62)]).T

    matches = [
        pair for batch in search(forest, keys, values, radius) for pair in zip(*batch)
    ]

    assert sorted(zip(forest.keys, forest.values)) == sorted(entries)
    within_radius = (
        np.bitwise_count((values[:, None] ^ forest.values).view(np.uint64)) <= radius
    )
    assert sorted(matches) == list(
        zip(*np.nonzero(within_radius & (keys[:, None] == forest.keys)))
    )


@pytest.mark.parametrize(
    "fingerprints, choices", [(10**3, 5), (10**8, 15), (10**12, 70), (10**15, 126)]
)
def test_every_four_bit_difference_is_excluded_by_some_block_mask(
    fingerprints, choices
):
    masks = block_masks(fingerprints, 4)
    differences = (
        sum(1 << bit for bit in bits) for bits in combinations(range(0, 64, 3), 4)
    )
    assert len(masks) == choices and all(
        any(not mask & bits for mask in masks) for bits in differences
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(table(spark, [])).collect() == []
