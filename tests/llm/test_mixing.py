"""Test that source mixing meets each source's target deterministically and within the repeat limit."""

import math
from collections import Counter

import pytest

from pagereel.llm import queries
from pagereel.llm.mixing import mix_sources, plan_mix
from pagereel.session import using_settings
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    generate_text,
    stored,
    table,
    with_colliding_columns,
)

SCHEMA = "doc_id bigint, source string, text string"
DOCS = [
    *[(doc_id, "big", generate_text(doc_id, doc_id % 40)) for doc_id in range(300)],
    *[(doc_id, None, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS, 300)],
    *[(400, "Z", "a repeated row")] * 50,
    (None, "", generate_text(1, 700)),
    (401, "silent", None),
    # The second source name below sorts last in code point order, but not in UTF-16 order.
    (402, "\uff5e", generate_text(2, 100_000)),
    (403, "😀", generate_text(3, 20_000)),
]


def assert_meets_targets(rows, targets):
    """Check per-source targets. Each row is (source, document size, source size, target, sampled word count)."""
    assert {row[0]: row[3] for row in rows} == pytest.approx(targets)
    for source, target in targets.items():
        sizes, source_sizes, _, sampled_counts = zip(
            *(row[1:] for row in rows if row[0] == source)
        )
        sampling_rate = target / sum(sizes) if target else 0
        assert set(source_sizes) == {sum(sizes)} and abs(
            sum(sampled_counts) - target
        ) <= max(sizes)
        assert all(
            count in (size * math.floor(sampling_rate), size * math.ceil(sampling_rate))
            for size, count in zip(sizes, sampled_counts)
        )


def test_query_meets_source_targets(spark, sample_dir):
    docs = {
        doc_id: doc
        for doc_id, *doc in stored(sample_dir, "documents", "doc_id", "source", "text")
    }
    result = queries.source_mix(spark, str(sample_dir)).collect()

    sizes = [
        (doc_id, len(brute_force.words(text))) for doc_id, (_, text) in docs.items()
    ]
    assert sorted(row[:2] for row in result) == sorted(sizes)
    targets = brute_force.mix_targets(docs.values(), (5, 2, 1))
    assert_meets_targets([(docs[row.doc_id][0], *row[1:]) for row in result], targets)


def test_edge_cases_meet_targets_and_match_plan_regardless_of_partitioning(spark):
    docs_df = with_colliding_columns(table(spark, DOCS, SCHEMA), "size")
    plan = plan_mix(docs_df, (5, 2, 1)).collect()
    with using_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        mixed = mix_sources(docs_df.repartition(5), (5, 2, 1)).collect()

    rows = [
        (row.source, row.size, row.source_size, row.target, row.copies * row.size)
        for row in plan
    ]
    assert len(plan) == len(DOCS)
    assert_meets_targets(
        rows, brute_force.mix_targets([doc[1:] for doc in DOCS], (5, 2, 1))
    )
    assert Counter(row.doc_id for row in mixed) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )
    assert_colliding_columns_preserved(plan + mixed)
    assert {row.size for row in mixed} == {"size"}


def test_respects_named_weights_share_and_seed(spark):
    docs_df = table(
        spark,
        [
            (doc_id, ["a", None, "left out"][doc_id % 3], "word")
            for doc_id in range(300)
        ],
        SCHEMA,
    )
    first_sample, second_sample = (
        mix_sources(docs_df, {"a": 4, None: 1}, share=0.5, seed=seed).collect()
        for seed in (1, 2)
    )
    assert (
        Counter(row.source for row in first_sample)
        == Counter(row.source for row in second_sample)
        == {"a": 120, None: 30}
    )
    assert sorted(row.doc_id for row in first_sample) != sorted(
        row.doc_id for row in second_sample
    )


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(table(spark, [], SCHEMA), (5, 2, 1)).collect() == []


@pytest.mark.parametrize("weights", [(), {"a": -1}])
def test_rejects_missing_or_negative_weights(spark, weights):
    with pytest.raises(ValueError, match="weight"):
        plan_mix(table(spark, [], SCHEMA), weights)
