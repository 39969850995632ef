"""Test near-duplicate line removal against a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from pagereel.llm import queries
from pagereel.llm.arrays import sizes_to_offsets, mix64
from pagereel.llm.lines import remove_similar_lines
from pagereel.llm.set_join import Jaccard, compute_set_signatures, find_best_candidates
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


def test_query_matches_brute_force(spark, smallest_dir):
    doc_ids, texts = zip(*sorted(stored(smallest_dir, "documents", "doc_id", "text")))
    result = sorted(queries.line_dedup(spark, str(smallest_dir)).collect())

    assert [(row.doc_id, row.text) for row in result] == list(
        zip(doc_ids, brute_force.without_similar_lines(texts, 0.8))
    )
    assert (
        0
        < sum(row.n_removed for row in result)
        < sum(row.n_lines for row in result) / 2
    )


@pytest.mark.parametrize("threshold, sets_per_cell", [(0.8, 1_024), (0.5, 8)])
def test_matches_brute_force_near_threshold_for_varied_line_lengths(
    spark, threshold, sets_per_cell
):
    rng = random.Random(1)

    def generate_line_variant(size):
        base_tokens = rng.sample(
            range(size), size - rng.randint(0, int(size * (1 - threshold)))
        )
        return " ".join(
            map(
                str,
                base_tokens
                + rng.sample(range(size, 9 * size), rng.randint(0, size // 4 + 1)),
            )
        )

    texts = [
        "\n".join(
            generate_line_variant(rng.choice([1, 4, 9, 30, 130, 400])) for _ in range(6)
        )
        for _ in range(60)
    ]
    with using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
        result = remove_similar_lines(
            table(spark, list(enumerate(texts))), threshold, 6, sets_per_cell
        ).collect()
    assert [row.text for row in sorted(result)] == brute_force.without_similar_lines(
        texts, threshold
    )


def test_handles_edge_cases_ties_and_transitive_matches(spark):
    long_line = generate_text(1, 100_000)
    many_lines = "\n".join(f"line{i}" for i in range(20_000))
    cases = [
        # A similarity of 4/5 is exactly at the threshold. The third non-blank line matches only the second, which is also removed.
        (
            20,
            "a b c d\n\na b c d e\n \nb c d e\nA B C D",
            "a b c d\n\n \nA B C D",
            4,
            2,
        ),
        (21, "d d c b\ta\r\na b c x", "a b c x", 2, 1),
        (22, long_line, long_line, 1, 0),
        (23, f"{long_line} more", "", 1, 1),
        (24, f"{many_lines}\nline7", many_lines, 20_001, 1),
        *[(25, "repeated row", "repeated row", 1, 0)] * 2,
        (25, "same id", "same id", 1, 0),
        (None, "row repeated\nno id", "no id", 2, 1),
    ]
    docs_df = table(spark, [*enumerate(EDGE_CASE_TEXTS), *(case[:2] for case in cases)])

    result = remove_similar_lines(with_colliding_columns(docs_df, "n_lines")).collect()

    actual = [(row.doc_id, row.text, row.n_lines, row.n_removed) for row in result]
    unchanged = [
        (doc_id, text, num_lines, 0)
        for doc_id, (text, num_lines) in enumerate(
            zip(EDGE_CASE_TEXTS, [0, 0, 0, 1, 1, 1, 1, 2])
        )
    ]
    assert sorted(actual, key=repr) == sorted(
        unchanged + [(case[0], *case[2:]) for case in cases], key=repr
    )
    assert_colliding_columns_preserved(result)


def test_large_near_duplicate_group_yields_one_candidate_per_set(spark):
    token_sets = [np.append(np.arange(30), 100 + i) for i in range(3_000)]
    tokens = mix64(np.concatenate(token_sets).astype(np.uint64))
    jaccard = Jaccard.at_least(0.8)
    signatures = pa.table(
        {
            "id": np.arange(3_000),
            **compute_set_signatures(tokens, sizes_to_offsets([31] * 3_000), jaccard),
        }
    )

    candidates = find_best_candidates(
        spark.createDataFrame(signatures), jaccard, sets_per_cell=256
    ).collect()

    assert sorted(row.id for row in candidates) == list(range(3_000))
    assert (
        sum(row.partner is not None and row.partner < row.id for row in candidates)
        > 2_970
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_similar_lines(table(spark, [])).collect() == []


@pytest.mark.parametrize("threshold", [0, 1.01])
def test_rejects_out_of_range_threshold(spark, threshold):
    with pytest.raises(ValueError, match="threshold"):
        remove_similar_lines(table(spark, []), threshold)
