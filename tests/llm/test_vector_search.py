"""Test approximate nearest neighbour and exact top-k search against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from pagereel.llm import queries
from pagereel.llm.neighbours import build_index, nearest_neighbours, recall
from pagereel.llm.top_k import quantize, top_k
from pagereel.llm.vp_tree import KnnSearch, build_tree, scale_to_unit_ball
from tests.compare import assert_matches_reference_sql
from tests.llm import brute_force
from tests.llm.corpus import stored, table, with_colliding_columns

REAL = "vec_id bigint, embedding array<double>"
WHOLE = "vec_id bigint, embedding array<bigint>"
INVALID_VECTORS = [
    (900, None),
    (901, [1.0, None, 1.0]),
    (902, [math.nan, 1.0, 1.0]),
    (903, [1.0, 1.0, -math.inf]),
]
ZERO_VECTORS = [(910, [0.0, -0.0, 0.0]), (911, []), (912, [])]


def make_valid_vectors() -> list[tuple]:
    """Generate vectors with widely varying norms, a third of them identical, plus two of a different dimension."""
    rng = np.random.default_rng(1)
    embeddings = rng.normal(size=(300, 3)) * rng.lognormal(size=(300, 1))
    embeddings[::3] = [9.1, 0.3, -7.7]
    return [*enumerate(embeddings.tolist()), (800, [1.0, 2.0]), (801, [-3.0, 1.0])]


def test_pruning_factor_one_is_exact_with_ties_and_edge_cases(spark):
    valid_rows = make_valid_vectors()
    vectors_df = with_colliding_columns(
        table(
            spark,
            [
                *valid_rows,
                *valid_rows[:9],
                *INVALID_VECTORS,
                *ZERO_VECTORS,
                (None, [5.0, 5.0, 5.0]),
            ],
            REAL,
        )
    )
    result_df = nearest_neighbours(
        build_index(vectors_df, leaf_size=4),
        vectors_df,
        7,
        pruning_factor=1,
        values_per_block=500,
    )
    assert sorted(result_df.collect()) == brute_force.nearest_neighbors(
        valid_rows, valid_rows, 7
    )


def test_approximate_query_meets_recall_target_with_exact_scores(spark, data_root):
    vectors = stored(data_root / "sf0.1", "embeddings", "vec_id", "embedding")
    expected = brute_force.nearest_neighbors(
        vectors, [row for row in vectors if row[0] % 20 == 0], 20
    )
    result_df = queries.approximate_neighbours(spark, str(data_root / "sf0.1"))

    hits = {(row.query_id, row.vec_id, row.score) for row in result_df.collect()} & {
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    }
    assert result_df.count() == len(expected)
    assert recall(
        result_df, spark.createDataFrame(expected, result_df.schema)
    ) == pytest.approx(len(hits) / len(expected))
    assert len(hits) >= 0.9 * len(expected)


@pytest.mark.parametrize("shortest, longest", [(3, 3), (3, 10)])
def test_meets_recall_target_with_large_norm_outliers(spark, shortest, longest):
    rng = np.random.default_rng(3)
    embeddings = rng.normal(size=(4_000, 64))
    embeddings /= np.linalg.norm(embeddings, axis=1, keepdims=True)
    embeddings[1::100] *= rng.uniform(shortest, longest, size=(40, 1))
    rows = list(enumerate(embeddings.tolist()))
    vectors_df = table(spark, rows, REAL)

    result_df = nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id % 200 = 0")
    )

    assert (
        recall(
            result_df,
            spark.createDataFrame(
                brute_force.nearest_neighbors(rows, rows[::200], 20), result_df.schema
            ),
        )
        >= 0.9
    )


def test_finds_vectors_with_extreme_norms(spark):
    rows = [
        (1, [1.0, 2.0]),
        (2, [3e-200, -1e-200]),
        (3, [-2e200, 3e200]),
        (4, [-1.0, 0.25]),
    ]
    vectors_df = table(spark, rows, REAL)
    result_df = nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id = 1")
    )
    assert sorted(result_df.collect()) == brute_force.nearest_neighbors(
        rows, rows[:1], 20
    )


def test_larger_pruning_factor_scores_fewer_points():
    points = np.random.default_rng(2).normal(size=(8_000, 6))
    points = scale_to_unit_ball(points / np.linalg.norm(points, axis=1, keepdims=True))
    ids = np.arange(len(points))
    tree = build_tree(points, leaf_size=32)
    expected = {
        (query, point)
        for query in range(100)
        for point in np.argsort(-points @ points[query])[1:11]
    }

    def measure_cost_and_recall(pruning_factor):
        search = KnnSearch(tree, ids, points, 10, pruning_factor)
        result = set(zip(*search.run(ids[:100], points[:100])))
        return search.points_scored / (100 * len(points)), len(result & expected) / len(
            expected
        )

    (
        (exact_cost, exact_recall),
        (moderate_cost, moderate_recall),
        (aggressive_cost, aggressive_recall),
    ) = map(measure_cost_and_recall, (1, 2, 8))
    assert 0.5 > exact_cost > moderate_cost > aggressive_cost
    assert exact_recall == 1 > moderate_recall >= 0.9 > aggressive_recall


def test_exact_query_matches_reference_sql(spark, data_root):
    assert_matches_reference_sql(
        queries.exact_top_k(spark, str(data_root / "sf0.1")),
        "exact_top_k",
        data_root / "sf0.1",
    )


@pytest.mark.parametrize("scale, bin_bits", [(1, 4), (2**24, 16)])
def test_histogram_selection_is_exact_with_ties_edge_cases_and_large_scores(
    spark, scale, bin_bits
):
    valid_rows = [*make_valid_vectors(), *ZERO_VECTORS]
    vectors_df = quantize(
        table(
            spark,
            [*valid_rows, *valid_rows[:9], *INVALID_VECTORS, (None, [5.0, 5.0, 5.0])],
            REAL,
        ),
        scale,
    )
    quantized_rows = [
        (vec_id, [math.floor(scale * value) for value in vector])
        for vec_id, vector in valid_rows
    ]
    queries_df = with_colliding_columns(vectors_df).filter("vec_id % 10 < 2")

    result_df = top_k(
        with_colliding_columns(vectors_df),
        queries_df,
        7,
        bin_bits,
        values_per_block=100,
    )

    assert sorted(result_df.collect()) == brute_force.nearest_neighbors(
        quantized_rows, [row for row in quantized_rows if row[0] % 10 < 2], 7
    )


def test_raises_on_potential_score_overflow(spark):
    vectors_df = table(spark, [(1, [2**32]), (2, [2**32])], WHOLE)
    with pytest.raises(OverflowError):
        top_k(vectors_df, vectors_df)


@pytest.mark.parametrize("rows", [[], [(1, [2, 3])]])
def test_empty_or_single_vector_input_returns_no_rows(spark, rows):
    vectors_df = table(spark, rows, WHOLE)
    assert (
        nearest_neighbours(build_index(vectors_df), vectors_df).collect()
        == top_k(vectors_df, vectors_df).collect()
        == []
    )
