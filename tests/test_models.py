"""Model tests covering held-out accuracy, label leakage, and movie similarity against a brute-force reference."""

import math
import re
import unicodedata
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagereel.models import queries, ratings, segments, similar
from pagereel.models.genres import hit_rates, predict_genres
from pagereel.operators.genres import GenreLookup
from pagereel.sources.tables import read_table
from tests.compare import normalize_rows, run_sql
from tests.rows import GENRES, movie, table


@pytest.fixture(scope="module")
def catalog(spark, sample_dir):
    return read_table(spark, str(sample_dir), "catalog_movies")


@pytest.fixture(scope="module")
def sample_lookup(spark, sample_dir):
    return GenreLookup(read_table(spark, str(sample_dir), "genres"))


def corrupt_test_split(catalog_df, column, value):
    return catalog_df.withColumn(
        column, F.when(F.col("id") % 5 == 0, value).otherwise(F.col(column))
    )


def test_genre_predictions_beat_baseline_without_label_leakage(catalog, sample_lookup):
    predictions_df = predict_genres(catalog, sample_lookup)
    rows = predictions_df.collect()
    test_rows = [
        row for row in rows if row.role == "test" and (row.overview_length or 0) >= 50
    ]
    ((top_genre, _),) = Counter(
        genre for row in rows if row.role == "train" for genre in row.genres
    ).most_common(1)
    hit_rate = np.mean([row.genre_id in row.genres for row in test_rows])
    baseline_hit_rate = np.mean([top_genre in row.genres for row in test_rows])

    assert len(test_rows) >= 100 and hit_rate >= baseline_hit_rate + 0.15
    assert tuple(hit_rates(predictions_df).first()) == pytest.approx(
        (len(test_rows), hit_rate, baseline_hit_rate)
    )
    perturbed_df = predict_genres(
        corrupt_test_split(catalog, "genre_ids", F.lit([top_genre])), sample_lookup
    )
    assert dict(perturbed_df.select("id", "genre_id").collect()) == {
        row.id: row.genre_id for row in rows
    }


def test_unused_genres_do_not_affect_predictions(
    spark, catalog, sample_dir, sample_lookup
):
    unused_genres_df = spark.range(-200_000, -100).selectExpr(
        "id AS id_cat", "'Unused' AS category"
    )
    large_lookup = GenreLookup(
        read_table(spark, str(sample_dir), "genres").union(unused_genres_df)
    )
    assert normalize_rows(predict_genres(catalog, large_lookup)) == normalize_rows(
        predict_genres(catalog, sample_lookup)
    )


def test_metrics_are_logged_from_materialized_predictions(spark, odd_dir, caplog):
    with caplog.at_level("INFO", "pagereel"):
        predictions_df = queries.predict_vote_average(spark, str(odd_dir))
    assert "baseline_rmse" in caplog.text and predictions_df.inputFiles() == []


def test_edge_case_movies_get_split_and_known_genre(spark, odd_dir):
    expected_splits_sql = """
        SELECT id, CASE WHEN NOT coalesce(list_has_any(genre_ids, (SELECT list(id_cat) FROM genres)), false)
                        THEN 'unlabelled' WHEN id % 5 = 0 THEN 'test' ELSE 'train' END
        FROM catalog_movies
    """
    predictions_df = queries.predict_missing_genres(spark, str(odd_dir))
    assert normalize_rows(predictions_df.drop("genre_id")) == normalize_rows(
        run_sql(expected_splits_sql, odd_dir).fetchall()
    )
    assert {row.genre_id for row in predictions_df.collect()} <= {
        genre["id_cat"] for genre in GENRES
    }


def test_rating_predictions_beat_baseline_without_label_leakage(catalog):
    predictions_df = ratings.predict_ratings(catalog)
    rows = predictions_df.collect()
    actual, predicted = np.array(
        [(row.vote_average, row.predicted) for row in rows if row.role == "test"]
    ).T
    train_mean = np.mean([row.vote_average for row in rows if row.role == "train"])
    rmse, baseline_rmse = (
        math.sqrt(np.mean((estimate - actual) ** 2))
        for estimate in (predicted, train_mean)
    )

    assert len(actual) >= 100 and rmse <= 0.9 * baseline_rmse
    assert tuple(ratings.errors(predictions_df).first()) == pytest.approx(
        (len(actual), rmse, baseline_rmse)
    )
    perturbed_df = ratings.predict_ratings(
        corrupt_test_split(catalog, "vote_average", 1.0)
    )
    assert dict(perturbed_df.select("id", "predicted").collect()) == pytest.approx(
        {row.id: row.predicted for row in rows}
    )


def test_rating_model_learns_high_cardinality_features(spark):
    movies = [
        movie(i, genre_ids=[i % 1001], vote_average=i % 1001 % 11)
        for i in range(40_000)
    ]
    metrics = ratings.errors(
        ratings.predict_ratings(table(spark, "catalog_movies", movies))
    ).first()
    assert metrics.rmse < 0.3 and metrics.baseline_rmse > 3


def test_edge_case_movies_get_split_and_in_range_rating(spark, odd_dir):
    expected_splits_sql = """
        SELECT id, CASE WHEN NOT coalesce(vote_count >= 5 AND vote_average BETWEEN 0 AND 10, false)
                        THEN 'unrated' WHEN id % 5 = 0 THEN 'test' ELSE 'train' END
        FROM catalog_movies
    """
    predictions_df = queries.predict_vote_average(spark, str(odd_dir))
    assert normalize_rows(predictions_df.drop("predicted")) == normalize_rows(
        run_sql(expected_splits_sql, odd_dir).fetchall()
    )
    assert all(0 <= row.predicted <= 10 for row in predictions_df.collect())


@pytest.mark.parametrize(
    "ids, genre_id, rating", [([], None, None), ([5], None, None), ([1, 5], 1, 7.0)]
)
def test_predictions_are_null_only_without_training_data(
    spark, lookup, ids, genre_id, rating
):
    catalog_df = table(spark, "catalog_movies", [movie(movie_id) for movie_id in ids])
    assert dict(
        predict_genres(catalog_df, lookup).select("id", "genre_id").collect()
    ) == dict.fromkeys(ids, genre_id)
    assert dict(
        ratings.predict_ratings(catalog_df).select("id", "predicted").collect()
    ) == dict.fromkeys(ids, rating)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_segments_converge_with_low_within_cluster_variance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = """
        SELECT id, [ln(1 + popularity), ln(1 + vote_count), vote_average] FROM catalog_movies
        WHERE isfinite(popularity) AND popularity >= 0 AND vote_count >= 0 AND vote_average BETWEEN 0 AND 10
    """
    features_by_id = dict(run_sql(sql, data_dir).fetchall())
    ids, labels = map(
        np.array, zip(*queries.movie_segments(spark, str(data_dir)).collect())
    )
    assert sorted(ids) == sorted(features_by_id) and set(labels) == set(range(5))

    points = np.array([features_by_id[movie_id] for movie_id in ids])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    squared_errors = squared_distances[np.arange(len(ids)), labels]
    assert np.mean(squared_errors <= squared_distances.min(axis=1)) >= 0.97
    assert squared_errors.sum() <= 0.35 * (points**2).sum()


@pytest.mark.parametrize("votes, distinct", [([], 0), ([3, 3, 3], 1), ([3, 3, 90], 2)])
def test_segmentation_handles_fewer_points_than_clusters(spark, votes, distinct):
    catalog_df = table(
        spark,
        "catalog_movies",
        [movie(i, vote_count=count) for i, count in enumerate(votes)],
    )
    labels = [row.segment for row in segments.segment_movies(catalog_df).collect()]
    assert (len(labels), len(set(labels))) == (len(votes), distinct)


def test_all_segments_are_used_despite_extreme_outlier(spark):
    movies = [movie(i, popularity=1 + i / 1000) for i in range(150)] + [
        movie(-1, popularity=1e300)
    ]
    assignments = segments.segment_movies(
        table(spark, "catalog_movies", movies)
    ).collect()
    assert {row.segment for row in assignments} == set(range(5))


def reference_tokenize(text):
    return "".join(
        c if unicodedata.category(c)[0] in "LMN" else " " for c in (text or "").lower()
    ).split()


def reference_features(row, known_genres):
    genres = sorted(set(row.genre_ids or []) & set(known_genres))
    values_by_kind = {
        "title": [
            " ".join(reference_tokenize(title))
            for title in (row.original_title, row.title)
        ],
        "overview sentence": [
            " ".join(reference_tokenize(sentence))
            for sentence in re.split("[.!?。]", row.overview or "")
        ],
        "title word": reference_tokenize(row.original_title)
        + reference_tokenize(row.title),
        "overview word": reference_tokenize(row.overview),
        "all genres": [tuple(genres)],
        "genre": genres,
        "language": [(row.original_language or "").strip(" ").lower()],
    }
    return {
        (kind, value)
        for kind, values in values_by_kind.items()
        for value in values
        if value
    }


@pytest.mark.parametrize("tables", ["smallest", "odd"])
def test_similar_movies_match_brute_force_reference(spark, data_root, odd_dir, tables):
    data_dir = str(odd_dir if tables == "odd" else data_root / "sf0.001")
    rows = read_table(spark, data_dir, "catalog_movies").collect()
    known_genres = GenreLookup(read_table(spark, data_dir, "genres")).inline
    features_by_id = {row.id: reference_features(row, known_genres) for row in rows}
    document_frequency = Counter(
        feature for features in features_by_id.values() for feature in features
    )

    def similarity(left, right):
        facet_scores = dict.fromkeys(similar.FACETS, 0.0)
        for kind, value in features_by_id[left.id] & features_by_id[right.id]:
            facet, boost = similar.FEATURE_KINDS[kind]
            facet_scores[facet] = max(
                facet_scores[facet],
                boost * math.log1p(len(rows) / document_frequency[kind, value]),
            )
        return facet_scores["text"] + facet_scores["genre"] + facet_scores["language"]

    def popularity_sort_key(row):
        return (
            (1, 0, row.id)
            if row.popularity is None or math.isnan(row.popularity)
            else (0, -row.popularity, row.id)
        )

    expected = []
    for row in rows:
        ranked = sorted(
            (-similarity(row, other), popularity_sort_key(other))
            for other in rows
            if other is not row
        )
        expected += [
            (row.id, rank, key[2], -score)
            for rank, (score, key) in enumerate(ranked[:5], 1)
            if score
        ]
    assert normalize_rows(
        queries.similar_movies(spark, data_dir).drop("shared")
    ) == normalize_rows(expected)


def test_remake_ranks_above_same_genre_movie(spark, lookup):
    movies = [
        movie(
            1,
            original_title="Night Train",
            overview="A guard vanishes. Nobody noticed.",
        ),
        movie(
            2,
            original_title="Last Stop",
            overview="A GUARD vanishes!",
            original_language="pt",
        ),
        *[movie(i, popularity=i) for i in range(3, 9)],
    ]
    similar_df = (
        similar.most_similar(table(spark, "catalog_movies", movies), lookup, places=2)
        .filter("id = 1")
        .sort("place")
    )
    assert [(row.similar_id, row.shared[0]) for row in similar_df.collect()] == [
        (2, "overview sentence"),
        (8, "title word"),
    ]


def test_quality_reports_show_both_models_beat_baselines(spark, sample_dir):
    genre_metrics = queries.genre_prediction_quality(spark, str(sample_dir)).first()
    rating_metrics = queries.rating_prediction_quality(spark, str(sample_dir)).first()
    assert (
        genre_metrics.hit_rate > genre_metrics.baseline_hit_rate
        and rating_metrics.rmse < rating_metrics.baseline_rmse
    )
