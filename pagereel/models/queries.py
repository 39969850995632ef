"""Queries that train and apply each model on the catalogue in a data directory."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pagereel.models import genres, ratings, segments, similar
from pagereel.operators.genres import GenreLookup
from pagereel.scratch import materialize
from pagereel.sources.tables import read_table_parallel, read_table

log = logging.getLogger(__name__)


def _read_catalog_and_lookup(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, GenreLookup]:
    return read_table_parallel(spark, data_dir, "catalog_movies"), GenreLookup(
        read_table(spark, data_dir, "genres")
    )


def _genre_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.predict_genres(*_read_catalog_and_lookup(spark, data_dir))


def _rating_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.predict_ratings(read_table(spark, data_dir, "catalog_movies"))


def _log_quality_metrics(
    predictions: DataFrame, evaluate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Log test metrics if INFO is enabled and return the predictions, which are computed once either way."""
    if log.isEnabledFor(logging.INFO):
        predictions = materialize(predictions)
        log.info("On the test movies: %s", evaluate(predictions).first().asDict())
    return predictions


def predict_missing_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for every movie and log the model and baseline test hit rates."""
    return _log_quality_metrics(
        _genre_predictions(spark, data_dir), genres.hit_rates
    ).select("id", "role", "genre_id")


def genre_prediction_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test hit rates of the genre model and the most-frequent-genre baseline."""
    return genres.hit_rates(materialize(_genre_predictions(spark, data_dir)))


def predict_vote_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for every movie and log the model and baseline test RMSE."""
    return _log_quality_metrics(
        _rating_predictions(spark, data_dir), ratings.errors
    ).select("id", "role", "predicted")


def rating_prediction_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test RMSE of the rating model and the training-mean baseline."""
    return ratings.errors(_rating_predictions(spark, data_dir))


def movie_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every movie with valid features to one of five audience segments."""
    return segments.segment_movies(read_table(spark, data_dir, "catalog_movies"))


def similar_movies(spark: SparkSession, data_dir: str, places: int = 5) -> DataFrame:
    """Return the ``places`` most similar movies for each movie."""
    return similar.most_similar(*_read_catalog_and_lookup(spark, data_dir), places)
