"""Ridge regression that predicts ratings from metadata for movies with too few votes."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagereel.functions.dates import parse_date
from pagereel.functions.numbers import is_valid_popularity, is_valid_rating
from pagereel.functions.text import is_non_empty, names_where
from pagereel.models.holdout import TEST, TRAIN, role
from pagereel.scratch import materialize

MIN_VOTES = 5
# L2 penalty: shrinks each coefficient toward zero as much as this many average-rated movies would.
RIDGE_PENALTY = 3.0


def _categorical_feature(name: str, value: Column) -> Column:
    return F.concat_ws(" ", F.lit(name), value.cast("string"))


def _categorical_features() -> Column:
    """Return the movie's genres, language, decade and flags as an array of feature tokens."""
    flags = {
        "adult": F.col("adult"),
        "video": F.col("video"),
        "translated": F.col("title") != F.col("original_title"),
        "has popularity": is_valid_popularity(F.col("popularity")),
        **{
            f"has {name}": is_non_empty(F.col(name))
            for name in ("overview", "poster_path", "backdrop_path")
        },
    }
    genres = F.transform(
        F.coalesce("genre_ids", F.array()),
        lambda genre_id: _categorical_feature("genre", genre_id),
    )
    decade = F.floor(F.year(parse_date(F.col("release_date"))) / 10)
    language_and_decade = F.array(
        _categorical_feature("language", F.col("original_language")),
        _categorical_feature("decade", decade),
    )
    return F.array_distinct(F.concat(names_where(flags), genres, language_and_decade))


def predict_ratings(catalog: DataFrame) -> DataFrame:
    """Return each movie's ``role``, actual ``vote_average`` and ``predicted`` rating, clipped to [0, 10]."""
    popularity = F.col("popularity")
    movies = catalog.select(
        "id",
        role(
            (F.col("vote_count") >= MIN_VOTES) & is_valid_rating(F.col("vote_average")),
            "unrated",
        ).alias("role"),
        "vote_average",
        _categorical_features().alias("traits"),
        F.when(is_valid_popularity(popularity), F.log1p(popularity))
        .otherwise(0.0)
        .alias("log_popularity"),
    )
    # Materialise the training set so that building the vocabulary and fitting share one catalogue scan.
    train_df = materialize(
        movies.filter(F.col("role") == TRAIN).select(
            "vote_average", "traits", "log_popularity"
        )
    )
    if train_df.isEmpty():
        return movies.select(
            "id", "role", "vote_average", F.lit(None).cast("double").alias("predicted")
        )
    clipped = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(10.0))
    return (
        _fit(train_df)
        .transform(movies)
        .select("id", "role", "vote_average", clipped.alias("predicted"))
    )


def _fit(train_df: DataFrame) -> PipelineModel:
    """Fit the pipeline on ``log_popularity`` and all categorical features, with no vocabulary size limit."""
    vocabulary = sorted(
        token for (token,) in train_df.select(F.explode("traits")).distinct().collect()
    )
    encoder = CountVectorizerModel.from_vocabulary(vocabulary, "traits", "encoded")
    assembler = VectorAssembler(
        inputCols=["encoded", "log_popularity"], outputCol="features"
    )
    regression = LinearRegression(
        labelCol="vote_average",
        solver="l-bfgs",
        standardization=False,
        regParam=RIDGE_PENALTY / train_df.count(),
    )
    return Pipeline(stages=[encoder, assembler, regression]).fit(train_df)


def errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the test RMSE of the model and the training-mean baseline."""
    train_mean = (
        predictions.filter(F.col("role") == TRAIN).agg(F.avg("vote_average")).scalar()
    )

    def rmse(prediction_col: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col(prediction_col) - F.col("vote_average"), 2)))

    test_df = predictions.filter(F.col("role") == TEST).withColumn(
        "train_mean", train_mean
    )
    return test_df.agg(
        F.count("*").alias("test_movies"),
        rmse("predicted").alias("rmse"),
        rmse("train_mean").alias("baseline_rmse"),
    )
