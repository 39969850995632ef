"""Naive Bayes genre classification from the words in a movie's titles and overview.

The model has one row per word in the training set, so it grows with the data and is never collected to the
driver. Word counts are smoothed toward the overall genre distribution, so rare words, including most title
words, stay neutral instead of favouring the largest or smallest genre.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagereel.functions.text import words
from pagereel.models.holdout import TEST, TRAIN, role
from pagereel.operators.genres import GenreLookup
from pagereel.operators.joins import salted_join_groups, join_groups
from pagereel.scratch import materialize

# Pseudocount added to each word, split according to the overall genre distribution.
SMOOTHING = 30
MIN_TEST_OVERVIEW = 50
# Sentinel token added to every movie; its counts give the class priors.
_ALL_MOVIES_TOKEN = ""
# Store weights as fixed-point integers so that their sums do not depend on row order.
_WEIGHT_SCALE = 1_000_000


def predict_genres(catalog: DataFrame, lookup: GenreLookup) -> DataFrame:
    """Return each movie's ``role``, predicted ``genre_id``, actual ``genres`` and ``overview_length``."""
    distinct_words = F.array_distinct(
        words(F.concat_ws(" ", "overview", "original_title", "title"))
    )
    movies = materialize(
        lookup.with_genres(catalog).select(
            "id",
            role(F.size("genres") > 0, "unlabelled").alias("role"),
            "genres",
            F.length("overview").alias("overview_length"),
            F.array_append(distinct_words, _ALL_MOVIES_TOKEN).alias("words"),
        )
    )
    train_labels = F.when(F.col("role") == TRAIN, F.col("genres")).alias("taught")
    movie_words = movies.select("id", train_labels, F.explode("words").alias("word"))
    predictions = (
        join_groups(
            movie_words.select("id", "word"),
            _word_weights(movie_words),
            ["word"],
            "movies",
            "id",
        )
        .repartition("id")
        .select("id", F.inline("weights"))
        .groupBy("id", "genre_id")
        .agg(F.sum("weight").alias("score"))
        .groupBy("id")
        .agg(
            F.min_by("genre_id", F.struct(-F.col("score"), "genre_id")).alias(
                "genre_id"
            )
        )
    )
    return movies.drop("words").join(predictions, "id", "left")


def _word_weights(movie_words: DataFrame) -> DataFrame:
    """Return each training ``word`` with its approximate document frequency (``movies``) and ``weights``.

    Weights are the word's log-likelihoods for the genres it occurs in, relative to the genres it does not.
    """
    word_genres = movie_words.select(
        "word", F.explode_outer("taught").alias("genre_id")
    )
    counts = materialize(word_genres.groupBy("word", "genre_id").count())
    share = F.sum("count") / F.sum(F.sum("count")).over(Window.partitionBy(F.lit(0)))
    genre_shares = counts.dropna().groupBy("genre_id").agg(share.alias("share"))
    log_ratio = F.log1p(F.col("count") / (SMOOTHING * F.col("share")))
    weight = (
        F.when(F.col("word") == _ALL_MOVIES_TOKEN, F.log("count")).otherwise(log_ratio)
        * _WEIGHT_SCALE
    ).cast("bigint")
    genre_weight = F.when(
        F.isnotnull("genre_id"), F.struct("genre_id", weight.alias("weight"))
    )
    return (
        counts.join(salted_join_groups(genre_shares), "genre_id", "left")
        .groupBy("word")
        .agg(
            F.sum("count").alias("movies"),
            F.collect_list(genre_weight).alias("weights"),
        )
        .filter(F.size("weights") > 0)
    )


def hit_rates(predictions: DataFrame) -> DataFrame:
    """Return one row with the test hit rates of the model and of the most frequent training genre.

    A hit matches any of the movie's genres. Short overviews are excluded, as a title alone has little signal.
    """
    train_genres = predictions.filter(F.col("role") == TRAIN).select(
        F.explode("genres").alias("genre")
    )
    baseline_genre = train_genres.agg(F.mode("genre", deterministic=True)).scalar()
    test_df = predictions.filter(
        (F.col("role") == TEST) & (F.col("overview_length") >= MIN_TEST_OVERVIEW)
    )
    return test_df.withColumn("commonest", baseline_genre).agg(
        F.count("*").alias("test_movies"),
        F.avg(F.array_contains("genres", F.col("genre_id")).cast("int")).alias(
            "hit_rate"
        ),
        F.avg(F.array_contains("genres", F.col("commonest")).cast("int")).alias(
            "baseline_hit_rate"
        ),
    )
