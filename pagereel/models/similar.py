"""Exact top-k movie similarity search, in time linear in the catalogue size.

A movie's features (the ``trait`` column) fall into three facets:

* text: each title, each title word, and each sentence and word of the overview;
* genre: the full genre set, and each individual genre;
* language: the original language.

A feature found in n of N movies has an IDF weight of ln(1 + N/n) times the boost for its kind. The similarity
of two movies is the sum of the highest shared feature weight in each facet, which measures their shared
information content (after Resnik, IJCAI 1995). Ties go to the more popular movie.

This definition requires neither an all-pairs comparison nor a candidate limit. A *profile* combines at most one
feature per facet, and its weight is a lower bound on the similarity of any two movies that share it. This
gives two exact pruning rules for a top-k search:

* A movie outside a profile's top k + 1 cannot reach any movie's top k through that profile. Only each
  profile's top movies (``leaders``) are therefore candidates, however many movies share it.
* A profile shared by more than k movies gives each of them k matches on its own. Those movies can
  therefore skip all of their lower-weight profiles.

A movie's *context* is its genre set together with its language. Features, contexts and profiles are
identified by 64-bit hashes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagereel.functions.text import is_non_empty, names_where, words
from pagereel.operators.genres import GenreLookup
from pagereel.operators.joins import ROWS_PER_SALT, salted_join_groups, join_groups
from pagereel.operators.ranking import top_n_per_group
from pagereel.operators.search import popularity_order
from pagereel.scratch import materialize
from pagereel.session import get_shuffle_partitions

FACETS = ("text", "genre", "language")
# Maps each feature kind to its (facet, boost).
FEATURE_KINDS = {
    "title": ("text", 3.0),
    "overview sentence": ("text", 2.0),
    "title word": ("text", 1.25),
    "overview word": ("text", 1.0),
    "all genres": ("genre", 1.0),
    "genre": ("genre", 1.0),
    "language": ("language", 0.5),
}

# Sets of feature kinds are encoded as bitmasks.
_KIND_BITS = {kind: 1 << index for index, kind in enumerate(FEATURE_KINDS)}
_POPULARITY_ORDER = ["unpopularity", "id"]


def most_similar(catalog: DataFrame, lookup: GenreLookup, places: int = 5) -> DataFrame:
    """Return top matches as ``id``, ``place``, ``similar_id``, ``similarity`` and ``shared`` (feature kinds scored).

    A movie has fewer than ``places`` rows only if too few other movies share a feature with it.
    """
    language = F.lower(F.trim("original_language"))
    movies = materialize(
        lookup.with_genres(catalog).select(
            "id",
            "genres",
            popularity_order()[0].alias("unpopularity"),
            language.alias("language"),
            F.xxhash64("genres", F.size("genres"), language).alias("context"),
            F.transform(
                F.array_compact(F.array("original_title", "title")), words
            ).alias("titles"),
            F.transform(F.split("overview", "[.!?。]"), words).alias("sentences"),
        )
    )
    num_movies = movies.count()
    text_features = materialize(_text_features(movies, num_movies, places))
    combinations = salted_join_groups(_context_combinations(movies, num_movies))

    queries = _build_profiles(text_features, combinations).filter(
        F.col("similarity") >= F.col("sufficient")
    )
    salt = F.pmod(F.xxhash64("id"), "salts").alias("salt")
    queries = queries.select("id", "profile", salt, "similarity", "kinds")
    candidates = _top_movies_per_profile(
        text_features, combinations, places
    ).withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1)))
    return _top_matches_per_movie(queries.join(candidates, ["profile", "salt"]), places)


def _explode_features(df: DataFrame, values_by_kind: dict[str, Column]) -> DataFrame:
    """Explode each kind's string array into one row per feature, with ``trait``, ``kinds`` and ``boost``.

    Every input row also gets a sentinel feature with boost 0, which lets a profile omit this facet.
    """

    def build_kind_struct(bit: int, boost: float, texts: Column) -> Column:
        return F.struct(
            F.lit(bit).alias("kinds"),
            F.lit(boost).alias("boost"),
            F.array_distinct(texts).alias("texts"),
        )

    kinds = [
        build_kind_struct(_KIND_BITS[kind], FEATURE_KINDS[kind][1], texts)
        for kind, texts in values_by_kind.items()
    ]
    return (
        df.select(
            "*", F.inline(F.array(build_kind_struct(0, 0.0, F.lit(["none"])), *kinds))
        )
        .withColumn("text", F.explode("texts"))
        .filter(is_non_empty(F.col("text")))
        .withColumn("trait", F.xxhash64("kinds", "text"))
    )


def _idf_weight(num_movies: int) -> Column:
    return F.col("boost") * F.log1p(num_movies / F.col("holders"))


def _text_features(movies: DataFrame, num_movies: int, places: int) -> DataFrame:
    """Return each movie's shared text features with their document frequency (``holders``) and ``weight``.

    ``sufficient`` is the movie's pruning threshold: the top weight of a feature that alone gives ``places`` matches.
    """

    def join_words(column: str) -> Column:
        return F.transform(column, lambda tokens: F.array_join(tokens, " "))

    values_by_kind = {
        "title": join_words("titles"),
        "overview sentence": join_words("sentences"),
        "title word": F.flatten("titles"),
        "overview word": F.flatten("sentences"),
    }
    features = _explode_features(movies, values_by_kind).select(
        *_POPULARITY_ORDER, "context", "trait", "kinds", "boost"
    )
    shared_features = (
        features.groupBy("trait", "kinds", "boost")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
        .select("trait", "kinds", "holders", _idf_weight(num_movies).alias("weight"))
    )
    return (
        join_groups(
            features.drop("kinds", "boost"), shared_features, ["trait"], "holders", "id"
        )
        # Each row fans out into several profiles, so fix the partition count to stop AQE from coalescing.
        .repartition(get_shuffle_partitions(movies.sparkSession), "id").withColumn(
            "sufficient", _max_weight("weight", among=F.col("holders") > places)
        )
    )


def _max_weight(weight_col: str, among: Column) -> Column:
    """Return each movie's maximum weight over the rows matching ``among``, or 0 if none match."""
    return F.max(F.when(among, F.col(weight_col)).otherwise(0.0)).over(
        Window.partitionBy("id")
    )


def _context_combinations(movies: DataFrame, num_movies: int) -> DataFrame:
    """Return every combination of at most one genre feature and at most one language per ``context``."""
    contexts = materialize(movies.groupBy("context", "genres", "language").count())

    def build_facet(name: str, values_by_kind: dict[str, Column]) -> DataFrame:
        features = _explode_features(contexts, values_by_kind)
        with_counts = features.join(
            features.groupBy("trait").agg(F.sum("count").alias("holders")), "trait"
        )
        stats = _idf_weight(num_movies).alias("weight"), (
            F.col("holders") / num_movies
        ).alias("share")
        return with_counts.select(
            "context", F.struct("trait", "kinds", *stats).alias(name)
        )

    genres = F.col("genres").cast("array<string>")
    genre_features = build_facet(
        "genre", {"all genres": F.array(F.array_join(genres, " ")), "genre": genres}
    )
    return genre_features.join(
        build_facet("language", {"language": F.array("language")}), "context"
    )


def _build_profiles(text_features: DataFrame, combinations: DataFrame) -> DataFrame:
    """Join text features to their context's combinations and derive ``profile``, ``similarity`` and ``kinds``.

    ``salts`` is the number of salt buckets, based on the profile's expected size assuming independent features.
    The estimate avoids counting profiles and affects only partition balance.
    """
    expected_movies = F.col("holders") * F.col("genre.share") * F.col("language.share")
    profile_cols = {
        "salts": F.floor(expected_movies / ROWS_PER_SALT) + 1,
        "profile": F.xxhash64("trait", "genre.trait", "language.trait"),
        "similarity": F.col("weight")
        + F.col("genre.weight")
        + F.col("language.weight"),
        "kinds": F.col("kinds") + F.col("genre.kinds") + F.col("language.kinds"),
    }
    return (
        text_features.join(combinations, "context")
        .withColumns(profile_cols)
        .filter(F.col("similarity") > 0)
    )


def _top_movies_per_profile(
    text_features: DataFrame, combinations: DataFrame, places: int
) -> DataFrame:
    """Return the most popular movies (``leaders``) for each ``profile`` shared by multiple movies.

    Movies with the same text feature and context have the same profiles, so only the top ``places + 1`` of them
    can qualify. The rest are filtered out before the join fans out.
    """
    candidates = top_n_per_group(
        text_features, ["trait", "context"], _POPULARITY_ORDER, places + 1
    )
    return (
        top_n_per_group(
            _build_profiles(candidates, combinations),
            ["profile"],
            _POPULARITY_ORDER,
            places + 1,
        )
        .groupBy("profile", "salts")
        .agg(F.collect_list(F.struct(*_POPULARITY_ORDER)).alias("leaders"))
        .filter(F.size("leaders") > 1)
    )


def _top_matches_per_movie(profile_matches: DataFrame, places: int) -> DataFrame:
    """Deduplicate the candidates from each movie's profiles and return its top ``places`` matches."""
    candidates = (
        profile_matches.withColumn(
            "sufficient", _max_weight("similarity", among=F.size("leaders") > places)
        )
        .filter(F.col("similarity") >= F.col("sufficient"))
        .select(
            "id",
            "similarity",
            "kinds",
            F.inline("leaders").alias("unpopularity", "similar_id"),
        )
        .filter(F.col("similar_id") != F.col("id"))
    )
    deduplicated = top_n_per_group(
        candidates, ["id", "similar_id"], [F.desc("similarity"), "kinds"], places=1
    )
    top_matches = top_n_per_group(
        deduplicated,
        ["id"],
        [F.desc("similarity"), "unpopularity", "similar_id"],
        places,
    )
    shared_kinds = names_where(
        {kind: F.col("kinds").bitwiseAND(bit) > 0 for kind, bit in _KIND_BITS.items()}
    )
    return top_matches.select(
        "id", "place", "similar_id", "similarity", shared_kinds.alias("shared")
    )
