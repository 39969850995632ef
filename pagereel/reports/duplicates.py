"""Duplicate detection for movies in the catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagereel.functions.text import is_non_empty, plain_title
from pagereel.operators.components import connected_components
from pagereel.operators.joins import join_groups
from pagereel.operators.typos import find_one_edit_pairs
from pagereel.scratch import materialize

# Below this length, titles at edit distance 1 are usually different words rather than typos.
MIN_TITLE_LENGTH = 6


def near_duplicate_titles(catalog: DataFrame) -> DataFrame:
    """Find all pairs of normalized titles with the same release date and an edit distance of 1."""
    titles = materialize(
        catalog.filter(is_non_empty(F.col("release_date")))
        .groupBy("release_date", plain_title(F.col("original_title")).alias("title"))
        .agg(F.count("*").alias("movies"), F.min("id").alias("id"))
    ).filter(F.length("title") >= MIN_TITLE_LENGTH)
    pair_columns = [
        F.col(side)[name].alias(f"{name}_{side}")
        for name in ("title", "movies", "id")
        for side in "ab"
    ]
    return find_one_edit_pairs(titles, "release_date", "title", "id").select(
        "a.release_date", *pair_columns
    )


def duplicate_clusters(catalog: DataFrame) -> DataFrame:
    """Assign each movie to a cluster of movies transitively linked by the same poster or the same title and date.

    No movie pairs are generated. Each group of movies sharing a match key is represented by its minimum
    id (``anchor``). Only a movie in two groups adds an edge, between their representatives, so the graph
    stays a small fraction of the catalogue no matter how many movies share a placeholder poster.
    """
    members = materialize(_find_group_representatives(catalog))
    edges = (
        members.filter(F.col("anchor") != F.col("other_anchor"))
        .select("anchor", "other_anchor")
        .distinct()
    )
    components = connected_components(edges.toDF("a", "b")).toDF("anchor", "component")

    representatives = materialize(
        members.groupBy("anchor")
        .agg(F.count("*").alias("members"))
        .join(components, "anchor", "left")
        .withColumn("component", F.coalesce("component", "anchor"))
    )
    clusters = representatives.groupBy("component").agg(
        F.min("anchor").alias("cluster_id"),
        F.sum("members").alias("cluster_size"),
        F.count("*").alias("anchors"),
    )
    representative_clusters = join_groups(
        representatives, clusters, ["component"], "anchors", "anchor"
    )
    movie_clusters = join_groups(
        members, representative_clusters, ["anchor"], "members", "id"
    )
    return (
        catalog.select("id")
        .join(movie_clusters, "id", "left")
        .select(
            "id",
            F.coalesce("cluster_id", "id").alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )


def _find_group_representatives(catalog: DataFrame) -> DataFrame:
    """For each movie sharing a match key, return the min and max representative id of its one or two groups."""
    poster = F.col("poster_path")
    title = F.col("plain_title")
    release_date = F.col("release_date")
    match_keys = F.array(
        F.when(
            is_non_empty(poster),
            F.struct(poster.alias("text"), F.lit("").alias("date")),
        ),
        F.when(
            is_non_empty(title) & is_non_empty(release_date),
            F.struct(title.alias("text"), release_date.alias("date")),
        ),
    )
    normalized = catalog.withColumn("plain_title", plain_title(F.col("original_title")))
    movie_keys = normalized.select("id", F.inline(match_keys)).dropna()
    groups = movie_keys.groupBy("text", "date").agg(
        F.min("id").alias("anchor"), F.count("*").alias("movies")
    )
    memberships = join_groups(
        movie_keys, groups.filter(F.col("movies") > 1), ["text", "date"], "movies", "id"
    )
    return memberships.groupBy("id").agg(
        F.min("anchor").alias("anchor"), F.max("anchor").alias("other_anchor")
    )
