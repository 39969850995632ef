"""Registry of named streaming jobs that read the tables in a data directory."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from pagereel.sources.tables import read_table, stream_table
from pagereel.storage import AnyPath
from pagereel.streaming import first_seen, monitoring, movies

# Job name -> (function, input tables). The genre lookup is read once; all other inputs are streamed.
STREAMS = {
    "curate_movies": (first_seen.curate_movies, ["movie_pages", "genres"]),
    "drop_repeats": (first_seen.drop_repeats, ["movie_listings"]),
    "upsert_latest": (movies.upsert_latest, ["movie_pages"]),
    "genre_counts": (movies.genre_counts, ["movie_listings", "genres"]),
    "listing_spells": (movies.listing_spells, ["movie_listings"]),
    "hourly_quality": (monitoring.hourly_quality, ["movie_listings"]),
    "pull_progress": (monitoring.pull_progress, ["movie_pages"]),
    "overdue_pulls": (monitoring.overdue_pulls, ["pull_runs", "movie_pages"]),
}


def start_stream(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: AnyPath,
    progress: AnyPath,
    every: str | None = None,
) -> StreamingQuery:
    """Start the named job, resuming from the checkpoint in ``progress`` if there is one."""
    job, tables = STREAMS[name]
    inputs = [
        (read_table if table == "genres" else stream_table)(spark, data_dir, table)
        for table in tables
    ]
    return job(*inputs, output=output, progress=progress, every=every)
