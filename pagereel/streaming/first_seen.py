"""Streaming jobs that deduplicate by key and write to append-only tables."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagereel.operators.curate import CURATED_FIELDS, IMAGE_PREFIX, curate_records
from pagereel.operators.flatten import flatten_pages
from pagereel.operators.genres import GenreLookup
from pagereel.scratch import materialize
from pagereel.sinks.versioned import VersionedTable
from pagereel.storage import AnyPath
from pagereel.streaming.runner import start, start_versioned_stream


def deduplicate_within_batches(
    stream: DataFrame, keys: list[str], latest_by: Sequence[str] = ()
) -> DataFrame:
    """Keep one row per key in each Arrow batch: the latest by ``latest_by`` if given, otherwise the first.

    Except in aggregations, Spark shuffles every row for a key to the task that holds its state. Deduplicating
    before the shuffle cuts the rows for a hot key, such as a constantly repeated movie, several thousandfold.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = (
                batch.sort_by([(name, "descending") for name in latest_by])
                if latest_by
                else batch
            )
            indexed_keys = pa.table(
                {**{key: batch[key] for key in keys}, "_row": np.arange(batch.num_rows)}
            )
            first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate, stream.schema)


def deduplicate_by_key(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one full row per key, no matter how late duplicates arrive. Only the keys are stored in state."""
    return deduplicate_within_batches(stream, keys).dropDuplicates(keys)


def curate_movies(
    pages: DataFrame,
    genres: DataFrame,
    output: AnyPath,
    progress: AnyPath,
    every: str | None = None,
    image_prefix: str = IMAGE_PREFIX,
) -> StreamingQuery:
    """Curate each movie and append it to a versioned table the first time it appears in a page."""
    table = VersionedTable(pages.sparkSession, output)
    lookup = GenreLookup(genres)

    def commit_batch(records: DataFrame, batch_id: int) -> None:
        table.append(
            curate_records(materialize(records), lookup, image_prefix), batch_id
        )

    new_movies = deduplicate_by_key(flatten_pages(pages).select(CURATED_FIELDS), ["id"])
    return start_versioned_stream(new_movies, table, commit_batch, progress, every)


def drop_repeats(
    listings: DataFrame, output: AnyPath, progress: AnyPath, every: str | None = None
) -> StreamingQuery:
    """Append each movie once per pull to Parquet, dropping duplicates from page drift, refetches and redelivery."""
    valid_listings = listings.filter(F.col("id").isNotNull())
    records = valid_listings.select(
        "pull_id", "id", "listing_id", "fetched_at", "page", "popularity"
    )
    writer = (
        deduplicate_by_key(records, ["pull_id", "id"])
        .writeStream.format("parquet")
        .option("path", str(output))
    )
    return start(listings.sparkSession, writer, progress, every)
