"""Shared helpers for starting streaming queries and committing each batch to a table exactly once.

Pages may land weeks late and must still be processed, so no job uses a watermark. State therefore grows with
the number of keys and is kept off-heap in Spark's RocksDB state store.

Every job takes an ``output`` directory, a ``progress`` checkpoint directory, and ``every``: a trigger interval
such as ``"5 minutes"``, or None to process all available data and stop. It returns the running query.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pagereel.scratch import materialize
from pagereel.session import using_settings
from pagereel.sinks.files import force_evaluation
from pagereel.sinks.versioned import VersionedTable
from pagereel.storage import AnyPath, Location

_CHECKPOINT = "stream"
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count for progress metrics adds a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def has_checkpoint(progress: AnyPath) -> bool:
    """Return whether ``progress`` contains a streaming checkpoint."""
    return (Location(progress) / _CHECKPOINT).exists()


def start(
    spark: SparkSession, writer: DataStreamWriter, progress: AnyPath, every: str | None
) -> StreamingQuery:
    """Start the query, using the RocksDB state store unless the session configures a provider."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    missing_conf = {
        key: value
        for key, value in _STATE_STORE_CONF.items()
        if spark.conf.get(key, None) is None
    }
    with using_settings(spark, missing_conf):
        return (
            writer.option("checkpointLocation", str(Location(progress) / _CHECKPOINT))
            .trigger(**trigger)
            .start()
        )


def start_versioned_stream(
    stream: DataFrame,
    table: VersionedTable,
    commit_batch: Callable[[DataFrame, int], None],
    progress: AnyPath,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``commit_batch`` to write the updated rows of batch N as table version N."""
    reject_preexisting_table(table, progress)

    def commit_once(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_version(batch_id):
            # The stream stopped between the table and checkpoint commits. Evaluate the batch to update its state.
            force_evaluation(batch_df)
        else:
            commit_batch(batch_df, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(commit_once)
    return start(stream.sparkSession, writer, progress, every)


def start_bucketed_aggregation(
    subtotals: DataFrame,
    table: VersionedTable,
    merge_subtotals: Callable[[DataFrame], DataFrame],
    progress: AnyPath,
    every: str | None,
) -> StreamingQuery:
    """Start a two-stage aggregation: ``merge_subtotals`` combines subtotals grouped by table key and ``bucket``.

    A batch contains only the updated buckets, so all subtotals are stored in a table under ``progress``.
    """
    reject_preexisting_table(table, progress)
    keys = [*table.keys, "bucket"]
    subtotals_table = VersionedTable(
        table.spark, Location(progress) / "subtotals", keys, table.keys_per_range
    )

    def commit_batch(updates: DataFrame, batch_id: int) -> None:
        buckets = materialize(updates)
        if batch_id:
            unchanged = subtotals_table.read(batch_id - 1, near=buckets).join(
                buckets, keys, "left_anti"
            )
            buckets = materialize(buckets.unionByName(unchanged))
        # Both tables share a partitioning. Write the subtotals last: their version marks the batch as committed.
        table.replace_parts(merge_subtotals(buckets), batch_id)
        subtotals_table.replace_parts(buckets, batch_id)

    return start_versioned_stream(
        subtotals, subtotals_table, commit_batch, progress, every
    )


def reject_preexisting_table(table: VersionedTable, progress: AnyPath) -> None:
    """Raise ``FileExistsError`` if the table exists but the stream has no checkpoint."""
    if table.exists() and not has_checkpoint(progress):
        raise FileExistsError(
            f"{table.root} was not written by the stream that {progress} tracks."
        )
