"""Helpers for persisting intermediate results to shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from pagereel.session import using_settings
from pagereel.storage import Location

Materializer = Callable[[DataFrame], DataFrame]

# Once a table is written, its upstream shuffle files are no longer needed and can be deleted immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def scratch_root(spark: SparkSession) -> Location:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a session that runs in a single process may leave it unset; it then gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        temp_dir = tempfile.mkdtemp(prefix="pagereel-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        checkpoint_dir = f"file://{temp_dir}"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return Location(checkpoint_dir)


def create_work_folder(spark: SparkSession, label: str) -> Location:
    """Create an empty directory under the scratch root."""
    return scratch_root(spark).new_folder(label)


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to a reliable checkpoint, to avoid recomputation or truncate its lineage."""
    scratch_root(df.sparkSession)
    return df.checkpoint()


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame as Parquet under the scratch root and reads it back.

    These tables are much smaller than checkpoints and support column pruning. They are deleted when the
    context exits, so any DataFrame used afterwards must be materialized first.
    """
    table_ids = count()
    with scratch_root(spark).temporary_folder(label) as temp_dir:

        def materialize_as_parquet(df: DataFrame) -> DataFrame:
            path = str(temp_dir / f"table-{next(table_ids)}")
            with using_settings(spark, _SHUFFLE_CLEANUP_CONF):
                df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield materialize_as_parquet
