"""A Parquet table that can be overwritten or upserted while it is being read.

Overwriting a Parquet folder deletes it first, so an interrupted job loses the table. Here every write
goes to a new folder, and a small commit file then lists the folders that make up the version.
An interrupted write leaves the previous version intact. Each table supports one writer at a time.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from pagereel.scratch import materialize
from pagereel.session import small_file_scan_conf, using_settings
from pagereel.storage import AnyPath, Location

# Upserts partition a table by ranges of its first key; timestamp ranges are measured in minutes.
KEYS_PER_RANGE = 1 << 17
NUM_KEY_RANGES = 4_096
_KEY_RANGE_COLUMN = "key_range"
_WRITE_CONF = {
    # Stateful streaming disables AQE. Spark then ignores the rebalance hint, and every task writes to every partition.
    "spark.sql.adaptive.enabled": "true",
    # Each partition has per-file overhead regardless of its size, so distribute even small ones across cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
}


class VersionedTable:
    """A versioned Parquet table stored at ``path``.

    ``keys`` are the non-null columns that an upsert matches on; the first must be an integer or a timestamp. Each
    write creates the next version. Writing a ``version`` that is already committed is a no-op.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: AnyPath,
        keys: Sequence[str] = (),
        keys_per_range: int | None = None,
    ):
        self.spark = spark
        self.root = Location(path)
        self.keys = list(keys)
        self.keys_per_range = keys_per_range
        self._commits = self.root / "_commits"

    @property
    def version(self) -> int:
        """The latest committed version, starting at 0, or -1 if there are no commits."""
        stems = (name.removesuffix(".json") for name in self._commits.names())
        return max((int(stem) for stem in stems if stem.isdigit()), default=-1)

    def exists(self) -> bool:
        return self.has_version(0)

    def has_version(self, version: int) -> bool:
        return self._commit_file(version).exists()

    def read(
        self, version: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read a snapshot of one version, by default the latest. Later writes do not affect the result.

        If ``near`` is given, prune the scan to the partitions that may contain its keys.
        """
        commit = self._read_commit(self.version if version is None else version)
        folders = (
            commit["folders"]
            if near is None
            else self._folders_near(commit["folders"], near)
        )
        return self._read_folders(folders, StructType.fromJson(commit["schema"]))

    def folders(self) -> list[str]:
        """Return the paths of the latest version's Parquet folders. There is exactly one after a ``replace``."""
        return [
            str(self.root / folder)
            for folder in self._read_commit(self.version)["folders"]
        ]

    def adopt(self, parquet_path: AnyPath, schema: StructType) -> None:
        """Initialize the table with a copy of existing Parquet data. The source can then be changed or deleted."""
        if self.exists():
            raise FileExistsError(f"There is a table at {self.root} already.")
        self.replace(self.spark.read.schema(schema).parquet(str(parquet_path)))

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Commit a version that replaces the entire table with ``rows``."""
        version = self.version + 1 if version is None else version
        if not self.has_version(version):
            self._commit(version, [self._write(rows, version)], rows.schema)

    def replace_with_notes(self, rows: DataFrame, *audit_cols: str) -> DataFrame:
        """Replace the entire table with ``rows`` and return them as written.

        ``audit_cols`` record how this write changed each row. They are stored in the data files, so reporting
        does not need to join two versions, but are excluded from the table schema.
        """
        version = self.version + 1
        folder = self._write(rows, version)
        self._commit(version, [folder], rows.drop(*audit_cols).schema)
        return self._read_folders([folder], rows.schema)

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Commit a version that appends ``rows`` to the existing data."""
        version = self.version + 1 if version is None else version
        if not self.has_version(version):
            self._commit(
                version,
                [*self._folders_before(version), self._write(rows, version)],
                rows.schema,
            )

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Commit a version that inserts ``rows``, replacing all existing rows with matching keys.

        Only the partitions these keys fall in are read and rewritten, along with any unpartitioned data.
        """
        if not self.keys:
            raise ValueError("An upsert needs the table's keys.")
        version = self.version + 1 if version is None else version
        if self.has_version(version):
            return
        unchanged_folders = set(self._folders_before(version))
        if unchanged_folders:
            rows = materialize(rows)
            affected_folders = self._folders_near(sorted(unchanged_folders), rows)
            unchanged_folders -= set(affected_folders)
            rows = rows.unionByName(
                self._read_folders(affected_folders, rows.schema).join(
                    rows, self.keys, "left_anti"
                )
            )
        self._commit_parts(version, unchanged_folders, rows)

    def replace_parts(self, rows: DataFrame, version: int) -> None:
        """Replace everything ``read(near=rows)`` would return with ``rows``, without reading the existing data."""
        if self.has_version(version):
            return
        unchanged_folders = set(self._folders_before(version))
        if unchanged_folders:
            unchanged_folders -= set(
                self._folders_near(sorted(unchanged_folders), rows)
            )
        self._commit_parts(version, unchanged_folders, rows)

    def obsolete_folders(self, keep_versions: int = 2) -> list[Location]:
        """Return the folders that the latest ``keep_versions`` versions no longer use, for a retention job to delete."""
        if keep_versions < 1:
            raise ValueError("At least the newest version must be kept.")
        folders_by_version = [
            set(self._read_commit(version)["folders"])
            for version in range(self.version + 1)
        ]
        return [
            self.root / folder
            for folder in sorted(
                set().union(*folders_by_version)
                - set().union(*folders_by_version[-keep_versions:])
            )
        ]

    def _part(self, rows: DataFrame) -> Column:
        key = F.col(self.keys[0])
        if rows.schema[self.keys[0]].dataType == TimestampNTZType():
            key = F.unix_date(key.cast("date")).cast("bigint") * 24 * 60
        return F.pmod(
            F.floor(key / (self.keys_per_range or KEYS_PER_RANGE)),
            F.lit(NUM_KEY_RANGES),
        )

    def _folders_near(self, folders: list[str], rows: DataFrame) -> list[str]:
        """Return the folders that are unpartitioned or whose key range covers a key in ``rows``."""
        partition_names = {
            "",
            *(
                f"{_KEY_RANGE_COLUMN}={key_range}"
                for (key_range,) in rows.select(self._part(rows)).distinct().collect()
            ),
        }
        return [
            folder for folder in folders if folder.partition("/")[2] in partition_names
        ]

    def _folders_before(self, version: int) -> list[str]:
        return self._read_commit(version - 1)["folders"] if version else []

    def _read_folders(self, folders: list[str], schema: StructType) -> DataFrame:
        with small_file_scan_conf(self.spark):
            return self.spark.read.schema(schema).parquet(
                *(str(self.root / folder) for folder in folders)
            )

    def _commit_file(self, version: int) -> Location:
        return self._commits / f"{version:012d}.json"

    def _read_commit(self, version: int) -> dict:
        if not self.has_version(version):
            raise FileNotFoundError(
                f"The table at {self.root} has no such version, or none at all."
            )
        return json.loads(self._commit_file(version).read_bytes())

    def _write(self, rows: DataFrame, version: int, *partition_by: str) -> str:
        folder = self.root.new_folder(f"v{version}")
        rows.write.mode("append").partitionBy(*partition_by).parquet(str(folder))
        return folder.name

    def _commit_parts(
        self, version: int, unchanged_folders: set[str], rows: DataFrame
    ) -> None:
        with using_settings(rows.sparkSession, _WRITE_CONF):
            folder = self._write(
                rows.withColumn(_KEY_RANGE_COLUMN, self._part(rows)).hint(
                    "rebalance", _KEY_RANGE_COLUMN
                ),
                version,
                _KEY_RANGE_COLUMN,
            )
        partition_folders = [
            f"{folder}/{name}"
            for name in (self.root / folder).names()
            if name.startswith(_KEY_RANGE_COLUMN)
        ]
        self._commit(
            version, [*sorted(unchanged_folders), *partition_folders], rows.schema
        )

    def _commit(self, version: int, folders: list[str], schema: StructType) -> None:
        if self.has_version(version):
            raise FileExistsError(
                f"Version {version} of {self.root} has been committed by another job."
            )
        self._commits.make_folder()
        self._commit_file(version).write_bytes(
            json.dumps({"folders": folders, "schema": schema.jsonValue()}).encode()
        )
