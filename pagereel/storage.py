"""File-level operations on shared storage that Spark's readers and writers do not support.

Spark cannot name an output file or move a file. ``Location`` does both through Arrow's file systems
(local mounts, HDFS, S3, GCS, Azure) and can be used inside tasks. For Azure and S3 it uses the credentials
and endpoints in the session's Hadoop configuration, falling back to those in the environment.
"""

from __future__ import annotations

import copy
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

_URI = re.compile(
    r"(?P<scheme>[a-zA-Z][\w+.-]*):(?://(?P<authority>[^/]*))?(?P<path>/.*)?", re.DOTALL
)
_AZURE = ("abfs", "abfss", "wasb", "wasbs")
_S3 = ("s3", "s3a")
# Maps Arrow's S3 options to the corresponding Hadoop settings under ``fs.s3a``.
_S3_SETTINGS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "region": "endpoint.region",
    "endpoint_override": "endpoint",
}
_PARTIAL_SUFFIX = ".partial"

_connections: dict[tuple, tuple[fs.FileSystem, str]] = {}


def _connect(
    scheme: str, authority: str, options: dict[str, str]
) -> tuple[fs.FileSystem, str]:
    """Return a store's file system and root path, caching remote connections."""
    if scheme == "file":
        return fs.LocalFileSystem(), ""
    cache_key = scheme, authority, *options.items()
    if cache_key not in _connections:
        if scheme in _AZURE:
            filesystem = fs.AzureFileSystem(**options)
            root = authority.partition("@")[0]
        elif options:
            filesystem = fs.S3FileSystem(**options)
            root = authority
        else:
            filesystem, root = fs.FileSystem.from_uri(
                f"{'s3' if scheme in _S3 else scheme}://{authority}/"
            )
        _connections[cache_key] = filesystem, root.rstrip("/")
    return _connections[cache_key]


def _hadoop_configuration():
    """Return the Hadoop configuration used by the session's readers, including ``spark.conf.set`` overrides."""
    return SparkSession.active()._jsparkSession.sessionState().newHadoopConf()


def _store_options(scheme: str, authority: str) -> dict[str, str]:
    """Translate the session's connection settings for a store into Arrow file system options."""
    if scheme not in _AZURE + _S3:
        return {}
    get_conf = _hadoop_configuration().get
    if scheme in _AZURE:
        container, _, host = authority.partition("@")
        options = {
            "account_name": host.partition(".")[0],
            "account_key": (
                key := get_conf(f"fs.azure.account.key.{host}")
                or get_conf("fs.azure.account.key")
            ),
            "sas_token": not key
            and (
                get_conf(f"fs.azure.sas.{container}.{host}")
                or get_conf(f"fs.azure.sas.fixed.token.{host}")
            ),
        }
    else:
        options = {
            option: get_conf(f"fs.s3a.bucket.{authority}.{name}")
            or get_conf(f"fs.s3a.{name}")
            for option, name in _S3_SETTINGS.items()
        }
    return {option: value for option, value in options.items() if value}


def _qualify_path(path: str) -> str:
    """Resolve a path without a scheme against the cluster's default file system, as Spark would."""
    spark = SparkSession.active()
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


class Location:
    """A fully qualified file or directory path, valid on every node. ``str()`` returns the URI to pass to Spark."""

    def __init__(self, path: AnyPath):
        uri_match = _URI.fullmatch(str(path)) or _URI.fullmatch(
            _qualify_path(str(path))
        )
        self.store = uri_match["scheme"], uri_match["authority"] or ""
        self.path = (uri_match["path"] or "").rstrip("/")
        self._options = (
            path._options if isinstance(path, Location) else _store_options(*self.store)
        )

    def __str__(self) -> str:
        return "{}://{}{}".format(*self.store, self.path)

    def __repr__(self) -> str:
        return f"Location({str(self)!r})"

    def __truediv__(self, relative_path: str) -> Location:
        if {"", ".", ".."} & set(relative_path.split("/")):
            raise ValueError(f"{relative_path!r} does not name something inside {self}")
        return self._in_same_store(f"{self.path}/{relative_path}")

    def _in_same_store(self, path: str) -> Location:
        location = copy.copy(self)
        location.path = path
        return location

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return self._in_same_store(self.path.rpartition("/")[0])

    @property
    def is_mounted(self) -> bool:
        """Whether ``path`` is accessible through the local file system."""
        return self.store[0] == "file"

    def _resolve(self) -> tuple[fs.FileSystem, str]:
        filesystem, root = _connect(*self.store, self._options)
        return filesystem, root + self.path

    def _info(self) -> fs.FileInfo:
        filesystem, path = self._resolve()
        return filesystem.get_file_info(path)

    def exists(self) -> bool:
        return self._info().type != fs.FileType.NotFound

    def size(self) -> int:
        """Return the file size in bytes, or 0 if this is not a file."""
        return self._info().size or 0

    def revision(self) -> str:
        """Return the file's size and modification time, to detect changes without reading it."""
        info = self._info()
        return f"{info.size} {info.mtime_ns}"

    def make_folder(self) -> None:
        filesystem, path = self._resolve()
        filesystem.create_dir(path, recursive=True)

    def names(self) -> list[str]:
        """List sorted entry names, excluding temp files; empty if missing. Use Spark to list large directories."""
        filesystem, path = self._resolve()
        entries = (
            info.base_name
            for info in filesystem.get_file_info(
                fs.FileSelector(path, allow_not_found=True)
            )
        )
        return sorted(name for name in entries if not name.endswith(_PARTIAL_SUFFIX))

    def open(self) -> pa.NativeFile:
        filesystem, path = self._resolve()
        return filesystem.open_input_file(path)

    def read_bytes(self) -> bytes:
        with self.open() as source:
            return source.read()

    @contextmanager
    def drafting(self) -> Iterator[Location]:
        """Yield a hidden temp file path in the same directory, renamed to this file only if the block succeeds."""
        temp_file = self.parent / f".{uuid.uuid4().hex}{_PARTIAL_SUFFIX}"
        try:
            yield temp_file
            temp_file.rename(self)
        except BaseException:
            if temp_file.exists():
                filesystem, path = temp_file._resolve()
                filesystem.delete_file(path)
            raise

    def create(self) -> pa.NativeFile:
        filesystem, path = self._resolve()
        return filesystem.open_output_stream(path, compression=None)

    def write_bytes(self, content: bytes) -> None:
        """Write the file atomically, so readers never see partial content."""
        with self.drafting() as temp_file, temp_file.create() as target:
            target.write(content)

    def rename(self, target: Location) -> None:
        """Rename the file within the same store, overwriting any existing file at ``target``."""
        if target.store != self.store:
            raise ValueError(f"{self} and {target} are in different stores")
        filesystem, path = self._resolve()
        filesystem.move(path, target._resolve()[1])

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[Location]:
        """Yield a new, uniquely named subdirectory and delete it on exit."""
        temp_dir = self.new_folder(prefix)
        try:
            yield temp_dir
        finally:
            filesystem, path = temp_dir._resolve()
            filesystem.delete_dir(path)

    def new_folder(self, prefix: str) -> Location:
        """Create and return a uniquely named subdirectory."""
        subdir = self / f"{prefix}-{uuid.uuid4().hex[:12]}"
        subdir.make_folder()
        return subdir


AnyPath = str | os.PathLike | Location
