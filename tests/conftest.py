import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyarrow import fs

from pagereel import storage
from pagereel.operators.genres import GenreLookup
from pagereel.session import build_session
from tests import rows
from tests.odd_tables import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def shared_folder(tmp_path_factory) -> Path:
    """Stands for the folder that a cluster names in ``spark.checkpoint.dir``."""
    return tmp_path_factory.mktemp("shared")


@pytest.fixture(scope="session")
def spark(tmp_path_factory, shared_folder):
    settings = {
        # Retry failed tasks once, to mimic task retries on a cluster.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        # On tables this small, the JVM's optimising compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.default.parallelism": "8",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # A DST transition within the data's date range exposes any use of timezone-aware timestamps.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(shared_folder),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("pagereel-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def genres(spark):
    return rows.table(spark, "genres", rows.GENRES)


@pytest.fixture(scope="session")
def lookup(genres):
    return GenreLookup(genres)


@pytest.fixture(scope="session")
def sample_dir(data_root) -> Path:
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> Path:
    return write_tables(
        tmp_path_factory.mktemp("empty"), {"genres": rows.GENRES}, parts=1
    )


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> Path:
    """Parametrize a test over the realistic, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def remote_store(tmp_path, monkeypatch) -> Path:
    """Register ``remote://store`` as a fake remote store and return its local backing directory."""
    backing_dir = rows.write_folder(tmp_path / "remote", {})
    monkeypatch.setitem(
        storage._connections,
        ("remote", "store"),
        (fs.LocalFileSystem(), str(backing_dir)),
    )
    return backing_dir


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture
def stop_at(monkeypatch):
    """``with stop_at(target, "attr"):`` injects and expects a crash before (or ``after``) invocation ``call``."""

    @contextmanager
    def inject_crash(target, attr_name: str, call: int = 1, after: bool = False):
        original = getattr(target, attr_name)
        call_counter = count(1)

        def crash_or_delegate(*args, **kwargs):
            if next(call_counter) == call:
                if after:
                    original(*args, **kwargs)
                raise SimulatedCrash("stopped on purpose")
            return original(*args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(target, attr_name, crash_or_delegate)
            yield

    return inject_crash
