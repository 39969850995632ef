"""Test that jobs with side effects are idempotent when every task fails once after completing its work."""

import hashlib
from datetime import datetime

import pytest
from pyspark import TaskContext

from pagereel.plans import daily
from pagereel.scratch import materialize, scratch_root, create_work_folder
from pagereel.sinks import files
from pagereel.sources.files import map_files
from tests.compare import normalize_rows
from tests.rows import movie, read_folder, table, write_folder

FILES = {f"{i}.json": b"%d" % i for i in range(40)}


@pytest.fixture
def lose_tasks(monkeypatch, tmp_path):
    """Yield a function that makes every file write, move or copy task fail at the end of its first attempt."""
    failure_marker_dir = write_folder(tmp_path / "losses", {})

    def fail_first_attempt(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0:
            (failure_marker_dir / str(task_context.taskAttemptId())).touch()
            raise RuntimeError("executor lost on purpose")

    def map_files_with_failure(*args):
        result_df = map_files(*args)
        return result_df.mapInArrow(fail_first_attempt, result_df.schema)

    yield lambda: monkeypatch.setattr(files, "map_files", map_files_with_failure)
    assert read_folder(failure_marker_dir)


def test_move_audit_includes_files_moved_by_failed_attempts(
    spark, tmp_path, lose_tasks
):
    source = write_folder(tmp_path / "source", FILES)
    container = write_folder(tmp_path / "data", {"7.json": "other"})
    lose_tasks()

    audit_df = files.audit_moves(
        files.move_folder(spark, source, container), source, container
    )

    assert normalize_rows(
        audit_df.select("name", "status", "sha256")
    ) == normalize_rows(
        (
            name,
            "name_taken" if name == "7.json" else "moved",
            hashlib.sha256(body).hexdigest(),
        )
        for name, body in FILES.items()
    )
    assert (read_folder(source), read_folder(container)) == (
        {"7.json": b"7"},
        FILES | {"7.json": b"other"},
    )


def test_copy_is_idempotent_under_task_retries(spark, tmp_path, lose_tasks):
    lose_tasks()
    files.copy_folder(
        spark, write_folder(tmp_path / "source", FILES), tmp_path / "copy"
    )
    assert read_folder(tmp_path / "copy") == FILES


def test_daily_run_is_idempotent_under_task_retries(spark, tmp_path, lose_tasks):
    catalog_df = table(
        spark, "catalog_movies", [movie(movie_id) for movie_id in range(90)]
    )

    def run_daily(base_dir):
        published_df = daily.daily_run(
            spark, catalog_df, base_dir, datetime(2024, 3, 1, 23, 40)
        )
        return (
            normalize_rows(published_df),
            read_folder(base_dir / "data"),
            read_folder(base_dir / "raw/movie"),
        )

    expected = run_daily(tmp_path / "undisturbed")
    lose_tasks()
    assert run_daily(tmp_path / "disturbed") == expected


def test_intermediate_results_use_session_checkpoint_dir(spark, shared_folder):
    existing_checkpoints = set(shared_folder.glob("*/rdd-*"))
    df = materialize(spark.range(3))

    assert set(shared_folder.glob("*/rdd-*")) - existing_checkpoints and df.count() == 3
    assert (
        scratch_root(spark).path
        == create_work_folder(spark, "job").parent.path
        == str(shared_folder)
    )


def test_scratch_root_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(spark)
