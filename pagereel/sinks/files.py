"""Write, move and copy individually named files in parallel tasks."""

import shutil
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagereel.scratch import materialize
from pagereel.sinks.parquet import read_parquet_folder
from pagereel.sources.files import (
    fingerprint,
    list_files,
    map_files,
    repartition_file_names,
)
from pagereel.storage import AnyPath, Location

MOVED = "moved"
COPIED = "copied"
NAME_TAKEN = "name_taken"


def force_evaluation(df: DataFrame) -> None:
    """Evaluate every row for its side effects and discard the result."""
    df.write.format("noop").mode("append").save()


def write_files_lazily(files_df: DataFrame, root: AnyPath) -> DataFrame:
    """Return each row's ``file_path``. Evaluating the result writes ``body`` to that path under ``root`` as UTF-8.

    Each file is written atomically.
    """
    root = Location(root)
    created_folders = set()

    def write_file(path: str, body: bytes) -> tuple[str]:
        target = root / path
        folder = path.rpartition("/")[0]
        if folder not in created_folders:
            target.parent.make_folder()
            created_folders.add(folder)
        target.write_bytes(body)
        return (path,)

    return map_files(
        files_df.select("file_path", files_df["body"].cast("binary")),
        write_file,
        "file_path string",
        root,
    )


def write_files(files_df: DataFrame, root: AnyPath) -> None:
    """Write all files eagerly; see ``write_files_lazily``."""
    force_evaluation(write_files_lazily(files_df, root))


def move_named_files(
    names_df: DataFrame, source: AnyPath, container: AnyPath
) -> DataFrame:
    """Move the files listed in ``name`` into a container, creating it if needed. Nothing is overwritten.

    Returns each ``name`` with its ``status``:

    * ``moved``: the file was moved from the source folder to the container with a single rename, so an
      interrupted run loses no data and a rerun completes it;
    * ``name_taken``: the container already has a file with that name, so the source file is left in place;
    * ``copied``: the container is in a different store, so the file was copied instead of renamed.
      The source file is retained, because this library never deletes a caller's files. Copies are
      logged under ``_uploads`` in the source folder, and those files are not reread unless they change.
    """
    source, container = Location(source), Location(container)
    container.make_folder()
    if source.store != container.store:
        return _upload(names_df, source, container)

    def move_file(name: str) -> tuple[str, str]:
        return name, _move(source / name, container / name)

    # Materialize the file list first: a retried task must still report the files it already moved.
    pending_df = materialize(repartition_file_names(names_df))
    return materialize(
        map_files(
            pending_df, move_file, "name string, status string", source, container
        )
    )


def _upload(names_df: DataFrame, source: Location, container: Location) -> DataFrame:
    upload_log = source / f"_uploads/{quote(str(container), safe='')}"
    upload_log.make_folder()

    def upload_file(
        name: str, copied_revisions: list[str] | None
    ) -> tuple[str, str, str | None]:
        revision = (source / name).revision()
        if revision in (copied_revisions or ()):
            return name, COPIED, None
        status = _move(source / name, container / name)
        return name, status, revision if status == COPIED else None

    copied_df = read_parquet_folder(
        names_df.sparkSession, upload_log, "name string, revision string"
    )
    pending_df = repartition_file_names(names_df).join(
        copied_df.groupBy("name").agg(F.collect_set("revision")), "name", "left"
    )
    results_df = materialize(
        map_files(
            pending_df,
            upload_file,
            "name string, status string, revision string",
            source,
            container,
        )
    )
    results_df.select("name", "revision").dropna().write.mode("append").parquet(
        str(upload_log)
    )
    return results_df.drop("revision")


def move_folder(
    spark: SparkSession, source: AnyPath, container: AnyPath = "data"
) -> DataFrame:
    """Move the files of a flat folder into a container; see ``move_named_files``."""
    _require_folder(Location(source))
    return move_named_files(list_files(spark, source), source, container)


def hand_over(names_df: DataFrame, source: Location, container: Location) -> None:
    """Move all listed files, and fail if the container has a file with the same name but different content.

    Identical content counts as moved: object stores rename by copying, so an interruption can leave both files.
    A file missing from the source also counts as moved, which makes the operation idempotent.
    """
    container.make_folder()

    def move_file(name: str) -> tuple[str | None]:
        file, target = source / name, container / name
        has_conflict = (
            file.exists()
            and _move(file, target) == NAME_TAKEN
            and fingerprint(target) != fingerprint(file)
        )
        return (name if has_conflict else None,)

    results_df = map_files(
        repartition_file_names(names_df), move_file, "refused string", source, container
    )
    if conflicting_name := results_df.agg(F.min("refused")).first()[0]:
        raise FileExistsError(
            f"{container} already holds another file named {conflicting_name}."
        )


def audit_moves(moves_df: DataFrame, source: AnyPath, container: AnyPath) -> DataFrame:
    """Check reported move results against storage.

    Adds ``bytes`` and ``sha256`` for each file at its current location, and ``source_left``: whether the
    file still exists in the source folder.
    """
    source, container = Location(source), Location(container)

    def audit_file(name: str, status: str) -> tuple:
        current_folder = source if status == NAME_TAKEN else container
        return (
            name,
            status,
            *fingerprint(current_folder / name),
            (source / name).exists(),
        )

    schema = (
        "name string, status string, bytes bigint, sha256 string, source_left boolean"
    )
    return map_files(moves_df, audit_file, schema, source, container)


def copy_folder(
    spark: SparkSession, source: AnyPath, container: AnyPath = "newcontainer"
) -> None:
    """Copy every file of a flat folder, byte for byte, into a container that must not exist yet."""
    source, container = Location(source), Location(container)
    _require_folder(source)
    if container.exists():
        raise FileExistsError(f"The container {container} exists already.")
    container.make_folder()

    def copy_file(name: str) -> tuple[str]:
        _copy_file(source / name, container / name)
        return (name,)

    force_evaluation(
        map_files(
            repartition_file_names(list_files(spark, source)),
            copy_file,
            "name string",
            source,
            container,
        )
    )


def _require_folder(folder: Location) -> None:
    if not folder.exists():
        raise FileNotFoundError(f"There is no folder {folder}.")


def _move(file: Location, target: Location) -> str:
    """Move one file and return its status. Idempotent: repeated calls return the same status."""
    if file.store == target.store:
        if target.exists():
            return NAME_TAKEN if file.exists() else MOVED
        file.rename(target)
        return MOVED
    if target.exists():
        return COPIED if fingerprint(target) == fingerprint(file) else NAME_TAKEN
    _copy_file(file, target)
    return COPIED


def _copy_file(file: Location, target: Location) -> None:
    with file.open() as input_stream, target.drafting() as temp_file, temp_file.create() as output_stream:
        shutil.copyfileobj(input_stream, output_stream)
