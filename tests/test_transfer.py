"""Tests for moving and copying files between folders."""

import pytest
from pyarrow import fs

from pagereel import storage
from pagereel.session import using_settings
from pagereel.sinks import files as file_sinks
from pagereel.sinks.files import (
    copy_folder,
    hand_over,
    move_folder,
    move_named_files,
    write_files,
)
from pagereel.sources.files import list_files
from pagereel.storage import Location
from tests.rows import read_folder, write_folder

FILES = {
    "a.json": b'{"page": 1}',
    "zero.json": b"",
    "twin.json": b'{"page": 1}',
    "raw.gz": b"\x00\xff\r\n",
}


def test_list_files_does_not_pass_file_names_through_python_driver(
    spark, tmp_path, monkeypatch
):
    names = [
        f"listed-{suffix}.json"
        for suffix in ("a b", "a+b", "100%", "%2B", "%41", "#?&=", "[1]", "two\nlines")
    ]
    source = write_folder(
        tmp_path / "source", {name: b"x" * (i % 2) for i, name in enumerate(names)}
    )
    client = spark.sparkContext._gateway._gateway_client
    responses = []
    original_send_command = client.send_command

    def spy_send_command(*args, **kwargs):
        responses.append(response := original_send_command(*args, **kwargs))
        return response

    with monkeypatch.context() as patch:
        patch.setattr(client, "send_command", spy_send_command)
        files_df = list_files(spark, source)

    assert responses and not any("listed-" in response for response in responses)
    assert sorted(row.name for row in files_df.collect()) == sorted(names)


def test_move_creates_destination_and_empties_source(spark, tmp_path):
    source = write_folder(tmp_path / "source", FILES)
    assert dict(
        move_folder(spark, source, tmp_path / "data").collect()
    ) == dict.fromkeys(FILES, "moved")
    assert (read_folder(source), read_folder(tmp_path / "data")) == ({}, FILES)


def test_move_skips_existing_files_even_with_identical_content(spark, tmp_path):
    source = write_folder(tmp_path / "source", FILES)
    destination = write_folder(
        tmp_path / "data", {"a.json": b"other", "zero.json": b""}
    )

    statuses = dict(move_folder(spark, source, destination).collect())

    assert statuses == {
        "a.json": "name_taken",
        "zero.json": "name_taken",
        "twin.json": "moved",
        "raw.gz": "moved",
    }
    assert read_folder(source) == {"a.json": FILES["a.json"], "zero.json": b""}
    assert read_folder(destination) == FILES | {"a.json": b"other"}


def test_move_is_idempotent_and_resumes_after_interruption(spark, tmp_path):
    source = write_folder(tmp_path / "source", FILES)
    destination = tmp_path / "data"
    first_batch_df = spark.createDataFrame([("a.json",)], "name string")

    for _ in range(2):
        assert move_named_files(first_batch_df, source, destination).collect() == [
            ("a.json", "moved")
        ]
    move_folder(spark, source, destination)

    assert (read_folder(source), read_folder(destination)) == ({}, FILES)


def test_hand_over_tolerates_duplicate_file_from_interrupted_rename(spark, tmp_path):
    source = Location(write_folder(tmp_path / "source", FILES))
    destination = Location(write_folder(tmp_path / "data", {"a.json": FILES["a.json"]}))
    hand_over(list_files(spark, source), source, destination)
    assert read_folder(tmp_path / "data") == FILES


def test_cross_store_upload_copies_files_and_preserves_source(
    spark, tmp_path, remote_store
):
    source = write_folder(tmp_path / "source", FILES)
    write_folder(remote_store / "data", {"a.json": b"other"})

    for _ in range(2):
        statuses = dict(move_folder(spark, source, "remote://store/data").collect())
        assert statuses == dict.fromkeys(FILES, "copied") | {"a.json": "name_taken"}

    assert (read_folder(source), read_folder(remote_store / "data")) == (
        FILES,
        FILES | {"a.json": b"other"},
    )


def test_repeated_cross_store_upload_reads_only_new_and_changed_files(
    spark, tmp_path, remote_store, monkeypatch
):
    source = write_folder(tmp_path / "source", FILES)
    move_folder(spark, source, "remote://store/data")
    write_folder(source, {"new.json": b"{}", "twin.json": b"changed"})

    monkeypatch.setattr(file_sinks, "_move", lambda *_: "read")
    statuses = dict(move_folder(spark, source, "remote://store/data").collect())

    assert statuses == dict.fromkeys(FILES, "copied") | {
        "new.json": "read",
        "twin.json": "read",
    }


# The accounts and keys are fake, and no network requests are made.
@pytest.mark.parametrize(
    "uri, settings, client, options",
    [
        (
            "wasbs://box@films.blob.example/page.json",
            {"fs.azure.account.key.films.blob.example": "made-up"},
            "AzureFileSystem",
            {"account_name": "films", "account_key": "made-up"},
        ),
        (
            "s3a://box/page.json",
            {
                "fs.s3a.access.key": "any",
                "fs.s3a.bucket.box.access.key": "own",
                "fs.s3a.secret.key": "made-up",
            },
            "S3FileSystem",
            {"access_key": "own", "secret_key": "made-up"},
        ),
    ],
)
def test_object_store_client_uses_session_credentials(
    spark, tmp_path, monkeypatch, uri, settings, client, options
):
    captured_options = {}
    fake_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(
        fs,
        client,
        lambda **kwargs: captured_options.update(kwargs) or fake_fs,
        raising=False,
    )
    monkeypatch.setattr(storage, "_connections", {})
    write_folder(tmp_path / "box", {"page.json": b"{}"})
    with using_settings(spark, settings):
        container = Location(uri).parent

    assert ((container / "page.json").read_bytes(), captured_options) == (
        b"{}",
        options,
    )
    assert "made-up" not in repr(container)


def test_copy_preserves_source_and_rejects_existing_destination(spark, tmp_path):
    source = write_folder(tmp_path / "source", FILES)
    destination = tmp_path / "newcontainer"
    copy_folder(spark, source, destination)
    assert read_folder(source) == read_folder(destination) == FILES

    with pytest.raises(FileExistsError):
        copy_folder(spark, write_folder(source, {"later.json": b"{}"}), destination)
    assert read_folder(destination) == FILES


@pytest.mark.parametrize("transfer", [copy_folder, move_folder])
def test_missing_source_raises_without_creating_destination(spark, tmp_path, transfer):
    with pytest.raises(FileNotFoundError):
        transfer(spark, tmp_path / "absent", tmp_path / "newcontainer")
    assert not (tmp_path / "newcontainer").exists()


def test_write_files_rejects_path_traversal(spark, tmp_path):
    files_df = spark.createDataFrame(
        [("../escaped.json", "{}")], "file_path string, body string"
    )
    with pytest.raises(Exception, match="does not name something inside"):
        write_files(files_df, tmp_path / "area")
    assert not (tmp_path / "escaped.json").exists()


def test_failed_write_preserves_existing_file_and_removes_temp_file(spark, tmp_path):
    target_file = (
        Location(write_folder(tmp_path, {"page.json": b"earlier"})) / "page.json"
    )
    with pytest.raises(RuntimeError), target_file.drafting() as temp_file:
        with temp_file.create() as stream:
            stream.write(b"half")
        assert target_file.parent.names() == ["page.json"]
        raise RuntimeError("stopped")
    assert read_folder(tmp_path) == {"page.json": b"earlier"}


@pytest.mark.parametrize(
    "path", ["/data/a b", "/data/a b/", "file:/data/a b", "file:///data/a b"]
)
def test_equivalent_paths_normalize_to_same_uri(spark, path):
    assert str(Location(path)) == "file:///data/a b"
