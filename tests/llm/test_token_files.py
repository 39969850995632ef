"""Test that token files match the reference tokenizer, follow the seekable zstd format and tolerate task failures."""

import io
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from pagereel.llm import queries, token_files
from pagereel.llm.pieces import resolve_tokenizer_path
from pagereel.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from pagereel.llm.token_files import read_token_files, write_token_files
from pagereel.llm.tokenizer import BatchTokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXT_STRATEGY,
    EDGE_CASE_TEXTS,
    generate_text,
    stored,
    table,
    with_colliding_columns,
)


@cache
def both_tokenizers(
    name: str = queries.TOKENIZER_FILE,
) -> tuple[Tokenizer, BatchTokenizer]:
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), BatchTokenizer(tokenizer_json)


def expected_rows(docs, end_id=0):
    """Return (document ID, start offset, token count, token ID bytes) for already sorted documents."""
    encoded_docs = [
        [*both_tokenizers()[0].encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in docs
    ]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    return [
        (doc[0], offset, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for doc, offset, token_ids in zip(docs, offsets, encoded_docs)
    ]


def read_in_order(spark, token_dir, doc_ids=None):
    return sorted(
        read_token_files(spark, token_dir, doc_ids).collect(), key=lambda row: row.start
    )


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
@given(st.lists(EDGE_CASE_TEXT_STRATEGY))
def test_batch_tokenizer_matches_reference_tokenizer(name, texts):
    reference_tokenizer, batch_tokenizer = both_tokenizers(name)
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert batch_tokenizer.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_round_trip_query_matches_reference_tokenizer(spark, smallest_dir):
    expected = expected_rows(
        sorted(stored(smallest_dir, "documents", "doc_id", "text"))
    )
    result_df = queries.token_file_round_trip(spark, str(smallest_dir))
    assert sorted(result_df.collect()) == [
        (*row[:3], zlib.crc32(row[3])) for row in expected
    ]


@pytest.mark.parametrize("end_id, id_type", [(0, "<u2"), (70_000, "<u4")])
def test_writes_edge_cases_in_order_as_standard_zstd(spark, tmp_path, end_id, id_type):
    docs = [
        (-(2**40), generate_text(1, 60_000)),
        *enumerate(EDGE_CASE_TEXTS),
        *[(9, "twice")] * 2,
        (2**40, "x" * 9_999),
        (None, "a"),
    ]
    reversed_df = with_colliding_columns(table(spark, docs[::-1]), "n_tokens")
    write_token_files(
        reversed_df,
        tmp_path,
        resolve_tokenizer_path(queries.TOKENIZER_FILE),
        end_id,
        frame_bytes=999,
        file_tokens=4,
    )

    expected = expected_rows(docs, end_id)
    assert read_in_order(spark, tmp_path) == expected
    assert read_in_order(spark, tmp_path, [9, 3, 404]) == [
        row for row in expected if row[0] in (3, 9)
    ]
    compressed = b"".join(path.read_bytes() for path in sorted(tmp_path.glob("*.zst")))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, id_type).astype("<u4").tobytes() == b"".join(
        row[3] for row in expected
    )


def test_writes_are_idempotent_on_task_retry(spark, tmp_path, monkeypatch):
    original_write_file = token_files._write_file

    def write_then_fail_first_attempt(*args):
        documents = original_write_file(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost on purpose")
        return documents

    monkeypatch.setattr(token_files, "_write_file", write_then_fail_first_attempt)
    docs = [(doc_id, generate_text(doc_id, 20)) for doc_id in range(50)]
    write_token_files(
        table(spark, docs), tmp_path, resolve_tokenizer_path(queries.TOKENIZER_FILE)
    )
    assert read_in_order(spark, tmp_path) == expected_rows(docs)


def test_empty_input_commits_output_that_cannot_be_overwritten(spark, tmp_path):
    write_token_files(
        table(spark, []), tmp_path, resolve_tokenizer_path(queries.TOKENIZER_FILE)
    )
    assert read_in_order(spark, tmp_path) == []
    with pytest.raises(FileExistsError):
        write_token_files(
            table(spark, [(1, "late")]),
            tmp_path,
            resolve_tokenizer_path(queries.TOKENIZER_FILE),
        )


CONTENT = bytes(range(250))


def make_seekable_file() -> bytearray:
    buffer = io.BytesIO()
    writer = SeekableWriter(buffer, frame_bytes=100)
    writer.write(CONTENT[:30])
    writer.write(CONTENT[30:])
    writer.finish(b"about")
    return bytearray(buffer.getvalue())


# Simulate corruption by flipping a bit in the first frame or in its seek table checksum.
@pytest.mark.parametrize("position", [40, -9 - 3 * 12 - 1])
def test_corrupt_frame_is_detected_and_other_frames_remain_readable(position):
    content = make_seekable_file()
    content[position] ^= 1
    reader = SeekableReader(io.BytesIO(content), len(content))

    assert (reader.read(100, 250), reader.read(199, 201), reader.metadata()) == (
        CONTENT[100:],
        b"\xc7\xc8",
        b"about",
    )
    with pytest.raises(CorruptFileError):
        reader.read(99, 101)


@pytest.mark.parametrize("length", [0, 200])
def test_rejects_truncated_file(length):
    with pytest.raises(CorruptFileError):
        SeekableReader(io.BytesIO(make_seekable_file()[:length]), length)
