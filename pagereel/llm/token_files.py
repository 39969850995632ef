"""Store token ids in binary files that support random access by document.

A folder contains data files and a Parquet ``manifest`` with one row per file. Data files use the Zstandard seekable
format. The payload is the documents' token ids as little-endian uint16 if the vocabulary fits, otherwise uint32.
The metadata is an Arrow table with each document's id and token count.
"""

from collections.abc import Collection, Iterable, Iterator
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagereel.llm.arrays import sizes_to_offsets, chunk_slices
from pagereel.llm.rows import DOC_KEY, document_key
from pagereel.llm.seekable import SeekableReader, SeekableWriter
from pagereel.llm.shared import BroadcastObject
from pagereel.llm.tokenizer import BatchTokenizer
from pagereel.llm.words import chunk_batches
from pagereel.session import get_shuffle_partitions
from pagereel.storage import AnyPath, Location

FRAME_BYTES = 128 << 10
FILE_TOKENS = 128 << 20
_CHUNK_BYTES = 4 << 20
_MANIFEST_SCHEMA = (
    "file string, id_bytes bigint, first_doc bigint, last_doc bigint, n_tokens bigint"
)

# A batch of documents (``doc_id``, ``n_tokens``) and their concatenated token ids.
_Chunk = tuple[pa.RecordBatch, np.ndarray]


def write_token_files(
    docs: DataFrame,
    folder: AnyPath,
    tokenizer_path: str,
    end_id: int = 0,
    frame_bytes: int = FRAME_BYTES,
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Tokenize each ``text`` without truncation, append ``end_id``, and write the token ids sorted by ``doc_id``.

    A null text is treated as empty and produces only ``end_id``. Null document ids sort last, different texts with
    the same id are ordered by hash, and duplicate rows are all written. Other columns are ignored.

    The manifest is written last; raises ``FileExistsError`` if the folder already has one. Task retries are
    idempotent: they write the same files under the same names, and each file is written atomically.
    """
    folder = Location(folder)
    if (folder / "manifest/_SUCCESS").exists():
        raise FileExistsError(f"{folder} holds token files already.")
    tokenizer = BatchTokenizer(Path(tokenizer_path).read_text(encoding="utf-8"))
    id_dtype = np.dtype("<u2" if max(tokenizer.largest_id, end_id) < 2**16 else "<u4")
    broadcast_tokenizer = BroadcastObject(docs.sparkSession, tokenizer)

    def encode(batch: pa.RecordBatch) -> _Chunk:
        ids = broadcast_tokenizer.value.encode(batch["text"])
        sizes = ids.value_lengths().to_numpy().astype(np.int64)
        terminated_ids = np.insert(
            ids.flatten().to_numpy().astype(id_dtype), np.cumsum(sizes), end_id
        )
        return (
            pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": sizes + 1}),
            terminated_ids,
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = map(encode, chunk_batches(batches, min(_CHUNK_BYTES, file_tokens)))
        for file_idx, first in zip(count(), encoded):
            file = (
                folder
                / f"tokens-{TaskContext.get().partitionId():07d}-{file_idx:05d}.zst"
            )
            documents = _write_file(
                file,
                _take_until_token_limit(chain([first], encoded), file_tokens),
                frame_bytes,
            )
            entry = {
                "file": file.name,
                "id_bytes": id_dtype.itemsize,
                "first_doc": pc.min(documents["doc_id"]),
                "last_doc": pc.max(documents["doc_id"]),
                "n_tokens": pc.sum(documents["n_tokens"]),
            }
            yield pa.record_batch({name: [value] for name, value in entry.items()})

    folder.make_folder()
    keyed = docs.select(
        *document_key(),
        F.col("doc_id").cast("bigint"),
        F.make_valid_utf8("text").alias("text"),
    )
    manifest = (
        keyed.orderBy(*DOC_KEY)
        .select("doc_id", "text")
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
    )
    start = F.sum("n_tokens").over(
        Window.partitionBy(F.lit(0)).orderBy("file")
    ) - F.col("n_tokens")
    manifest.withColumn("start", start).write.mode("append").parquet(
        str(folder / "manifest")
    )


def _take_until_token_limit(
    encoded: Iterable[_Chunk], file_tokens: int
) -> Iterator[_Chunk]:
    for documents, ids in encoded:
        yield documents, ids
        if (file_tokens := file_tokens - len(ids)) <= 0:
            return


def _write_file(
    file: Location, encoded: Iterable[_Chunk], frame_bytes: int
) -> pa.Table:
    """Write one data file and return its document metadata table."""
    batches, metadata = [], pa.BufferOutputStream()
    with file.drafting() as temp_file, temp_file.create() as sink:
        writer = SeekableWriter(sink, frame_bytes)
        for batch, ids in encoded:
            batches.append(batch)
            writer.write(ids.tobytes())
        documents = pa.Table.from_batches(batches)
        with pa.ipc.new_stream(metadata, documents.schema) as stream:
            stream.write_table(documents)
        writer.finish(metadata.getvalue().to_pybytes())
    return documents


def read_token_files(
    spark: SparkSession, folder: AnyPath, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each document, optionally filtered to ``doc_ids``.

    ``start`` is the document's global token offset. ``ids`` holds little-endian uint32 values that can be loaded
    with ``numpy.frombuffer``. Only files and frames containing a requested document are read. A frame checksum
    mismatch fails the job.
    """
    folder = Location(folder)
    id_filter = (
        None if doc_ids is None else np.unique(np.array(list(doc_ids), np.int64))
    )

    def overlaps_filter(lo: int | None, hi: int | None) -> bool:
        return id_filter is None or (
            lo is not None
            and id_filter.searchsorted(lo) < id_filter.searchsorted(hi, "right")
        )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            if overlaps_filter(entry["first_doc"], entry["last_doc"]):
                yield from _read_file(
                    folder / entry["file"], entry["id_bytes"], entry["start"], id_filter
                )

    manifest = spark.read.schema(f"{_MANIFEST_SCHEMA}, start bigint").parquet(
        str(folder / "manifest")
    )
    repartitioned = manifest.repartition(get_shuffle_partitions(spark))
    return repartitioned.mapInArrow(
        read_files, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _read_file(
    file: Location, id_bytes: int, offset: int, id_filter: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    with file.open() as source:
        reader = SeekableReader(source, source.size())
        documents = pa.ipc.open_stream(reader.metadata()).read_all()
        doc_ids, sizes = (
            documents["doc_id"].combine_chunks(),
            documents["n_tokens"].to_numpy(),
        )
        starts = sizes_to_offsets(sizes)[:-1]
        if id_filter is not None:
            mask = pc.is_in(doc_ids, pa.array(id_filter)).to_numpy(zero_copy_only=False)
            doc_ids, starts, sizes = doc_ids.filter(mask), starts[mask], sizes[mask]
        for chunk in chunk_slices(4 * sizes, _CHUNK_BYTES):
            ranges = zip(
                (starts[chunk] * id_bytes).tolist(),
                ((starts[chunk] + sizes[chunk]) * id_bytes).tolist(),
            )
            ids = [
                np.frombuffer(reader.read(*span), f"<u{id_bytes}")
                .astype("<u4")
                .tobytes()
                for span in ranges
            ]
            columns = [
                doc_ids[chunk],
                offset + starts[chunk],
                sizes[chunk],
                pa.array(ids, pa.binary()),
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
