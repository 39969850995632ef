"""Byte-level BPE (Sennrich et al., ACL 2016; Radford et al., 2019) that encodes each distinct word only once.

Documents are hash-partitioned into blocks. Each block splits its texts into pre-tokens (*words*), deduplicates
them and shuffles each word to its *owner*, the task selected by the word's hash. The owner encodes the word once
for the whole corpus and returns its token ids, which the block joins back to the word positions to reassemble
the documents. Positions are never shuffled, so frequent words do not skew the shuffle.
"""

import base64
import heapq
import pickle
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from pagereel.llm.arrays import (
    as_binary,
    sizes_to_offsets,
    chunk_slices,
    run_starts,
    to_list,
)
from pagereel.llm.pieces import (
    SPLIT_PATTERN,
    Layout,
    split_into_pieces,
    unpack_ids,
    pack_ids,
)
from pagereel.llm.rows import document_key, row_struct_without_text, flatten_row_struct
from pagereel.llm.words import raw_bytes
from pagereel.operators.joins import salted_join_groups
from pagereel.scratch import materialize
from pagereel.session import get_shuffle_partitions

Ranks = Mapping[bytes, int]

BLOCK_BYTES = 8 << 20
MAX_VOCABULARY_BYTES = 64 << 20
_BYTES_PER_ROW = 64
_IDS_PER_BATCH = 1 << 18
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` vocabulary. Each line holds a base64 token and its rank, which is also its id."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def merge_bytes(word: bytes, ranks: Ranks) -> list[int]:
    """Encode one word by merging adjacent tokens in rank order, leftmost first, until no merge applies.

    A heap of candidate merges keeps this at ``O(n log n)`` for a word of any length.
    """
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # Indexed by token start offset: the token's end offset and the previous token's start offset.
    stops = list(range(1, size + 1))
    previous = list(range(-1, size))
    merges = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := ranks.get(word[i : i + 2])) is not None
    ]
    heapq.heapify(merges)
    while merges:
        _, start, stop = heapq.heappop(merges)
        middle = stops[start]
        if not start < middle < stop or stops[middle] != stop:
            continue
        stops[start], stops[middle], previous[stop] = stop, 0, start
        if start and (rank := ranks.get(word[previous[start] : stop])) is not None:
            heapq.heappush(merges, (rank, previous[start], stop))
        if stop < size and (rank := ranks.get(word[start : stops[stop]])) is not None:
            heapq.heappush(merges, (rank, start, stops[stop]))
    return [ranks[word[start:stop]] for start, stop in enumerate(stops) if stop]


def encode(
    docs: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Replace ``text`` with ``token_ids``, the concatenated ids of all matches of ``pattern`` in the full text.

    There are no special tokens. Null or empty text yields an empty list, and duplicate rows are preserved.
    ``doc_id`` is only used to spread identical texts across blocks and may be null or non-unique. An existing
    ``token_ids`` column is overwritten; other columns are preserved. ``block_bytes`` bounds task memory without
    affecting results: a hot key (rows with the same id and text that would overflow a block) is encoded once.
    """
    _validate_vocabulary(ranks)
    vocabulary = docs.sparkSession.sparkContext.broadcast(dict(ranks))
    keyed = docs.select(
        F.struct(*document_key()).alias("key"), row_struct_without_text(), "text"
    )
    sizes = _bytes_by_hot_key(keyed, block_bytes)
    text_bytes, num_hot_keys = sizes.agg(F.sum("bytes"), F.count("key")).first()

    def encode_rows(df: DataFrame) -> DataFrame:
        return _encode_in_blocks(
            df, (text_bytes or 0) // block_bytes + 1, vocabulary, pattern
        )

    if num_hot_keys:
        hot_keys = salted_join_groups(sizes.select("key").dropna())
        hot_rows, other_rows = (
            keyed.join(hot_keys, "key", how) for how in ("left_semi", "left_anti")
        )
        deduped = hot_rows.select("key", F.col("key").alias("row"), "text").distinct()
        hot_ids = salted_join_groups(
            encode_rows(deduped).withColumnRenamed("row", "key"), max_bytes=block_bytes
        )
        encoded = encode_rows(other_rows).union(
            hot_rows.join(hot_ids, "key").select("row", "token_ids")
        )
    else:
        encoded = encode_rows(keyed)
    return flatten_row_struct(encoded, token_ids=F.col("token_ids")).drop("text")


def _bytes_by_hot_key(keyed: DataFrame, block_bytes: int) -> DataFrame:
    """Estimate the ``bytes`` to encode: one row's size per hot ``key``, and all other rows summed under a null key."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + _BYTES_PER_ROW
    sizes = keyed.groupBy("key").agg(F.max(size).alias("one"), F.sum(size).alias("all"))
    is_hot = F.col("all") - F.col("one") > block_bytes
    total_bytes = F.sum(F.when(is_hot, F.col("one")).otherwise(F.col("all")))
    return materialize(
        sizes.groupBy(F.when(is_hot, F.col("key")).alias("key")).agg(
            total_bytes.alias("bytes")
        )
    )


def _encode_in_blocks(
    keyed: DataFrame, num_blocks: int, vocabulary: Broadcast, pattern: str
) -> DataFrame:
    """Return each ``row`` with its ``token_ids``, using ``num_blocks`` blocks but at least one per core."""
    num_owners = get_shuffle_partitions(keyed.sparkSession)
    cores = keyed.sparkSession.sparkContext.defaultParallelism
    blocked = keyed.select(
        F.pmod(F.xxhash64("key"), F.lit(max(num_blocks, cores))).alias("block"),
        "row",
        _compress_text(F.make_valid_utf8("text")).alias("text"),
    )
    schema = StructType(
        [blocked.schema["row"], StructField("token_ids", ArrayType(IntegerType()))]
    )

    def request(block: pa.Table) -> pa.Table:
        return _release_arrow_memory(_build_word_requests(block, pattern, num_owners))

    def respond(requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_word_requests(requests, vocabulary.value)

    def reassemble(block: pa.Table, responses: pa.Table) -> pa.Table:
        token_ids = _release_arrow_memory(
            _assemble_token_ids(block, responses, pattern, num_owners)
        )
        return pa.table({"row": block["row"], "token_ids": token_ids}).cast(
            to_arrow_schema(schema)
        )

    msg_schema = "owner bigint, block bigint, content binary"
    responses = (
        blocked.groupBy("block")
        .applyInArrow(request, msg_schema)
        .groupBy("owner")
        .applyInArrow(respond, msg_schema)
    )
    return (
        blocked.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(reassemble, schema)
    )


def _build_word_requests(block: pa.Table, pattern: str, num_owners: int) -> pa.Table:
    """Group a block's distinct words into one request message per owner."""
    words = _pretokenize(block, pattern)[1].distinct
    order, owners = _sort_by_owner(words, num_owners)
    words, starts = to_list(words.take(order)), np.flatnonzero(run_starts(owners))
    requests = (words[start:stop] for start, stop in pairwise([*starts, len(words)]))
    return _serialize_messages(
        owners[starts], [block["block"][0].as_py()] * len(starts), requests
    )


def _encode_word_requests(
    requests: Iterator[pa.RecordBatch], ranks: Ranks
) -> Iterator[pa.RecordBatch]:
    """Encode the words in one owner's requests, caching the ids so that each word is merged only once."""
    encode_word = cache(lambda word: pack_ids(merge_bytes(word, ranks)))
    for batch in requests:
        responses = (
            list(map(encode_word, _deserialize_message(payload)))
            for payload in to_list(batch["content"])
        )
        yield from _serialize_messages(
            batch["owner"], batch["block"], responses
        ).to_batches()


def _assemble_token_ids(
    block: pa.Table, responses: pa.Table, pattern: str, num_owners: int
) -> pa.ListArray:
    """Assemble each text's token ids. Responses preserve request order, so they are matched to words by position."""
    pieces, words = _pretokenize(block, pattern)
    encoded = unpack_ids(
        [
            ids
            for payload in to_list(responses.sort_by("owner")["content"])
            for ids in _deserialize_message(payload)
        ]
    )
    if len(encoded) != len(words.distinct):
        raise RuntimeError(
            "The documents changed while they were encoded; store or checkpoint them first."
        )
    order, _ = _sort_by_owner(words.distinct, num_owners)
    return pieces.assemble(words.assemble(encoded.take(np.argsort(order))))


def _release_arrow_memory(result: pa.Table | pa.Array) -> pa.Table | pa.Array:
    """Release unused memory, which Arrow would retain even in an idle worker, and return ``result`` unchanged."""
    pa.default_memory_pool().release_unused()
    return result


def _validate_vocabulary(ranks: Ranks) -> None:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary needs a token for every single byte.")
    if sum(len(token) + 16 for token in ranks) > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"A vocabulary is broadcast and may not exceed {MAX_VOCABULARY_BYTES} bytes."
        )


def _compress_text(text: Column) -> Column:
    """Compress texts with Zstandard for their single shuffle, making them a third smaller than Spark's codec does."""

    @F.arrow_udf("binary")
    def compress(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor()
        return pa.array(
            [compressor.compress(content.as_py() or b"") for content in texts],
            pa.binary(),
        )

    return compress(text.cast("binary"))


def _pretokenize(block: pa.Table, pattern: str) -> tuple[Layout, Layout]:
    """Split a block's texts into pieces, and its distinct pieces into words.

    Splitting into pieces is only known to be safe for the default pattern; otherwise each text is a single piece.
    """
    contents = map(zstandard.ZstdDecompressor().decompress, to_list(block["text"]))
    texts = pa.array(contents, pa.large_binary()).view(pa.large_string())
    splitter = regex.compile(pattern)
    pieces = (
        split_into_pieces(texts)
        if pattern == SPLIT_PATTERN
        else Layout.of(texts, np.arange(len(texts) + 1))
    )
    split = (
        (lambda text: [match[0] for match in splitter.finditer(text)])
        if splitter.groups
        else splitter.findall
    )
    words = pa.array(map(split, to_list(pieces.distinct)), pa.list_(pa.string()))
    return pieces, Layout.of(
        words.flatten().cast(pa.binary()), words.offsets.to_numpy()
    )


def _sort_by_owner(words: pa.Array, num_owners: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort distinct words by owner, then lexicographically, and the owners in that order."""
    lexical_order = pc.sort_indices(words).to_numpy()
    owners = (
        np.fromiter(map(xxhash.xxh32_intdigest, to_list(words)), np.int64, len(words))
        % num_owners
    )
    order = lexical_order[np.argsort(owners[lexical_order], kind="stable")]
    return order, owners[order]


def _serialize_messages(
    owners: Sequence[int], blocks: Sequence[int], payloads: Iterable[object]
) -> pa.Table:
    """Pickle and compress the payloads into one row per (owner, block) pair."""
    compressor = zstandard.ZstdCompressor()
    packed = pa.array(
        [compressor.compress(pickle.dumps(payload)) for payload in payloads],
        pa.binary(),
    )
    return pa.table(
        {
            "owner": pa.array(owners, pa.int64()),
            "block": pa.array(blocks, pa.int64()),
            "content": packed,
        }
    )


def _deserialize_message(payload: bytes) -> object:
    return pickle.loads(zstandard.decompress(payload))


def decode(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode each row's ``token_ids`` into a binary ``decoded`` column using a token lookup table.

    The table is broadcast and hash-joined to the ids of each Arrow batch, which keeps a row's tokens together
    and in order without a shuffle. Null or empty lists decode to empty bytes, and null or unknown ids are
    skipped. An existing ``decoded`` column is overwritten; other columns are preserved.

    Decoding holds several copies of a batch in memory, so this limits the session's Arrow batches to 8 MB unless
    a limit is already configured.
    """
    _validate_vocabulary(ranks)
    spark = encoded.sparkSession
    spark.conf.set(_ARROW_BATCH_BYTES, spark.conf.get(_ARROW_BATCH_BYTES, "8m"))
    tokens = pa.record_batch(
        {
            "id": pa.array(ranks.values(), pa.int32()),
            "bytes": pa.array(list(ranks), pa.binary()),
        }
    )
    lookup = spark.sparkContext.broadcast(tokens)

    @F.arrow_udf("binary")
    def decode_tokens(id_lists: pa.Array) -> pa.Array:
        sizes = id_lists.value_lengths().fill_null(0).to_numpy()
        decoded = []
        for chunk in chunk_slices(sizes, _IDS_PER_BATCH):
            matches = pc.index_in(id_lists[chunk].flatten(), lookup.value["id"])
            data, token_offsets = raw_bytes(lookup.value["bytes"].take(matches))
            decoded.append(
                as_binary(token_offsets[sizes_to_offsets(sizes[chunk])], data)
            )
        return pa.concat_arrays(decoded)

    return encoded.withColumn("decoded", decode_tokens("token_ids"))
