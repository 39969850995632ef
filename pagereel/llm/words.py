"""Vectorised tokenisation of text batches into words separated by ASCII whitespace."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from pagereel.llm.arrays import chunk_slices, mix64

# Produces the same tokens as Python's ``bytes.split()``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 1 << 20


def extract_words(text: Column) -> Column:
    """Split text into an array of words. Null yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def chunk_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of about ``chunk_bytes`` bytes to limit task memory, without splitting any text."""
    return chunk_slices(pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes)


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about ``chunk_bytes`` bytes of ``text`` each."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in chunk_texts(batch["text"], chunk_bytes)
    )


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class Words:
    """A tokenised batch of texts.

    ``data`` holds the newline-terminated texts at ``text_offsets``. Word ``i`` is
    ``data[starts[i]:ends[i]]``, and text ``j`` contains the words from ``offsets[j]`` up to ``offsets[j + 1]``.
    """

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        self.data, self.text_offsets = raw_bytes(terminated)
        is_whitespace = (self.data == 0x20) | (
            (self.data >= 0x09) & (self.data <= 0x0D)
        )
        self._edges = np.flatnonzero(np.diff(is_whitespace, prepend=True))
        self.starts, self.ends = self._edges[0::2].copy(), self._edges[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words as integers. Codes are only comparable within this batch."""
        boundaries = np.append(self._edges, len(self.data))
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        return (
            words_and_gaps.take(np.arange(0, len(self._edges), 2))
            .dictionary_encode()
            .indices.to_numpy()
        )

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word, stable across batches."""
        padded = self.data.tobytes() + bytes(8)
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        shift_bits = (64 - 8 * np.minimum(lengths, 8)).view(np.uint64)
        hashes = mix64(uint64_view[self.starts] << shift_bits) + lengths.view(np.uint64)
        over_8 = np.flatnonzero(lengths > 8)
        hashes[over_8] = mix64(
            mix64(hashes[over_8]) ^ uint64_view[self.ends[over_8] - 8]
        )
        over_16 = over_8[lengths[over_8] > 16]
        spans = zip(self.starts[over_16].tolist(), self.ends[over_16].tolist())
        hashes[over_16] = np.array(
            [xxhash.xxh3_64_intdigest(padded[start:end]) for start, end in spans],
            np.uint64,
        )
        return hashes
