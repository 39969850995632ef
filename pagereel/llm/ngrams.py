"""Feature hashing of texts into sparse rows of character n-gram counts."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pagereel.llm.arrays import sizes_to_offsets
from pagereel.llm.words import chunk_texts

# Feature index of n-grams that contain only padding.
PADDING = 0
_BLOCK_CHARACTERS = 1 << 16
_MULTIPLIER = 0x9E3779B1


class SparseBlock(NamedTuple):
    """Consecutive ``rows`` in compressed sparse row (CSR) format, with a feature listed once per occurrence."""

    rows: slice
    offsets: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class HashedNgrams:
    """Character n-grams of length ``shortest`` to ``longest``, hashed to ``2 ** bits`` features.

    Texts are padded at both ends. With ``letters_only``, letters are lower-cased and every other character
    counts as padding.
    """

    shortest: int
    longest: int
    bits: int = 18
    letters_only: bool = False

    @property
    def width(self) -> int:
        return 1 << self.bits

    def blocks(self, texts: pa.Array) -> Iterator[SparseBlock]:
        """Yield the n-gram features of all texts in blocks of bounded size. A long text spans multiple blocks."""
        padding = "\0" * max(self.longest - 1, 1)
        for chunk in chunk_texts(texts):
            padded = [padding + (text or "") for text in texts[chunk].to_pylist()]
            offsets = sizes_to_offsets([len(text) for text in padded])
            codepoints = np.frombuffer(
                "".join([*padded, padding]).encode("utf-32-le"), "<u4"
            )
            codepoints = _lower_letters(codepoints) if self.letters_only else codepoints
            for start in range(0, offsets[-1], _BLOCK_CHARACTERS):
                stop = min(start + _BLOCK_CHARACTERS, offsets[-1])
                first = np.searchsorted(offsets, start, "right") - 1
                last = np.searchsorted(offsets, stop)
                features = self._features(codepoints, start, stop)
                row_offsets = (
                    offsets[first : last + 1].clip(start, stop) - start
                ) * features.shape[1]
                yield SparseBlock(
                    slice(chunk.start + first, chunk.start + last),
                    row_offsets,
                    features.ravel(),
                )

    def _features(self, codepoints: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Return feature indices with one row per start position in the range and one column per n-gram length."""
        features = np.empty((stop - start, self.longest - self.shortest + 1), np.intp)
        hashes = np.zeros(stop - start, np.uint32)
        for length in range(1, self.longest + 1):
            hashes = (
                (hashes ^ (hashes >> 15))
                + codepoints[start + length - 1 : stop + length - 1]
            ) * _MULTIPLIER
            if length >= self.shortest:
                features[:, length - self.shortest] = (hashes * (2 * length + 1)) >> (
                    32 - self.bits
                )
        return features

    def add_counts(self, texts: pa.Array, counts: np.ndarray) -> None:
        """Add the texts' n-gram counts in place to ``counts``, which is indexed by feature."""
        for block in self.blocks(texts):
            np.add.at(counts, block.features, 1)

    def dot(self, texts: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Multiply the n-gram counts by ``weights.T``, giving one row per text and one column per weight vector."""
        products = np.zeros((len(texts), len(weights)))
        for block in self.blocks(texts):
            for column, row in enumerate(weights):
                products[block.rows, column] += np.add.reduceat(
                    row.take(block.features), block.offsets[:-1]
                )
        return products


def round_for_exact_sum(weights: np.ndarray) -> np.ndarray:
    """Round weights so that their sums are exact and therefore independent of block boundaries."""
    return np.round(weights * 2**16) / 2**16


def _lower_letters(codepoints: np.ndarray) -> np.ndarray:
    distinct = np.flatnonzero(np.bincount(codepoints))
    lookup = np.zeros(distinct[-1] + 1, np.uint32)
    lookup[distinct] = [
        ord(char.lower()[0]) if char.isalpha() else 0
        for char in map(chr, distinct.tolist())
    ]
    return lookup.take(codepoints)
