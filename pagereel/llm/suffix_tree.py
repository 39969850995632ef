"""Per-task steps of repeated passage detection: select suffixes and extract repeats from their suffix tree."""

from typing import NamedTuple

import numpy as np

from pagereel.llm.arrays import expand_ranges, run_starts, mix64
from pagereel.llm.words import Words

_BEYOND_END = -1


class Anchors(NamedTuple):
    """Word positions where the selected suffixes start. All fields except ``seed`` are indices into the batch.

    ``word`` is the anchor in ``text`` selected by the windows starting at ``first_window`` through ``last_window``.
    ``stop`` is the exclusive end of the last window, and ``seed`` is the hash of the suffix's leading words.
    """

    text: np.ndarray
    word: np.ndarray
    first_window: np.ndarray
    last_window: np.ndarray
    stop: np.ndarray
    seed: np.ndarray


def find_anchors(words: Words, window_words: int, seed_words: int) -> Anchors:
    """Select the ``seed_words``-word n-gram with the minimum hash in each window, taking the leftmost on ties.

    This is winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003). Selection depends only on the window's words,
    so identical windows select the same anchor and no repeat is missed. Adjacent windows usually share an anchor.
    """
    text_idx, windows = expand_ranges(
        words.offsets[:-1], (np.diff(words.offsets) - window_words + 1).clip(min=0)
    )
    if not len(windows):
        return Anchors(*np.empty((len(Anchors._fields), 0), np.int64))
    hashes = words.hashes()
    seeds = np.zeros(len(hashes) - seed_words + 1, np.uint64)
    for shift in range(seed_words):
        seeds *= np.uint64(0x9E3779B97F4A7C15)
        seeds += hashes[shift : shift + len(seeds)]
    seeds = mix64(seeds)

    # Pack the position into the low 32 bits so the sliding minimum also yields the argmin.
    minima = (seeds >> 32 << 32) | np.arange(len(seeds), dtype=np.uint64)
    width = 1
    while step := min(width, window_words - seed_words + 1 - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    positions = (minima[windows] & 0xFFFFFFFF).view(np.int64)

    first = np.flatnonzero(run_starts(positions))
    word_idx = positions[first]
    last = windows[np.append(first[1:], len(positions)) - 1]
    return Anchors(
        text_idx[first],
        word_idx,
        windows[first],
        last,
        last + window_words,
        seeds[word_idx].view(np.int64),
    )


class SuffixTree:
    """A compressed trie of word sequences, stored as sorted leaves and a longest common prefix (LCP) array.

    An internal node is a maximal run of leaves whose LCP is at least the node's depth (Abouelhoda, Kurtz and
    Ohlebusch, 2004). Leaf ``i`` is ``lengths[i]`` elements of ``codes``, read from ``starts[i]`` with stride ``step``.
    """

    def __init__(
        self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, step: int = 1
    ):
        depths = np.arange(lengths.max() + 1)
        paths = codes.take(starts[:, None] + step * depths, mode="clip")
        paths[depths >= lengths[:, None]] = _BEYOND_END
        self.leaves = np.argsort(
            paths.view(f"S{paths.shape[1] * paths.itemsize}").ravel()
        )
        paths = paths[self.leaves]
        self.parting_depths = (
            (paths[1:] != paths[:-1]) | (paths[1:] == _BEYOND_END)
        ).argmax(axis=1)

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the id of each leaf's highest ancestor at ``depth`` or deeper, or of the leaf if it has none."""
        node_ids = np.zeros(len(self.leaves), np.int64)
        node_ids[self.leaves[1:]] = np.cumsum(self.parting_depths < depth)
        return node_ids


def maximal_repeats(
    contexts: Words, left_lengths: np.ndarray, window_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return how many words each suffix's repeat extends left and right of its start, or 0 for both if it has none.

    Each context is a suffix preceded by ``left_lengths`` words. An internal node at depth ``d`` is a repeat of ``d``
    words. It only applies to leaves that also share the preceding ``window_words - d`` words, which is checked
    with a second tree built on the reversed left contexts.
    """
    codes = contexts.codes()
    starts = contexts.offsets[:-1] + left_lengths
    right_tree = SuffixTree(codes, starts, contexts.offsets[1:] - starts)
    left_tree = SuffixTree(codes, starts - 1, left_lengths, step=-1)
    before, after = np.zeros((2, len(left_lengths)), np.int64)
    for left_len in range(left_lengths.max() + 1):
        node_pairs = right_tree.nodes_at(window_words - left_len) * len(
            left_lengths
        ) + left_tree.nodes_at(left_len)
        _, pair_idx, leaf_counts = np.unique(
            node_pairs, return_inverse=True, return_counts=True
        )
        is_repeated = leaf_counts[pair_idx] > 1
        before[is_repeated] = left_len
        after[is_repeated] = np.maximum(after[is_repeated], window_words - left_len)
    return before, after
