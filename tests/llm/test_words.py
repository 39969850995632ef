"""Test that batched word and character n-gram extraction matches processing each text individually."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from pagereel.llm.ngrams import PADDING, HashedNgrams
from pagereel.llm.words import Words
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

PARTS = ["a", "b", "é", "\0", " ", "\n", "\x0b", "\u00a0", "abcdefg", "abcdefgh"]
TEXTS = st.lists(st.none() | st.lists(st.sampled_from(PARTS)).map("".join), min_size=1)


@given(TEXTS)
def test_splits_words_and_assigns_distinct_codes_and_hashes(texts):
    words = Words(pa.array(["sliced off", *texts], pa.string())[1:])
    decoded_words = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]

    assert [
        decoded_words[start:stop]
        for start, stop in zip(words.offsets, words.offsets[1:])
    ] == [brute_force.words(text) for text in texts]
    for word_ids in (words.codes(), words.hashes()):
        assert (
            len(set(word_ids))
            == len(set(zip(word_ids, decoded_words)))
            == len(set(decoded_words))
        )


def test_ngrams_are_independent_of_block_boundaries():
    ngrams = HashedNgrams(1, 3, bits=12)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        *EDGE_CASE_TEXTS,
        generate_text(2, 200_000),
        "x",
    ]
    weights = np.random.default_rng(1).integers(-9, 9, (2, ngrams.width)).astype(float)

    unbatched_scores = [
        ngrams.dot(pa.array([text], pa.string()), weights)[0] for text in texts
    ]
    assert np.array_equal(ngrams.dot(pa.array(texts), weights), unbatched_scores)


def test_letters_only_ignores_non_letters_and_case():
    ngrams = HashedNgrams(1, 2, letters_only=True)
    counts = np.zeros(ngrams.width, np.int64)
    ngrams.add_counts(pa.array(["Äb, äB!", "12 ä"]), counts)
    counts[PADDING] = 0
    # Expected counts: 3 for "ä" and " ä"; 2 for "b", "äb" and "b "; 1 for "ä ".
    assert Counter(counts[counts > 0].tolist()) == {3: 2, 2: 3, 1: 1}
