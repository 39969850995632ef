"""Test substring deduplication against a brute-force count of all sliding windows."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagereel.llm import queries, substrings
from pagereel.llm.substrings import remove_repeated_passages
from pagereel.llm.suffix_tree import find_anchors
from pagereel.llm.words import Words
from tests.compare import normalize_rows, assert_matches_reference_sql
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    generate_text,
    table,
    with_colliding_columns,
)


def assert_matches_brute_force(result, docs, min_words):
    expected_words = brute_force.remove_repeated_spans(
        [text for _, text in docs], min_words
    )
    word_counts = [len(brute_force.words(text)) for _, text in docs]
    assert normalize_rows(
        (row.doc_id, brute_force.words(row.text), row.n_words, row.n_removed)
        for row in result
    ) == normalize_rows(
        (doc_id, remaining, num_words, num_words - len(remaining))
        for (doc_id, _), remaining, num_words in zip(docs, expected_words, word_counts)
    )


def test_query_matches_reference_sql(spark, smallest_dir):
    assert_matches_reference_sql(
        queries.substring_dedup(spark, str(smallest_dir)),
        "substring_dedup",
        smallest_dir,
    )


def test_handles_edge_cases_and_varied_passage_lengths(spark):
    below_threshold = generate_text(1, 34)
    at_threshold = generate_text(2, 35)
    repeated_within_doc = generate_text(3, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        f"a {below_threshold} b {at_threshold} c",
        f"d {below_threshold} e " + at_threshold.replace(" ", "\n\t"),
        f"{repeated_within_doc} between {repeated_within_doc}",
        at_threshold.upper(),
        "la " * 35,
        "lu " * 36,
        "tick tock " * 3_000,
        f"{generate_text(4, 150_000)} {at_threshold} {generate_text(5, 150_000)}",
    ]
    docs = [
        *enumerate(texts),
        (None, generate_text(6, 40)),
        (None, at_threshold),
        (0, generate_text(7, 50)),
        *[(99, generate_text(8, 40))] * 2,
    ]

    result = remove_repeated_passages(
        with_colliding_columns(table(spark, docs), "N_WORDS")
    ).collect()

    assert_matches_brute_force(result, docs, 35)
    assert_colliding_columns_preserved(result)
    assert {row.text for row in result if not row.n_removed} <= {
        text for _, text in docs
    }


@pytest.mark.parametrize(
    "min_words, suffixes_per_group", [(1, 4_000), (12, 64), (20, 4_000)]
)
def test_finds_all_repeats_with_skewed_prefixes_and_small_vocabulary(
    spark, min_words, suffixes_per_group
):
    rng = random.Random(min_words)
    shared_passage = generate_text(1, 30)

    def generate_noise():
        return " ".join(rng.choices("ab", weights=(3, 1), k=rng.randint(0, 40)))

    docs = [
        (
            doc_id,
            f"{generate_noise()} {shared_passage * (doc_id % 3 == 0)} {generate_noise()} end{doc_id}",
        )
        for doc_id in range(60)
    ]
    result = remove_repeated_passages(
        table(spark, docs), min_words, suffixes_per_group
    ).collect()
    assert_matches_brute_force(result, docs, min_words)


PERIODIC_TEXTS = st.lists(
    st.builds(
        lambda pattern, repeats: pattern * repeats,
        st.text("abc", max_size=5),
        st.integers(1, 9),
    )
)


@settings(max_examples=300)
@given(
    st.lists(PERIODIC_TEXTS.map("".join).map(" ".join), min_size=1),
    st.integers(1, 3),
    st.integers(0, 9),
)
def test_anchors_and_suffix_tree_cover_every_repeated_window(
    texts, seed_words, extra_words
):
    window_size = seed_words + extra_words
    doc_ids = range(len(texts))
    null_unique_column = pa.nulls(len(texts), pa.list_(pa.int64()))
    batch = pa.record_batch(
        {
            "doc": doc_ids,
            "variant": doc_ids,
            "text": texts,
            "unique": null_unique_column,
        }
    )
    words = Words(batch["text"])
    suffixes = substrings._extract_shared_suffixes(
        batch, words, find_anchors(words, window_size, seed_words)
    )

    spans = (
        substrings._find_group_repeats(pa.table(suffixes), window_size).to_pylist()
        if len(suffixes)
        else []
    )
    covered = {
        (span["doc"], position)
        for span in spans
        for position in range(span["start"], span["stop"])
    }
    for run in suffixes.filter(suffixes["run"].to_numpy() > 0).to_pylist():
        offsets = range(
            -len(run["before"].split()), len(run["suffix"].split()) + run["run"]
        )
        covered |= {(run["doc"], run["position"] + offset) for offset in offsets}

    remaining_words = [
        [
            word
            for position, word in enumerate(texts[doc_id].split())
            if (doc_id, position) not in covered
        ]
        for doc_id in doc_ids
    ]
    assert remaining_words == brute_force.remove_repeated_spans(texts, window_size)


def test_preserves_whitespace_and_reports_removed_spans(spark):
    docs_df = table(
        spark, [(1, "x y z\tfirst  line\nx y z w\nlast\n"), (2, "y z w"), (3, None)]
    )
    assert sorted(remove_repeated_passages(docs_df, min_words=3).collect()) == [
        (1, "first  line\nlast\n", 10, 7, [(0, 3), (5, 9)]),
        (2, "", 3, 3, [(0, 3)]),
        (3, None, 0, 0, []),
    ]


def test_prefix_is_extended_only_until_group_fits_size_limit(spark):
    suffixes = [
        "rare a",
        "rare b",
        "the cat a",
        "the cat b",
        "the dog a",
        "the dog b",
        "the dog b",
        *["so so so"] * 3,
    ]
    prefixed_df = substrings._with_prefixes(
        table(spark, [(suffix,) for suffix in suffixes], "suffix string"), [1, 2, 3], 2
    )
    groups_df = (
        prefixed_df.groupBy("prefix", "crowded")
        .agg(F.sort_array(F.collect_list("suffix")))
        .drop("prefix")
    )
    assert sorted(groups_df.collect()) == [
        (False, ["rare a", "rare b"]),
        (False, ["the cat a", "the cat b"]),
        (False, ["the dog a"]),
        (False, ["the dog b"] * 2),
        (True, ["so so so"] * 3),
    ]


def test_empty_input_returns_no_rows_and_cleans_up_scratch_tables(spark, shared_folder):
    assert remove_repeated_passages(table(spark, [])).collect() == []
    assert not list(shared_folder.glob("substrings-*"))
