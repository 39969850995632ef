"""Tests that candidate pruning drops no pairs at edit distance one. All texts are synthetic."""

import random
from itertools import combinations
from string import ascii_lowercase

from pagereel.operators import typos
from tests.compare import normalize_rows

COLUMNS = "group string, text string, id bigint"


def collect_typo_pairs(spark, rows):
    pairs_df = typos.find_one_edit_pairs(
        spark.createDataFrame(rows, COLUMNS), "group", "text", "id"
    )
    return normalize_rows(pairs_df.select("a.text", "b.text"))


def test_generates_variants_only_for_candidate_matches(spark, monkeypatch):
    expanded_texts = []
    original_shared_variants = typos._shared_variants

    def spy_shared_variants(texts_df, *columns):
        expanded_texts.extend(row.text for row in texts_df.collect())
        return original_shared_variants(texts_df, *columns)

    monkeypatch.setattr(typos, "_shared_variants", spy_shared_variants)
    random_choices = random.Random(1).choices
    rows = [
        ("x", "".join(random_choices(ascii_lowercase, k=12)), row_id)
        for row_id in range(200)
    ]
    rows += [
        ("x", "night train", -1),
        ("x", "night rain", -2),
        ("y", "night brain", -3),
    ]

    assert collect_typo_pairs(spark, rows) == [("night rain", "night train")]
    assert sorted(expanded_texts) == ["night rain", "night train"]


def test_finds_isolated_pair_at_every_edit_position(spark):
    chars = "aé😀" + ascii_lowercase[1:18]
    pairs = [
        sorted(
            [
                chars[:length],
                chars[:position] + replacement + chars[position + 1 : length],
            ]
        )
        for length in range(1, len(chars) + 1)
        for position in range(length)
        for replacement in ("", "𝄞")
    ]
    rows = [
        (str(pair_id), pair[side], 2 * pair_id + side)
        for pair_id, pair in enumerate(pairs)
        for side in (0, 1)
    ]
    assert collect_typo_pairs(spark, rows) == normalize_rows(pairs)


def test_finds_pairs_among_many_texts_with_common_prefix(spark):
    non_matching_texts = [
        f"an untitled film project {i:04} {i:04}" for i in range(3000)
    ]
    matching_texts = [f"an untitled film project part no {letter}" for letter in "abc"]
    rows = [
        ("x", text, row_id)
        for row_id, text in enumerate(non_matching_texts + matching_texts)
    ]
    assert collect_typo_pairs(spark, rows) == normalize_rows(
        combinations(matching_texts, 2)
    )


def test_nulls_never_match_and_duplicate_keys_do_not_drop_pairs(spark):
    rows = [
        ("x", "night train", 1),
        ("x", "night rain", 2),
        ("x", "quite another", 2),
        ("x", "night brain", None),
    ]
    rows += [
        ("x", None, 3),
        (None, "night train", 4),
        (None, "night rain", 5),
        ("y", "", 6),
        ("y", "a", 7),
    ]
    assert collect_typo_pairs(spark, rows) == [("", "a"), ("night rain", "night train")]
