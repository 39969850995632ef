"""Test that each pipeline stage processes the output of the previous stage."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    generate_text,
    table,
    with_colliding_columns,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_pipeline_applies_all_stages_and_resumes_after_interruption(
    spark, tmp_path, stop_at
):
    body = generate_text(100, 400)
    footer = generate_text(101, 12)
    clean_texts = {
        doc_id: generate_text(doc_id, 60, ("en", "de")[doc_id % 2])
        for doc_id in range(10, 22)
    }
    texts = {
        **clean_texts,
        1: f"{body}\n{footer}",
        2: f"{body}\n{footer}",
        3: f"{generate_text(102, 50)}\n{footer} 2024",
        # Passes line deduplication, but has the same shingles as document 1.
        4: f"{body}\n{footer}".upper(),
        5: "1234 5678",
        6: None,
        7: "",
        None: generate_text(103, 40_000),
    }
    rows = [
        (doc_id, text, "de" if "ß" in (text or "") else "en", "web", None)
        for doc_id, text in texts.items()
    ]
    rows += [(8, generate_text(104, 70), None, None, None)] * 2
    docs_df = with_colliding_columns(
        table(spark, rows, SCHEMA), "n_lines", "score", "size"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    with stop_at(corpus_pipeline, "mix_sources"):
        corpus_pipeline.run(spark, str(tmp_path), tmp_path / "run")
    encoded = corpus_pipeline.run(spark, str(tmp_path), tmp_path / "run").collect()

    # If a completed stage were rerun on resume, its rows would appear twice.
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/run/{name}-*")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_dfs)
    language_filtered, line_deduped, doc_deduped, mixed = (
        stage_df.collect() for stage_df in stage_dfs
    )
    assert Counter(row.doc_id for row in language_filtered) == Counter(
        [*clean_texts, 1, 2, 3, 4, 8, 8, None]
    )
    assert Counter(row.doc_id for row in line_deduped) == Counter(
        [*clean_texts, 1, 3, 4, 8, 8, None]
    )
    assert [(row.text, row.n_chars) for row in line_deduped if row.doc_id == 3] == [
        (generate_text(102, 50), len(generate_text(102, 50)))
    ]
    assert Counter(row.doc_id for row in doc_deduped) == Counter(
        [*clean_texts, 1, 3, 8, None]
    )
    assert (
        set(mixed) <= set(doc_deduped) and Counter(row.doc_id for row in mixed)[8] == 3
    )

    encode = brute_force.reference_bpe().encode_ordinary
    assert Counter(
        (row.doc_id, tuple(row.token_ids), row.n_tokens, row.lossless)
        for row in encoded
    ) == Counter(
        (row.doc_id, tuple(token_ids := encode(row.text)), len(token_ids), True)
        for row in mixed
    )
    assert_colliding_columns_preserved(encoded)


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [3, 3, 4, None]),
        ("line_dedup", [1, 2, 3, 3, None, None]),
        ("simhash_dedup", [1, 3, None]),
        ("source_mix", [1, 2, 3, 3, 4, None, None]),
        ("byte_bpe", [1, 2, 3, 3, 4, None, None]),
    ],
)
def test_each_stage_handles_unfiltered_edge_cases(spark, name, kept):
    docs = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, "twice"),
        (None, generate_text(1, 30_000)),
    ]
    docs_df = table(
        spark, [*[(doc_id, text, "en") for doc_id, text in docs], (None,)], SCHEMA
    )
    result = dict(corpus_pipeline.STAGES)[name](
        spark, with_colliding_columns(docs_df), "unused"
    ).collect()
    assert Counter(row.doc_id for row in result) == Counter(kept)
    assert_colliding_columns_preserved(result)


def test_language_stage_preserves_unlabelled_corpus(spark):
    assert (
        corpus_pipeline.identify_language(
            spark, table(spark, [(1, "words")], SCHEMA), "unused"
        ).count()
        == 1
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    table(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
