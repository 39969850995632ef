"""Test language identification for held-out accuracy, label leakage and edge cases."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagereel.llm import language, queries
from pagereel.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from pagereel.llm.ngrams import HashedNgrams
from tests.llm.corpus import (
    SYLLABLES,
    assert_colliding_columns_preserved,
    generate_text,
    stored,
    table,
    with_colliding_columns,
)

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (lang, generate_text(seed, 80, lang)) for lang in SYLLABLES for seed in range(5)
    ]
    return train_language_model(
        table(
            spark,
            [*examples, (None, "no label"), ("xx", None), ("en", "")],
            LABELLED_SCHEMA,
        )
    )


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = dict(stored(sample_dir, "documents", "doc_id", "lang"))
    held_out_ids = [
        doc_id for doc_id in sorted(labels) if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    predictions = sorted(queries.language_id(spark, str(sample_dir)).collect())

    assert (
        len(predictions) == len(labels)
        and [row.doc_id for row in predictions if row.held_out] == held_out_ids
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.97
    )
    assert all(0 <= row.score <= 1 for row in predictions)

    docs_df = spark.read.parquet(str(sample_dir / "documents.parquet"))
    mislabelled_df = docs_df.withColumn(
        "lang",
        F.when(F.col("doc_id").isin(held_out_ids), "xx").otherwise(F.col("lang")),
    )
    mislabelled_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(queries.language_id(spark, str(tmp_path)).collect()) == predictions


def test_score_is_naive_bayes_posterior_and_ties_resolve_to_first_language(spark):
    unigrams = HashedNgrams(1, 1, letters_only=True)
    unigram_model = train_language_model(
        table(spark, [("y", "abb"), ("x", "aab")], LABELLED_SCHEMA),
        unigrams,
        smoothing=1,
    )
    predictions_df = identify_languages(
        table(spark, [(1, "bb"), (2, "ab"), (3, "unseen")]), unigram_model
    )
    # After smoothing, P("b" | y) = 3/5 and P("b" | x) = 2/5.
    assert [row[2:] for row in sorted(predictions_df.collect())] == [
        ("y", pytest.approx(9 / 13, 1e-4)),
        ("x", 0.5),
        ("x", 0.5),
    ]


def test_handles_edge_cases_and_does_not_truncate_long_text(spark, model):
    mostly_german_text = (
        f"{generate_text(7, 20_000, 'en')} {generate_text(8, 200_000, 'de')}"
    )
    cases = {
        None: "und",
        "": "und",
        "12 + 3 😀": "und",
        "ΚΑΛΟ!!! 123": "el",
        mostly_german_text: "de",
    }
    docs_df = with_colliding_columns(
        table(spark, [(None, text) for text in cases] * 2), "score"
    )

    predictions = identify_languages(docs_df, model).collect()

    assert (
        len(predictions) == 2 * len(cases)
        and {row.text: row.lang_pred for row in predictions} == cases
    )
    assert all((row.score == 0) == (row.lang_pred == "und") for row in predictions)
    assert_colliding_columns_preserved(predictions)


def test_filter_drops_undetermined_low_confidence_and_unselected_languages(
    spark, model
):
    docs_df = table(
        spark,
        [
            (1, generate_text(7, 30, "en")),
            (2, generate_text(7, 30, "de")),
            (3, "中文"),
            (4, "123"),
            (5, None),
        ],
    )
    assert sorted(
        row.doc_id for row in filter_by_language(docs_df, model).collect()
    ) == [1, 2]
    assert [
        row.doc_id for row in filter_by_language(docs_df, model, ["de"]).collect()
    ] == [2]


def test_untrained_model_predicts_undetermined(spark, model):
    untrained_model = train_language_model(table(spark, [], LABELLED_SCHEMA))
    assert identify_languages(
        table(spark, [(1, "words")]), untrained_model
    ).collect() == [(1, "words", "und", 0.0)]
    assert identify_languages(table(spark, []), model).collect() == []


def test_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_BYTES", 8 * language.NGRAMS.width)
    with pytest.raises(ValueError, match="feature bits"):
        train_language_model(table(spark, [("x", "a"), ("y", "b")], LABELLED_SCHEMA))
