"""Test that each CLI command passes its options to its operator and writes the full result. All rows are synthetic."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from pagereel.llm import cli, queries
from pagereel.llm.pieces import resolve_tokenizer_path
from pagereel.llm.token_files import read_token_files
from tests.llm.corpus import table

SCHEMA = (
    "doc_id bigint, text string, lang string, source string, url string, verdict string, "
    "vec_id bigint, embedding array<float>"
)
ROWS = [
    (1, "the red fox", "en", "web", "http://news.example/", "allow", 1, [1.0, 0.0]),
    (2, "The red fox", "en", "web", "http://news.example/", "allow", 2, [0.75, 0.5]),
    (3, "καλό πρωί", "el", "books", "http://casino.test/", "block", 3, [0.0, 1.0]),
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("commands") / "corpus")
    table(spark, ROWS, SCHEMA).write.parquet(path)
    return path


@pytest.mark.parametrize(
    "line, column, expected",
    [
        ("cut-passages --min-words 2", "text", ["the", "The", "καλό πρωί"]),
        ("cut-lines --threshold 0.5", "n_removed", [0, 1, 0]),
        ("drop-duplicates", "doc_id", [1, 3]),
        ("identify-languages --labelled {}", "lang_pred", ["en", "en", "el"]),
        ("judge-urls --labelled {} --threshold 0", "verdict", ["block"] * 3),
        ("mix --weight books 1 --max-repeats 2", "doc_id", [3, 3]),
        ("neighbours --queries {} -k 1", "score", [0.75, 0.75, 0.5]),
        ("top-k --queries {} -k 1 --scale 4", "score", [12, 12, 8]),
    ],
)
def test_command_writes_operator_result(
    spark, corpus, tmp_path, line, column, expected
):
    cli.main([*(arg.format(corpus) for arg in line.split()), corpus, f"{tmp_path}/out"])
    result_df = spark.read.parquet(f"{tmp_path}/out")
    assert [
        row[column] for row in result_df.orderBy(result_df.columns[0]).collect()
    ] == expected


def test_encode_round_trips_and_does_not_overwrite_output(spark, corpus, tmp_path):
    ranks_args = "--ranks", resolve_tokenizer_path(queries.RANKS_FILE)
    cli.main(["encode", corpus, f"{tmp_path}/ids", *ranks_args])
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(["encode", corpus, f"{tmp_path}/ids", *ranks_args])
    cli.main(["decode", f"{tmp_path}/ids", f"{tmp_path}/bytes", *ranks_args])

    decoded_df = spark.read.parquet(f"{tmp_path}/bytes").select("doc_id", "decoded")
    assert sorted(decoded_df.collect()) == [
        (doc_id, text.encode()) for doc_id, text, *_ in ROWS
    ]


def test_write_tokens_appends_end_id_to_each_document(spark, corpus, tmp_path):
    cli.main(
        [
            "write-tokens",
            corpus,
            str(tmp_path),
            "--tokenizer",
            resolve_tokenizer_path(queries.TOKENIZER_FILE),
            "--end-id",
            "9",
        ]
    )
    assert [
        np.frombuffer(row.ids, "<u4")[-1]
        for row in read_token_files(spark, tmp_path).collect()
    ] == [9, 9, 9]
