"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagereel.llm.ngrams import PADDING, HashedNgrams, round_for_exact_sum
from pagereel.llm.shared import BroadcastObject

UNDETERMINED = "und"
NGRAMS = HashedNgrams(shortest=1, longest=3, bits=17, letters_only=True)
MAX_MODEL_BYTES = 512 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log prior and a row of n-gram log probabilities per language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    ngrams: HashedNgrams

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its posterior, breaking ties by code point order."""
        log_joint = self.log_priors + self.ngrams.dot(texts, self.log_probabilities)
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        predicted = pa.array(self.languages).take(log_joint.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predicted, posterior], ["lang_pred", "score"]
        )


def train_language_model(
    labelled: DataFrame, ngrams: HashedNgrams = NGRAMS, smoothing: float = 0.1
) -> LanguageModel:
    """Train a model on the n-gram counts of the full ``text`` per ``lang``, ignoring rows where either is null.

    Duplicate rows are counted each time. Only the totals per language and feature are collected to the driver.
    If they would exceed ``MAX_MODEL_BYTES``, a ``ValueError`` is raised before any n-grams are counted.
    """
    examples = labelled.select("lang", F.make_valid_utf8("text").alias("text")).dropna()
    max_languages = MAX_MODEL_BYTES // (8 * ngrams.width)
    class_sizes = (
        labelled.filter(F.isnotnull("lang") & F.isnotnull("text"))
        .groupBy("lang")
        .count()
    )
    doc_counts = dict(sorted(class_sizes.limit(max_languages + 1).collect()))
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages need fewer than {ngrams.bits} feature bits."
        )
    languages = list(doc_counts)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_lang = defaultdict(lambda: np.zeros(ngrams.width, np.int64))
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                ngrams.add_counts(
                    batch["text"].filter(pc.equal(batch["lang"], lang)),
                    counts_by_lang[lang],
                )
        for lang, row in counts_by_lang.items():
            features = np.flatnonzero(row)
            yield pa.record_batch(
                {
                    "cell": languages.index(lang) * ngrams.width + features,
                    "n": row[features],
                }
            )

    cells = (
        examples.mapInArrow(count_ngrams, "cell bigint, n bigint")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
    )
    cells = cells.toArrow()
    counts = np.zeros((len(languages), ngrams.width))
    counts.put(cells["cell"].to_numpy(), cells["n"].to_numpy())
    priors = np.array(list(doc_counts.values())) / max(sum(doc_counts.values()), 1)
    return LanguageModel(
        languages, np.log(priors), _log_probabilities(counts, smoothing), ngrams
    )


def _log_probabilities(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Compute smoothed log probabilities. Features unseen in every language carry no evidence and get zero weight."""
    seen = counts.any(axis=0)
    seen[PADDING] = False
    smoothed = counts[:, seen] + smoothing
    weights = np.zeros_like(counts)
    weights[:, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return round_for_exact_sum(weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score`` to every row, based only on the full ``text``.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model has no
    languages. Existing columns with these names are overwritten; other columns are preserved.
    """
    prediction = _prediction_column(docs.sparkSession, model)
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.65,
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language is in ``languages`` and scores at least ``min_score``.

    ``languages`` defaults to all of the model's languages, which drops only undetermined and low-confidence texts.
    """
    prediction = _prediction_column(docs.sparkSession, model)
    allowed_languages = list(model.languages if languages is None else languages)
    return docs.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if not model.languages:
        return undetermined
    broadcast_model = BroadcastObject(spark, model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.predict(texts)

    return F.when(
        F.col("text").rlike(r"\p{L}"), predict(F.make_valid_utf8("text"))
    ).otherwise(undetermined)
