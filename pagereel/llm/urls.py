"""Filter URLs with hand-written rules, falling back to logistic regression on hashed character n-grams."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagereel.llm.ngrams import PADDING, HashedNgrams, round_for_exact_sum
from pagereel.llm.rows import flatten_row_struct, row_struct
from pagereel.llm.shared import BroadcastObject

ALLOW, BLOCK = "allow", "block"
NGRAMS = HashedNgrams(shortest=3, longest=5, bits=17)
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """Matches URLs on ``host`` (which must be lowercase) or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression with separate host and path n-gram weights, modelling the log odds of ``block``."""

    host_weights: np.ndarray
    path_weights: np.ndarray
    intercept: float
    ngrams: HashedNgrams

    def block_probability(self, hosts: pa.Array, paths: pa.Array) -> np.ndarray:
        scores = self.ngrams.dot(hosts, self.host_weights[None]) + self.ngrams.dot(
            paths, self.path_weights[None]
        )
        return _sigmoid(self.intercept + scores[:, 0])


def host_and_path(url: Column) -> list[Column]:
    """Extract ``host`` (after the first ``://``, ASCII-lowercased) and ``path`` (without query or fragment).

    Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return [
        F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()).alias("host"),
        path.alias("path"),
    ]


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return ``name`` and ``verdict`` of the longest rule matching ``host`` and ``path``; ties use list order."""

    def match_rule(rule: Rule) -> Column:
        in_domain = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        rule_struct = F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        return F.when(in_domain & F.col("path").startswith(rule.path), rule_struct)

    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    return F.coalesce(
        *map(match_rule, longest_first),
        F.lit(None).cast("struct<name: string, verdict: string>"),
    )


def label_by_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``url`` and ``verdict`` for pages that match a rule, as training data for generalizing the rules."""
    parsed = pages.select("url", *host_and_path(F.col("url")))
    return parsed.select(
        "url", _longest_matching_rule(rules)["verdict"].alias("verdict")
    ).filter(F.isnotnull("verdict"))


def train_url_model(
    labelled: DataFrame,
    max_examples: int = 5_000,
    max_url_length: int = 2_048,
    ngrams: HashedNgrams = NGRAMS,
    regularization: float = 1e-4,
    steps: int = 100,
) -> UrlModel:
    """Train a model on ``url`` and ``verdict``, ignoring rows whose verdict is not ``allow`` or ``block``.

    Training uses a deterministic sample of up to ``max_examples`` distinct rows whose URL has at most
    ``max_url_length`` characters. With no examples, the model predicts 0.5 for every URL.
    """
    valid = labelled.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.length("url") <= max_url_length)
    )
    distinct = valid.select(
        *host_and_path(F.col("url")), (F.col("verdict") == BLOCK).alias("blocked")
    ).distinct()
    examples = (
        distinct.orderBy(F.xxhash64(*distinct.columns), *distinct.columns)
        .limit(max_examples)
        .toArrow()
    )
    weights = np.zeros(2 * ngrams.width + 1)
    if len(examples):
        rows, features = _design_matrix(examples, ngrams)
        used, columns = np.unique(features, return_inverse=True)
        weights[used] = round_for_exact_sum(
            _fit(rows, columns, examples["blocked"].to_numpy(), regularization, steps)
        )
    return UrlModel(
        weights[: ngrams.width], weights[ngrams.width : -1], weights[-1], ngrams
    )


def _design_matrix(
    examples: pa.Table, ngrams: HashedNgrams
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and feature index of each occurrence. Features are ordered as host, path, then intercept."""
    row_indices = np.arange(len(examples))
    rows = [row_indices]
    features = [np.full(len(examples), 2 * ngrams.width)]
    for column_idx, column_name in enumerate(("host", "path")):
        for block in ngrams.blocks(examples[column_name].combine_chunks()):
            is_feature = block.features != PADDING
            rows.append(
                np.repeat(row_indices[block.rows], np.diff(block.offsets))[is_feature]
            )
            features.append(block.features[is_feature] + column_idx * ngrams.width)
    return np.concatenate(rows), np.concatenate(features)


def _fit(
    rows: np.ndarray,
    columns: np.ndarray,
    labels: np.ndarray,
    regularization: float,
    steps: int,
) -> np.ndarray:
    """Minimize L2-regularized mean log loss with AdaGrad, so rare n-grams are learned as fast as common ones."""
    weights, squared_grad_sum = np.zeros((2, columns.max() + 1))
    for _ in range(steps):
        errors = (_sigmoid(np.bincount(rows, weights[columns])) - labels) / len(labels)
        gradient = np.bincount(columns, errors[rows]) + regularization * weights
        squared_grad_sum += gradient**2
        weights -= 0.2 * gradient / (np.sqrt(squared_grad_sum) + 0.01)
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def judge_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each untruncated ``url``, adding ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    The longest matching rule takes precedence. If none matches, ``rule`` is null and the URL is blocked when the
    model's probability exceeds ``threshold``. Null or malformed URLs are classified with an empty host and path.
    The five added columns overwrite any of the same name; other columns are preserved. No shuffle is required.
    """
    broadcast_model = BroadcastObject(pages.sparkSession, model)

    @F.arrow_udf("double")
    def block_probability(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.block_probability(hosts, paths))

    parsed = pages.select(row_struct(), *host_and_path(F.col("url")))
    scored = parsed.withColumns(
        {
            "rule": _longest_matching_rule(rules),
            "probability": block_probability("host", "path"),
        }
    )
    model_verdict = F.when(F.col("probability") > threshold, BLOCK).otherwise(ALLOW)
    return flatten_row_struct(
        scored,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("rule.name"),
        verdict=F.coalesce("rule.verdict", model_verdict),
        block_probability=F.col("probability"),
    )
