"""Find all string pairs at edit distance 1 without an all-pairs comparison."""

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagereel.operators.crowds import hot_key_conditions
from pagereel.scratch import materialize
from pagereel.session import get_shuffle_partitions

# Sentinel position for the variant with no character deleted.
_NO_DELETION = 0
# Odd base of the polynomial string hash, computed modulo 2 ** 64.
_HASH_BASE = 0x9E3779B97F4A7C15


def find_one_edit_pairs(texts: DataFrame, group: str, text: str, key: str) -> DataFrame:
    """Find row pairs in the same ``group`` whose ``text`` differs by one inserted, deleted or substituted code point.

    Rows must be unique by (group, text) and by the bigint ``key``, and are read several times. Returns
    the two rows as structs ``a`` and ``b``, with the string that sorts first in ``a``.

    Two strings differ by a substitution if and only if deleting the same position from both makes them equal,
    and by an insertion if and only if deleting a position from one gives the other. Equi-joins on the hashes
    of these deletion variants therefore match only true pairs, however large the group is. The final
    distance check guards against hash collisions. Variants cost one row per character, so they are generated
    only for candidate strings that may have a match.
    """
    candidates = materialize(
        texts.join(_find_candidate_keys(texts, group, text, key), key, "left_semi")
    )
    variants = materialize(_shared_variants(candidates, group, text, key))
    deletions = variants.filter(F.col("at") != _NO_DELETION)
    originals = variants.filter(F.col("at") == _NO_DELETION).drop("at")
    other_deletions = deletions.withColumnRenamed("one", "other")
    substitution_pairs = deletions.join(other_deletions, ["hash", "at"]).filter(
        F.col("one") < F.col("other")
    )
    insertion_pairs = deletions.join(
        originals.withColumnRenamed("one", "other"), "hash"
    )
    pairs = (
        substitution_pairs.select("one", "other")
        .union(insertion_pairs.select("one", "other"))
        .distinct()
    )

    is_one_edit_apart = F.arrow_udf(_one_edit_apart, "boolean")
    records = candidates.select(
        key, F.struct(text, *[name for name in texts.columns if name != text])
    )
    return (
        pairs.join(records.toDF("one", "x"), "one")
        .join(records.toDF("other", "y"), "other")
        .filter(
            (F.col("x")[group] == F.col("y")[group])
            & is_one_edit_apart(F.col("x")[text], F.col("y")[text])
        )
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
    )


def _one_edit_apart(texts: pa.Array, others: pa.Array) -> pa.Array:
    """Check that each pair is within one edit in linear time, unlike Spark's ``levenshtein`` even with a threshold."""

    def is_within_one_edit(left: str, right: str) -> bool:
        prefix_len = len(commonprefix([left, right]))
        return (
            left[prefix_len + 1 :] in (right[prefix_len + 1 :], right[prefix_len:])
            or left[prefix_len:] == right[prefix_len + 1 :]
        )

    return pa.array(
        map(is_within_one_edit, texts.to_pylist(), others.to_pylist()), pa.bool_()
    )


def _find_candidate_keys(
    texts: DataFrame, group: str, text: str, key: str
) -> DataFrame:
    """Return the ``key``, possibly repeated, of each string that shares a blocking key with another in its group.

    A blocking key hashes two thirds of a string, because one edit leaves two thirds of the longer string unchanged:
    the first two, the last two or the outer two. A string may be the longer or the shorter of its pair, so it is
    split both for its own length and for that length plus one.
    """
    length = F.length(text)
    segment_size = F.col("third")
    prefix_segments = F.col("leading")
    segment_sizes = F.array_distinct(
        F.array(F.floor(length / 3), F.floor((length + 1) / 3))
    )
    prefix = F.left("text", prefix_segments * segment_size)
    suffix = F.right("text", (2 - prefix_segments) * segment_size)
    blocking_keys = (
        texts.select(group, text, key, F.explode(segment_sizes))
        .toDF("group", "text", "one", "third")
        .withColumn("leading", F.explode(F.lit([0, 1, 2])))
        .select(
            F.xxhash64("group", segment_size, prefix_segments, prefix, suffix).alias(
                "hash"
            ),
            "one",
        )
    )
    # Any number of strings can share a blocking key. Hot keys are known to be shared, so they skip the window count.
    (is_hot,) = hot_key_conditions(blocking_keys, "hash")
    return (
        _filter_shared_hashes(blocking_keys.filter(~is_hot))
        .union(blocking_keys.filter(is_hot))
        .select(F.col("one").alias(key))
    )


def _filter_shared_hashes(rows: DataFrame) -> DataFrame:
    rows_per_hash = F.count("*").over(Window.partitionBy("hash"))
    return (
        rows.withColumn("holders", rows_per_hash)
        .filter(F.col("holders") > 1)
        .drop("holders")
    )


def _shared_variants(texts: DataFrame, group: str, text: str, key: str) -> DataFrame:
    """Return the deletion variants with a non-unique ``hash``, with their row key ``one`` and deleted position ``at``.

    Nearly all variants are unique and are dropped here. The alphabet size bounds how many strings share a variant.
    """
    return _filter_shared_hashes(
        # Each string explodes to one row per character, so repartition over all tasks even if the input is small.
        texts.select(
            F.xxhash64(group).alias("group"),
            F.col(text).alias("text"),
            F.col(key).alias("one"),
        )
        .repartition(get_shuffle_partitions(texts.sparkSession), "one")
        .mapInArrow(_hash_variants, "hash bigint, at bigint, one bigint")
    )


def _hash_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash all deletion variants in linear time: prefix terms are unchanged, suffix terms are divided by the base."""
    for batch in batches:
        # A leading NUL, which adds nothing to the hash, gives the unmodified string a row at position 0.
        texts = [f"\0{text}" for text in batch["text"].to_pylist()]
        lengths = np.array([len(text) for text in texts])
        row_indices = np.repeat(np.arange(len(texts)), lengths)
        stop = np.cumsum(lengths)[row_indices]
        start = stop - lengths[row_indices]
        positions = np.arange(len(row_indices)) - start

        char_codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4") + (
            positions != _NO_DELETION
        )
        terms = (
            char_codes
            * np.cumprod(np.full(lengths.max(), _HASH_BASE, np.uint64))[positions]
        )
        sums = np.cumsum(terms)
        prefix_hashes = sums - terms - sums[start]
        suffix_hashes = sums[stop - 1] - sums
        suffix_hashes[positions != _NO_DELETION] *= np.uint64(
            pow(_HASH_BASE, -1, 2**64)
        )
        hashes = (prefix_hashes + suffix_hashes).view(np.int64) ^ batch[
            "group"
        ].to_numpy()[row_indices]
        yield pa.record_batch(
            {"hash": hashes, "at": positions, "one": batch["one"].take(row_indices)}
        )
