"""Near-duplicate line removal using an exact set-similarity join."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagereel.llm.rows import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    document_key,
    flatten_row_struct,
    row_struct,
)
from pagereel.llm.set_join import (
    SET_SCHEMA,
    SETS_PER_CELL,
    Jaccard,
    find_all_candidates,
    compute_set_signatures,
    find_best_candidates,
)
from pagereel.llm.words import WORD_PATTERN, Words, chunk_batches
from pagereel.scratch import materialize, scratch_tables
from pagereel.session import get_shuffle_partitions

COUNTER_BITS = 22
_SET_COLUMNS = ["size", "prefix", "bits_low", "bits_high"]


def remove_similar_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    counter_bits: int = COUNTER_BITS,
    sets_per_cell: int = SETS_PER_CELL,
) -> DataFrame:
    """Remove lines from ``text`` whose Jaccard similarity to an earlier line is at least ``threshold``.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls last), then by line number. All comparisons use
    the original input, so the earlier line may itself be removed. Lines are compared as sets of unnormalized words.
    Lines without words are always kept and not counted. Adds ``n_lines`` (before removal) and ``n_removed``.

    Null text stays null. Rows with the same ``doc_id`` and ``text`` count as one document and get the same result;
    different texts with the same id are ordered by hash. Existing columns with the two names are overwritten;
    other columns are preserved. ``counter_bits`` and ``sets_per_cell`` only affect performance.
    """
    kept_lines = _find_lines_to_keep(
        docs.select(*document_key(), "text"),
        Jaccard.at_least(threshold),
        counter_bits,
        sets_per_cell,
    )
    joined = docs.select(row_struct(), *document_key()).join(
        kept_lines, DOC_KEY, "left"
    )
    split_docs = joined.select(
        "row",
        F.coalesce("kept", F.array().cast("array<int>")).alias("kept"),
        F.split(F.coalesce("row.text", F.lit("")), "\n").alias("lines"),
    )
    blank_indices = F.array_compact(
        F.transform("lines", lambda line, i: F.when(~line.rlike(WORD_PATTERN), i))
    )
    output_lines = F.transform(
        F.sort_array(F.concat("kept", "blank")), lambda i: F.col("lines")[i]
    )
    n_lines = (F.size("lines") - F.size("blank")).cast("bigint")
    return flatten_row_struct(
        split_docs.withColumn("blank", blank_indices),
        text=F.when(F.isnotnull("row.text"), F.array_join(output_lines, "\n")),
        n_lines=n_lines,
        n_removed=n_lines - F.size("kept"),
    )


def _find_lines_to_keep(
    texts: DataFrame, jaccard: Jaccard, counter_bits: int, sets_per_cell: int
) -> DataFrame:
    """Return each document's key and retained non-blank line numbers (``kept``), omitting documents with none.

    One verified match is enough to remove a line, so each line is checked against its best candidate first.
    Only lines that remain unmatched are verified against all their candidates.
    """
    with scratch_tables(texts.sparkSession, "lines") as store:
        lines = store(
            _distinct_line_sets(
                texts, _build_frequency_sketch(texts, counter_bits), jaccard
            )
        )
        paired = store(find_best_candidates(lines, jaccard, sets_per_cell))
        paired = store(_with_text(lines.join(paired, "id"), texts))
        duplicates = store(
            _verify_candidates(paired.select("id", "partner"), paired, jaccard)
        )
        candidates = find_all_candidates(
            paired.join(duplicates, "id", "left_anti"), paired, jaccard, sets_per_cell
        )
        kept_lines = lines.join(
            duplicates.union(_verify_candidates(candidates, paired, jaccard)),
            "id",
            "left_anti",
        )
        return materialize(
            kept_lines.groupBy(*DOC_KEY).agg(F.collect_list("line").alias("kept"))
        )


def _build_frequency_sketch(texts: DataFrame, counter_bits: int) -> np.ndarray:
    """Build a corpus-wide word frequency sketch with a one-byte, log-scaled count per hash bucket.

    The sketch size is independent of the vocabulary. Any token order shared by all tasks gives the same
    matches, so hash collisions only make the filters slightly less selective.
    """
    num_counters = 1 << counter_bits
    num_stripes = get_shuffle_partitions(texts.sparkSession)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_counters, np.int64)
        for batch in chunk_batches(batches):
            np.add.at(
                counts, _counter_index(Words(batch["text"]).hashes(), num_counters), 1
            )
        for stripe_id, stripe in enumerate(np.array_split(counts, num_stripes)):
            yield pa.record_batch({"stripe": [stripe_id], "counts": [stripe.tobytes()]})

    def quantize_stripe(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = sum(
            np.frombuffer(counts.as_buffer(), np.int64)
            for batch in batches
            for counts in batch["counts"]
        )
        yield pa.record_batch(
            {
                "stripe": key,
                "levels": [(5 * np.log1p(totals)).astype(np.uint8).tobytes()],
            }
        )

    partial_counts = texts.select("text").mapInArrow(
        count_words, "stripe bigint, counts binary"
    )
    quantized = partial_counts.groupBy("stripe").applyInArrow(
        quantize_stripe, "stripe bigint, levels binary"
    )
    return np.frombuffer(
        b"".join(levels for _, levels in sorted(quantized.collect())), np.uint8
    )


def _counter_index(hashes: np.ndarray, num_counters: int) -> np.ndarray:
    return (hashes & (num_counters - 1)).view(np.int64)


def _distinct_line_sets(
    texts: DataFrame, frequency_sketch: np.ndarray, jaccard: Jaccard
) -> DataFrame:
    """Return the set signature, document key and ``line`` number of each non-blank line's first occurrence."""
    sketch = texts.sparkSession.sparkContext.broadcast(frequency_sketch)

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            words = Words(batch["text"])
            bounds = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
            offsets = np.searchsorted(words.starts, bounds)
            first_lines = np.searchsorted(bounds, words.text_offsets)
            lines = np.flatnonzero(np.diff(offsets))
            doc_indices = np.searchsorted(first_lines, lines, "right") - 1

            data, ranges = memoryview(words.data), zip(
                bounds[lines].tolist(), bounds[lines + 1].tolist()
            )
            digests = pa.array(
                [xxhash.xxh3_128_digest(data[start:stop]) for start, stop in ranges],
                pa.binary(),
            )
            hashes = words.hashes()
            tokens = (
                sketch.value[_counter_index(hashes, len(sketch.value))].astype(
                    np.uint64
                )
                << 56
                | hashes >> 8
            )
            yield pa.record_batch(
                {
                    "digest": digests,
                    **{name: batch[name].take(doc_indices) for name in DOC_KEY},
                    "line": (lines - first_lines[doc_indices]).astype(np.int32),
                    **compute_set_signatures(
                        tokens, np.append(offsets[lines], len(tokens)), jaccard
                    ),
                }
            )

    lines = texts.mapInArrow(
        compute_signatures, f"digest binary, {DOC_KEY_SCHEMA}, line int, {SET_SCHEMA}"
    )
    deduped = (
        lines.groupBy("digest")
        .agg(F.min(F.struct(*DOC_KEY, "line", *_SET_COLUMNS)).alias("first"))
        .select("first.*")
    )
    # The sort is a total order, so ids stay deterministic when a task is recomputed.
    return deduped.orderBy(*DOC_KEY, "line").withColumn(
        "id", F.monotonically_increasing_id()
    )


def _with_text(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each line's ``text``, splitting each document only once regardless of how many lines are needed."""
    by_doc = lines.groupBy(*DOC_KEY).agg(
        F.collect_list(F.struct("line", "id", "partner", *_SET_COLUMNS)).alias("wanted")
    )
    joined = texts.join(by_doc, DOC_KEY).select(
        F.split("text", "\n").alias("lines"), "wanted"
    )
    joined = joined.select("lines", F.inline("wanted"))
    return joined.select(
        "id", "partner", *_SET_COLUMNS, F.col("lines")[F.col("line")].alias("text")
    ).dropDuplicates(["id"])


def _verify_candidates(
    pairs: DataFrame, lines: DataFrame, jaccard: Jaccard
) -> DataFrame:
    """Return the ``id`` of each line whose exact word-level similarity to a ``partner`` meets the threshold."""

    @F.arrow_udf("boolean")
    def is_similar(later: pa.Array, earlier: pa.Array) -> pa.Array:
        zipped = zip(
            later.cast(pa.binary()).to_pylist(), earlier.cast(pa.binary()).to_pylist()
        )
        return pa.array(
            [
                jaccard.holds(set(left.split()), set(right.split()))
                for left, right in zipped
            ],
            pa.bool_(),
        )

    texts = lines.select("id", "text")
    text_pairs = pairs.join(texts, "id").join(
        texts.toDF("partner", "partner_text"), "partner"
    )
    return text_pairs.filter(is_similar("text", "partner_text")).select("id").distinct()
