"""Remove repeated passages using prefix-partitioned suffix trees (Mansour et al., PVLDB 2011).

1. Select one anchor word per window of ``min_words`` words, such that identical windows select the same anchor.
   The suffixes at these anchors (about one in fifteen) are enough to detect every repeated window.
2. Drop suffixes whose leading words are unique. They cannot reach a deep node, so their text is never shuffled.
3. Partition the remaining suffixes by prefix, extending each prefix until its subtree fits in memory.
4. Build the subtrees in each task from the actual words and extract repeats from the deep internal nodes.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagereel.llm.arrays import run_starts
from pagereel.llm.rows import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    document_key,
    flatten_row_struct,
    row_struct,
)
from pagereel.llm.suffix_tree import Anchors, find_anchors, maximal_repeats
from pagereel.llm.words import Words, chunk_batches, chunk_texts, extract_words
from pagereel.operators.joins import salted_join_groups
from pagereel.scratch import materialize, scratch_tables

SUFFIXES_PER_GROUP = 40_000
_SEED_WORDS = 8
# Enough prefixes per group for hash partitioning to produce evenly sized groups.
_PREFIXES_PER_GROUP = 16
_SPANS_SCHEMA = "array<struct<start: bigint, stop: bigint>>"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 35, suffixes_per_group: int = SUFFIXES_PER_GROUP
) -> DataFrame:
    """Remove from ``text`` every word that belongs to a repeated sequence of ``min_words`` words.

    Repeats are detected on the original input, both within and across documents, and all occurrences are removed.
    Words are compared exactly, ignoring the whitespace between them; remaining words keep their leading whitespace.
    Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (a list of word ranges) to every row.

    A null text stays null and has zero words. Texts shorter than ``min_words`` are unchanged. Duplicate rows count
    as repeats of each other. ``doc_id`` may be null or non-unique. The three added columns overwrite any of the same
    name; other columns are preserved. ``suffixes_per_group`` limits task memory and does not affect the result.
    """
    if min_words < 1:
        raise ValueError("A passage needs at least one word.")
    spans = _repeated_spans(
        docs.select(*document_key(), "text"), min_words, suffixes_per_group
    )
    remove_udf = F.arrow_udf(
        _remove_spans,
        f"text binary, n_words bigint, n_removed bigint, spans {_SPANS_SCHEMA}",
    )
    docs_with_spans = docs.select(row_struct(), *document_key()).join(
        spans, DOC_KEY, "left"
    )
    return flatten_row_struct(
        docs_with_spans.withColumn("cut", remove_udf("row.text", "spans")),
        text=F.col("cut.text").cast("string"),
        n_words=F.col("cut.n_words"),
        n_removed=F.col("cut.n_removed"),
        removed_spans=F.col("cut.spans"),
    )


def _repeated_spans(
    texts: DataFrame, min_words: int, suffixes_per_group: int
) -> DataFrame:
    """Return the key and ``spans`` (sorted, possibly overlapping word ranges) of each document with repeats."""
    spark = texts.sparkSession
    seed_words = min(_SEED_WORDS, min_words)
    suffixes_per_prefix = max(suffixes_per_group // _PREFIXES_PER_GROUP, 1)
    with scratch_tables(spark, "substrings") as store:
        suffixes = store(_candidate_suffixes(texts, min_words, seed_words))
        num_groups = max(
            suffixes.count() // suffixes_per_group + 1,
            spark.sparkContext.defaultParallelism,
        )

        # A prefix longer than the seed would extend past some of the anchor's windows. If a full seed is still
        # skewed, mark identical suffixes as repeats directly and explode the distinct ones into one suffix per
        # window, whose prefix can then grow to the window length.
        by_seed = _with_prefixes(
            suffixes.drop("run"), _doubling_lengths(1, seed_words), suffixes_per_prefix
        )
        skewed = store(by_seed.filter("crowded"))
        first_occurrence = F.min(F.struct(*DOC_KEY, "position")).alias("first")
        distinct = store(
            skewed.groupBy("before", "suffix").agg(
                first_occurrence, F.count("*").alias("copies")
            )
        )
        windows = store(
            _explode_windows(distinct.select("first.*", "before", "suffix"), min_words)
        )
        num_groups += windows.count() // suffixes_per_group
        by_window = _with_prefixes(
            windows, _doubling_lengths(seed_words, min_words), suffixes_per_prefix
        )

        leaves = by_seed.unionByName(by_window).filter(~F.col("crowded"))
        leaves = leaves.select(
            F.pmod("prefix", F.lit(num_groups)).alias("group"), *windows.columns
        )
        spans = leaves.groupBy("group").applyInArrow(
            lambda group: _find_group_repeats(group, min_words),
            f"{DOC_KEY_SCHEMA}, start bigint, stop bigint",
        )
        duplicates = salted_join_groups(
            distinct.filter(F.col("copies") > 1).select("before", "suffix")
        )
        spans = (
            spans.union(
                _whole_spans(suffixes.filter(F.col("run") > 0), F.col("run"))
            ).union(
                _whole_spans(skewed.join(duplicates, ["before", "suffix"], "left_semi"))
            )
            # A prefix that is still skewed at the full window length is itself a deep internal node.
            .union(_whole_spans(by_window.filter("crowded")))
        )
        sorted_spans = F.sort_array(F.collect_set(F.struct("start", "stop")))
        return materialize(spans.groupBy(*DOC_KEY).agg(sorted_spans.alias("spans")))


def _whole_spans(suffixes: DataFrame, extra_words: Column | int = 0) -> DataFrame:
    """Return the document key, start and stop for suffixes whose windows are all known to be repeated."""
    words_before, words_after = (
        F.size(extract_words(F.col(name))) for name in ("before", "suffix")
    )
    return suffixes.select(
        *DOC_KEY,
        F.col("position") - words_before,
        F.col("position") + words_after + extra_words,
    )


def _candidate_suffixes(texts: DataFrame, min_words: int, seed_words: int) -> DataFrame:
    """Return the suffixes at anchors whose seed is not unique.

    Each row has the document key, the anchor's ``position``, and the space-joined words of its windows, split at
    the anchor into ``before`` and ``suffix``. Periodic text produces an identical suffix in every period. Only the
    first suffix of such a run is returned, with ``run`` holding the offset in words to the last one.
    """

    def make_mapper(
        transform: Callable[[pa.RecordBatch, Words, Anchors], pa.RecordBatch],
    ) -> Callable:
        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in chunk_batches(batches):
                words = Words(batch["text"])
                yield transform(
                    batch, words, find_anchors(words, min_words, seed_words)
                )

        return map_batches

    # Look for unique seeds rather than shared ones to avoid joining on a potentially skewed seed.
    seeds = texts.mapInArrow(
        make_mapper(_list_seeds), f"{DOC_KEY_SCHEMA}, position bigint, seed bigint"
    )
    location_aggs = [F.min(name).alias(name) for name in (*DOC_KEY, "position")]
    unique = (
        seeds.groupBy("seed")
        .agg(F.count("*").alias("anchors"), *location_aggs)
        .filter(F.col("anchors") == 1)
    )
    by_document = (
        unique.repartition(*DOC_KEY)
        .groupBy(*DOC_KEY)
        .agg(F.collect_list("position").alias("unique"))
    )
    schema = (
        f"{DOC_KEY_SCHEMA}, position bigint, before string, suffix string, run bigint"
    )
    return texts.join(by_document, DOC_KEY, "left").mapInArrow(
        make_mapper(_extract_shared_suffixes), schema
    )


def _list_seeds(
    batch: pa.RecordBatch, words: Words, anchors: Anchors
) -> pa.RecordBatch:
    return _anchor_positions(batch, words, anchors).append_column(
        "seed", pa.array(anchors.seed)
    )


def _extract_shared_suffixes(
    batch: pa.RecordBatch, words: Words, anchors: Anchors
) -> pa.RecordBatch:
    """Extract the suffixes at anchor positions not listed in ``unique``, keeping only the first of each run."""
    text_starts = np.repeat(
        words.offsets[:-1], batch["unique"].value_lengths().fill_null(0).to_numpy()
    )
    is_shared = ~np.isin(
        anchors.word, text_starts + batch["unique"].flatten().to_numpy()
    )
    anchors = Anchors(*(column[is_shared] for column in anchors))
    before = _join_word_ranges(words, anchors.first_window, anchors.word)
    suffix = _join_word_ranges(words, anchors.word, anchors.stop)

    is_adjacent = anchors.first_window[1:] == anchors.last_window[:-1] + 1
    equals_previous = pc.and_(
        pc.equal(before[1:], before[:-1]), pc.equal(suffix[1:], suffix[:-1])
    )
    is_first = run_starts(anchors.text)
    is_first[1:] |= ~(is_adjacent & equals_previous.to_numpy(zero_copy_only=False))
    run_extents = anchors.word[np.roll(is_first, -1)] - anchors.word[is_first]

    suffixes = (
        _anchor_positions(batch, words, anchors)
        .append_column("before", before)
        .append_column("suffix", suffix)
    )
    return suffixes.filter(is_first).append_column("run", pa.array(run_extents))


def _anchor_positions(
    batch: pa.RecordBatch, words: Words, anchors: Anchors
) -> pa.RecordBatch:
    positions = anchors.word - words.offsets[anchors.text]
    return (
        batch.select(DOC_KEY)
        .take(anchors.text)
        .append_column("position", pa.array(positions))
    )


def _join_word_ranges(words: Words, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """Join the words in each range with single spaces."""
    data = words.data.tobytes()
    bounds = np.append(words.starts, len(words.data))
    ranges = zip(bounds[starts].tolist(), bounds[stops].tolist())
    return pa.array(
        [b" ".join(data[start:stop].split()) for start, stop in ranges], pa.binary()
    ).view(pa.string())


def _doubling_lengths(min_length: int, max_length: int) -> list[int]:
    return sorted(
        {
            min(min_length << power, max_length)
            for power in range(max_length.bit_length() + 1)
        }
    )


def _with_prefixes(
    suffixes: DataFrame, lengths: Sequence[int], max_count: int
) -> DataFrame:
    """Add ``prefix``, the hash of the shortest prefix among ``lengths`` shared by at most ``max_count`` suffixes.

    If no length qualifies, use the longest prefix and set ``crowded`` to true to flag the skew.
    """

    def hash_prefix(length: int) -> Column:
        return F.xxhash64(F.substring_index("suffix", " ", length))

    counts = (
        suffixes.select(F.explode(F.array(*map(hash_prefix, lengths))).alias("prefix"))
        .groupBy("prefix")
        .count()
    )
    skewed_prefixes = salted_join_groups(counts.filter(F.col("count") > max_count))
    suffixes = suffixes.withColumn("prefix", hash_prefix(lengths[0])).join(
        skewed_prefixes, "prefix", "left"
    )
    for length in lengths[1:]:
        extended = F.when(F.isnull("count"), F.col("prefix")).otherwise(
            hash_prefix(length)
        )
        suffixes = (
            suffixes.withColumn("prefix", extended)
            .drop("count")
            .join(skewed_prefixes, "prefix", "left")
        )
    return suffixes.withColumn("crowded", F.isnotnull("count")).drop("count")


def _explode_windows(suffixes: DataFrame, min_words: int) -> DataFrame:
    """Explode each suffix into one row per window it covers, with an empty ``before``."""
    before = extract_words(F.col("before"))
    start = F.col("position") - F.size(before)
    words = F.concat(before, extract_words(F.col("suffix")))
    contexts = suffixes.select(*DOC_KEY, start.alias("start"), words.alias("words"))
    exploded = contexts.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.size("words") - min_words))
    )
    return exploded.select(
        *DOC_KEY,
        (F.col("start") + F.col("shift")).alias("position"),
        F.lit("").alias("before"),
        F.array_join(F.slice("words", F.col("shift") + 1, min_words), " ").alias(
            "suffix"
        ),
    )


def _find_group_repeats(group: pa.Table, min_words: int) -> pa.Table:
    before = group["before"].combine_chunks()
    suffix = group["suffix"].combine_chunks()
    contexts = Words(
        pc.binary_join_element_wise(before, suffix, pa.scalar(" ", before.type))
    )
    left, right = maximal_repeats(contexts, np.diff(Words(before).offsets), min_words)
    position = group["position"].to_numpy()
    spans = (
        group.select(DOC_KEY)
        .append_column("start", [position - left])
        .append_column("stop", [position + right])
    )
    return spans.filter(right > 0)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return the remaining text, original word count, removed word count and merged spans for each text."""
    results = []
    for chunk in chunk_texts(texts):
        words = Words(texts[chunk])
        for i, (text, text_spans) in enumerate(
            zip(texts[chunk].cast(pa.binary()).to_pylist(), spans[chunk])
        ):
            first, stop = words.offsets[i : i + 2]
            merged = _merge_spans(text_spans.values) if text_spans.is_valid else []
            if merged:
                text = _remove_spans_from_text(
                    text, words.ends[first:stop] - words.text_offsets[i], merged
                )
            results.append(
                (text, stop - first, sum(end - start for start, end in merged), merged)
            )
    fields = {
        "text": pa.binary(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": spans.type,
    }
    return pa.array(results, pa.struct(fields))


def _merge_spans(spans: pa.StructArray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted."""
    starts = spans.field("start").to_numpy()
    stops = np.maximum.accumulate(spans.field("stop").to_numpy())
    gaps = starts[1:] > stops[:-1]
    return list(
        zip(
            starts[np.append(True, gaps)].tolist(),
            stops[np.append(gaps, True)].tolist(),
        )
    )


def _remove_spans_from_text(
    text: bytes, word_ends: np.ndarray, spans: list[tuple[int, int]]
) -> bytes:
    """Remove the words in ``spans`` from the text, along with the whitespace preceding each of them."""
    bounds = [0, *np.append(0, word_ends)[np.ravel(spans)].tolist(), len(text)]
    remaining = b"".join(
        text[start:stop] for start, stop in zip(bounds[0::2], bounds[1::2])
    )
    return remaining.lstrip() if spans[0][0] == 0 else remaining
