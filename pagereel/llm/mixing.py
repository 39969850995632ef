"""Mixing sources to target weights by systematic sampling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagereel.llm.rows import DOC_KEY, document_key, flatten_row_struct, row_struct
from pagereel.llm.words import extract_words
from pagereel.operators.ordering import add_row_numbers
from pagereel.scratch import materialize
from pagereel.session import get_shuffle_partitions

Weights = Mapping[str | None, float] | Sequence[float]

_CELL_KEY = ["origin", "size", "salt"]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` (word count), ``source_size``, ``target`` (the source's word budget) and ``copies`` to every row.

    ``share`` of the total word count is allocated by ``weights``: either a mapping by source, where unlisted sources
    get zero, or a sequence assigned round-robin to the sources in code point order (nulls last). Targets are capped
    at ``max_repeats`` times the source size, and the excess is redistributed by weight.

    A document's expected number of copies is ``target / source_size``. These values are accumulated per source from
    one random offset, and a document gets one copy for each integer the running sum crosses at its row. Rows are
    ordered by size, so the sampled word count differs from the target by less than the source's largest document.

    Null is treated as a separate source, null text has size 0, and duplicate rows are sampled individually.
    Size ties are broken by a hash of ``doc_id`` and ``text``, so results are deterministic for a given ``seed``
    regardless of partitioning. Existing columns with the four names are overwritten; other columns are preserved.
    """
    planned = _with_copies(docs, weights, share, max_repeats, seed)
    return flatten_row_struct(
        planned,
        **{name: F.col(name) for name in ("size", "source_size", "target", "copies")}
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row, unchanged, by the number of ``copies`` that ``plan_mix`` assigns to it."""
    planned = _with_copies(docs, weights, share, max_repeats, seed)
    return planned.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "row.*"
    )


def _with_copies(
    docs: DataFrame, weights: Weights, share: float, max_repeats: float, seed: int
) -> DataFrame:
    """Add ``copies``, partitioning each source into cells by size and hash range to parallelize the running sum."""
    # Wrap the source in a struct to make the join key null-safe.
    origin = F.struct("source").alias("origin")
    size = F.size(extract_words(F.col("text"))).cast("bigint").alias("size")
    sized = docs.select(row_struct(), *document_key(), origin, size).withColumn(
        "draw", _uniform_hash(seed, *DOC_KEY)
    )
    sized = sized.withColumn(
        "salt", F.floor(F.col("draw") * get_shuffle_partitions(docs.sparkSession))
    )
    cells = materialize(sized.groupBy(*_CELL_KEY).agg(F.count("*").alias("docs")))

    strata = cells.groupBy("origin", "size").agg(F.sum("docs").alias("docs"))
    sources = cells.groupBy("origin").agg(
        F.sum(F.col("size") * F.col("docs")).alias("source_size")
    )
    targets = _with_targets(
        materialize(_with_weights(materialize(sources), weights)), share, max_repeats
    )
    strata = strata.select(
        "origin", "size", _docs_before(["origin"], "size").alias("smaller")
    ).join(targets, "origin")
    cells = cells.select(
        *_CELL_KEY, _docs_before(["origin", "size"], "salt").alias("equal")
    )

    row_number = F.row_number().over(
        Window.partitionBy(*_CELL_KEY).orderBy("draw", *DOC_KEY)
    )
    ranked = sized.join(
        cells.join(strata, ["origin", "size"]), _CELL_KEY, "left"
    ).withColumn("in_cell", row_number)
    position = F.col("smaller") + F.col("equal") + F.col("in_cell")

    # Decimals keep the sums exact, so that a whole number of expected copies is never rounded up.
    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0)).cast(
        "decimal(17, 12)"
    )
    offset = _uniform_hash(seed, "origin").cast("decimal(13, 12)")
    running_total, previous_total = (
        F.floor((position - lag) * expected_copies + offset) for lag in (0, 1)
    )
    return ranked.withColumn("copies", (running_total - previous_total).cast("int"))


def _uniform_hash(seed: int, *columns: str) -> Column:
    """Hash the seed and columns to a deterministic pseudorandom number in [0, 1)."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(2**32)) / 2**32


def _docs_before(partition_cols: Sequence[str], order_col: str) -> Column:
    return F.sum("docs").over(
        Window.partitionBy(*partition_cols).orderBy(order_col)
    ) - F.col("docs")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    source = F.col("origin.source")
    if (
        min(weights.values() if isinstance(weights, Mapping) else weights, default=-1)
        < 0
    ):
        raise ValueError("Give at least one weight, and no negative one.")
    if isinstance(weights, Mapping):
        cases = [
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    numbered = add_row_numbers(
        sources, [source.isNull(), F.coalesce(source, F.lit(""))]
    )
    weight_col = F.lit([float(weight) for weight in weights])[
        ((F.col("position") - 1) % len(weights)).cast("int")
    ]
    return numbered.select(*sources.columns, weight_col.alias("weight"))


def _with_targets(sources: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit of weight until uncapped sources absorb the excess."""
    cap = F.col("source_size") * float(max_repeats)
    level = 0.0
    while True:
        is_capped = cap <= level * F.col("weight")
        remaining_words = share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        (next_level,) = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()
        if next_level is None or next_level <= level:
            return sources.select(
                "origin",
                "source_size",
                F.least(cap, level * F.col("weight")).alias("target"),
            )
        level = next_level
