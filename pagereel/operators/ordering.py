"""Range partitioning for window functions over data too large to sort in one task.

An unpartitioned window, or one with a hot key, sorts all of its rows in a single task. Splitting the sort order
into range buckets of similar size, numbered by the ``slice`` column, lets each bucket be sorted independently.
The state that a bucket needs from the preceding buckets then fits in one row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from pagereel.operators.joins import salted_join_groups

ROWS_PER_SLICE = 2_000_000
MAX_RANGE_BUCKETS = 16_384
_SAMPLES_PER_BUCKET = 512
_MAX_SAMPLES = 1_000_000


class RangeBucketizer:
    """Assigns rows to evenly sized range buckets in ascending order of fixed-width ``keys``.

    There is one bucket per core, and more as the row count grows. The range bounds come from a size-capped
    sample, which only affects bucket balance. They are literals in the query plan, so a row's bucket stays the
    same when a lost task is recomputed. ``fineness`` multiplies the number of buckets.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[Column], fineness: int = 1):
        row_count = max(rows.count(), 1)
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        self.count = min(
            fineness * max(row_count // ROWS_PER_SLICE, parallelism), MAX_RANGE_BUCKETS
        )
        self._key = F.struct(
            *[key.alias(f"k{index}") for index, key in enumerate(keys)]
        )
        sample_size = min(self.count * _SAMPLES_PER_BUCKET, _MAX_SAMPLES, row_count)
        self._cuts = _compute_range_bounds(
            rows.select(self._key.alias("point")).sample(
                sample_size / row_count, seed=1
            ),
            self.count,
        )

    def distribute(self, rows: DataFrame) -> DataFrame:
        """Repartition by the existing ``slice`` column, one bucket per task, so per-bucket windows need no shuffle."""
        return rows.repartitionById(self.count, "slice")

    def with_slice(self, rows: DataFrame) -> DataFrame:
        """Add the bucket id ``slice``: the number of range bounds at or below the row's key, found by binary search."""
        steps = [2**power for power in reversed(range(self.count.bit_length()))]

        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(self._cuts, index + step - 1) <= self._key, index + step
            ).otherwise(index)

        return rows.withColumn("slice", F.aggregate(F.lit(steps), F.lit(0), advance))

    def touches_cut(self, leading_key: Column) -> Column:
        """Return whether rows with the same leading key may also fall in another bucket."""
        lower_bound, upper_bound = (
            F.get(self._cuts, F.col("slice") + offset)["k0"] for offset in (-1, 0)
        )
        return leading_key.eqNullSafe(lower_bound) | leading_key.eqNullSafe(upper_bound)


def _compute_range_bounds(sample: DataFrame, num_buckets: int) -> Column:
    """Return a constant array of the ``point`` structs that split the sample into evenly sized buckets."""
    point_type = sample.schema["point"].dataType
    stride = F.ceil(F.size("points") / num_buckets)
    bounds = F.filter("points", lambda _, index: (index > 0) & (index % stride == 0))
    # Serialize as strings so that values of any type round-trip into the query plan unchanged.
    string_schema = ArrayType(
        StructType([StructField(name, StringType()) for name in point_type.names])
    )
    sorted_points = sample.agg(F.sort_array(F.collect_set("point")).alias("points"))
    (bounds_json,) = sorted_points.select(F.to_json(bounds.cast(string_schema))).first()
    return F.from_json(F.lit(bounds_json), string_schema).cast(
        f"array<{point_type.simpleString()}>"
    )


def add_row_numbers(
    rows: DataFrame, order_by: Sequence[Column], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the 1-based row number by ascending ``order_by``, and ``total``, the row count.

    The sort order must be unique. With ``group_cols``, which must be non-null, each group is numbered separately.
    """
    bucketizer = RangeBucketizer(rows, [*map(F.col, group_cols), *order_by])
    bucketed = bucketizer.with_slice(rows)
    group_window = Window.partitionBy(*group_cols or [F.lit(0)])
    offsets = (
        bucketed.groupBy(*group_cols, "slice")
        .count()
        .select(
            *group_cols,
            "slice",
            (F.sum("count").over(group_window.orderBy("slice")) - F.col("count")).alias(
                "_before"
            ),
            F.sum("count").over(group_window).alias("total"),
        )
    )
    partitioned = bucketizer.distribute(
        bucketed.join(salted_join_groups(offsets), [*group_cols, "slice"], "left")
    )
    local_row_number = F.row_number().over(
        Window.partitionBy("slice", *group_cols).orderBy(*order_by)
    )
    return partitioned.select(
        *rows.columns, (F.col("_before") + local_row_number).alias("position"), "total"
    )
