"""Resolve arrays of genre ids against the lookup table (``id_cat``, ``category``)."""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagereel.functions.text import format_list
from pagereel.operators.flatten import explode_with_slot
from pagereel.operators.joins import salted_join_groups

MAX_INLINE_GENRES = 256


class GenreLookup:
    """Genre lookup table that is inlined or joined depending on its size.

    A table with at most ``max_inline`` rows is inlined as a map literal, so labelling is a projection
    with no shuffle. A larger table is joined, with the same result.
    """

    def __init__(self, genres: DataFrame, max_inline: int = MAX_INLINE_GENRES):
        self.table = genres.select(F.col("id_cat").alias("genre_id"), "category")
        head = self.table.limit(max_inline + 1).collect()
        self.inline: dict[int, str] | None = (
            dict(sorted(head)) if len(head) <= max_inline else None
        )

    def _map(self) -> Column:
        return F.create_map(*map(F.lit, chain(*self.inline.items()))).cast(
            "map<bigint, string>"
        )

    def _look_up(self, ids: Column) -> Column:
        """Map each id to its category using the inlined lookup. Unknown ids map to null."""
        categories = self._map()
        return F.transform(ids, lambda genre_id: categories[genre_id])

    def _join_lists(
        self, df: DataFrame, ids: Column, lookup_col: str, output_col: str
    ) -> DataFrame:
        """Add ``output_col`` with the ``lookup_col`` value of each known id, preserving array order.

        Only the distinct arrays are exploded and regrouped, so duplicate input rows are never collapsed.
        """
        id_arrays = df.select(ids.alias("_ids")).distinct()
        exploded = id_arrays.select(
            "_ids", F.posexplode("_ids").alias("slot", "genre_id")
        ).join(self.table, "genre_id")
        ordered_values = F.sort_array(F.collect_list(F.struct("slot", lookup_col)))[
            lookup_col
        ]
        resolved = salted_join_groups(
            exploded.groupBy("_ids").agg(ordered_values.alias("_found"))
        )
        # If there are too many arrays to broadcast, casting the join key to string forces both sides to
        # reshuffle, which lets AQE split partitions skewed by a very common array.
        joined = df.join(
            resolved, ids.cast("string") == F.col("_ids").cast("string"), "left"
        )
        return joined.withColumn(output_col, F.coalesce("_found", F.array())).drop(
            "_ids", "_found"
        )

    def with_categories(self, df: DataFrame, ids: Column, output_col: str) -> DataFrame:
        """Add ``output_col``, a non-null array of each known id's category, preserving order and duplicates."""
        if self.inline is None:
            return self._join_lists(df, ids, "category", output_col)
        return df.withColumn(
            output_col, F.coalesce(F.array_compact(self._look_up(ids)), F.array())
        )

    def with_label(self, df: DataFrame, ids: Column | None = None) -> DataFrame:
        """Add ``genre``, the categories of ``ids`` (default ``genre_ids``) formatted as a single string."""
        ids = F.col("genre_ids") if ids is None else ids
        if self.inline is None:
            return self.with_categories(df, ids, "genre").withColumn(
                "genre", format_list(F.col("genre"))
            )
        return df.withColumn("genre", format_list(self._look_up(ids)))

    def with_genres(self, df: DataFrame) -> DataFrame:
        """Add ``genres``, a non-null array of the distinct known ids in ``genre_ids``, sorted ascending."""
        ids = F.col("genre_ids")
        if self.inline is None:
            return self._join_lists(
                df, F.sort_array(F.array_distinct(ids)), "genre_id", "genres"
            )
        known_ids = F.array_intersect(
            ids, F.lit(list(self.inline)).cast("array<bigint>")
        )
        return df.withColumn("genres", F.coalesce(F.sort_array(known_ids), F.array()))

    def per_genre(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per distinct known ``genre_id``."""
        return (
            self.with_genres(df)
            .withColumn("genre_id", F.explode("genres"))
            .drop("genres")
        )

    def bridge(self, df: DataFrame) -> DataFrame:
        """Explode ``genre_ids`` into a bridge table with ``slot``, ``genre_id`` and ``category``; keep unknown ids."""
        exploded = explode_with_slot(df, "genre_ids", "genre_id")
        return self.named(exploded)

    def named(
        self, df: DataFrame, id_col: str = "genre_id", output_col: str = "category"
    ) -> DataFrame:
        """Add ``output_col`` with the category of ``id_col``, or null if the id is unknown."""
        if self.inline is not None:
            return df.withColumn(output_col, self._map()[F.col(id_col)])
        return df.join(self.table.toDF(id_col, output_col), id_col, "left").select(
            *df.columns, output_col
        )
