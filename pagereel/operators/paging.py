"""Group flat records into page envelopes, the inverse of flattening."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from pagereel.functions.numbers import ceil_div, finite_or_null
from pagereel.operators.ordering import add_row_numbers
from pagereel.schemas import PAGE, PAGE_SIZE


def paginate(
    records: DataFrame,
    order_by: Sequence[Column],
    group_cols: Sequence[str] = (),
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Paginate each group's records in ascending order of ``order_by``, which must be unique.

    Returns the group columns, ``page``, ``results``, ``total_pages`` and ``total_results``. Record fields
    are sorted alphabetically. NaN and infinities become null, because JSON cannot represent them.
    """
    fields = [
        (
            finite_or_null(F.col(field.name)).alias(field.name)
            if field.dataType == DoubleType()
            else field.name
        )
        for field in sorted(records.schema, key=lambda field: field.name)
        if field.name not in group_cols
    ]
    entry = F.struct("position", F.struct(*fields).alias("record"))
    return (
        add_row_numbers(records, order_by, group_cols)
        .groupBy(
            *group_cols,
            ceil_div(F.col("position"), page_size).alias("page"),
            F.col("total").alias("total_results")
        )
        .agg(F.sort_array(F.collect_list(entry))["record"].alias("results"))
        .withColumn("total_pages", ceil_div(F.col("total_results"), page_size))
        .select(*group_cols, *PAGE.names)
    )


def page_to_json() -> Column:
    """Serialize a page as one line of JSON, including null fields and leaving non-ASCII characters unescaped."""
    return F.to_json(F.struct(*PAGE.names), {"ignoreNullFields": "false"})
