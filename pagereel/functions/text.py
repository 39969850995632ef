"""String formatting for the curated table and normalisation for comparing titles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The curated table's missing-value placeholder and list delimiter.
PLACEHOLDER = "empty"
LIST_SEPARATOR = ", "


def is_non_empty(text: Column) -> Column:
    """Check whether the string is neither null nor ``''``. Never returns null."""
    return text.isNotNull() & (text != "")


def blank_to_placeholder(text: Column) -> Column:
    """Replace ``''`` with the placeholder, preserving nulls."""
    return F.when(text == "", PLACEHOLDER).otherwise(text)


def null_to_placeholder(text: Column) -> Column:
    """Replace null with the placeholder, preserving empty strings."""
    return F.coalesce(text, F.lit(PLACEHOLDER))


def placeholder_to_null(text: Column) -> Column:
    return F.when(text != PLACEHOLDER, text)


def with_prefix(text: Column, prefix: str) -> Column:
    """Prepend ``prefix`` to the string, preserving nulls."""
    return F.concat(F.lit(prefix), text)


def format_list(items: Column) -> Column:
    """Join non-null items into a string. Returns the placeholder if the array is null or the result is empty."""
    return null_to_placeholder(
        F.nullif(F.concat_ws(LIST_SEPARATOR, items.cast("array<string>")), F.lit(""))
    )


def parse_labels(text: Column) -> Column:
    """Parse ``format_list`` output into an array of labels."""
    empty_array = F.array().cast("array<string>")
    return F.when(~text.isin(PLACEHOLDER, ""), F.split(text, LIST_SEPARATOR)).otherwise(
        empty_array
    )


def parse_ids(text: Column) -> Column:
    """Parse ``format_list`` output into an array of ids, skipping items that are not canonical 64-bit integers."""
    valid_ids = F.filter(
        parse_labels(text), lambda item: item.try_cast("bigint").cast("string") == item
    )
    return valid_ids.cast("array<bigint>")


def names_where(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the given order."""
    return F.array_remove(
        F.array(
            *[F.when(cond, name).otherwise("") for name, cond in conditions.items()]
        ),
        "",
    )


def plain_title(title: Column) -> Column:
    """Normalise a title by lowercasing, trimming and collapsing repeated spaces."""
    return F.regexp_replace(F.trim(F.lower(title)), " {2,}", " ")


def words(text: Column) -> Column:
    """Split text in any Unicode script into lowercase words."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
