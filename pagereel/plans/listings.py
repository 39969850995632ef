"""Tables derived from the flattened listing history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagereel.operators.genres import GenreLookup
from pagereel.operators.history import change_history
from pagereel.operators.ranking import drop_exact_duplicates
from pagereel.operators.validate import with_faults
from pagereel.sinks.parquet import ACCEPTED, store, store_with_quarantine
from pagereel.storage import AnyPath


def split_by_validity(
    listings: DataFrame, genres: DataFrame, folder: AnyPath
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate and validate listings, write them to a new folder, and return the valid and quarantined rows.

    Quarantined rows keep all their columns and list their validation errors in ``faults``.
    """
    validated = with_faults(
        drop_exact_duplicates(listings, "listing_id", cluster_by="id"),
        GenreLookup(genres),
    )
    stored = store_with_quarantine(validated, folder, is_sound=F.size("faults") == 0)
    is_valid = F.col("outcome") == ACCEPTED
    return stored.filter(is_valid).drop("outcome", "faults"), stored.filter(
        ~is_valid
    ).drop("outcome")


def store_change_history(listings: DataFrame, table_path: AnyPath) -> DataFrame:
    """Write the change history of every movie to a new table and return it."""
    return store(change_history(listings), table_path)
