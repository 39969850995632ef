"""Build and parse the paths of landed pages: ``raw/{kind}/{YYYYmmdd_HHMMSS}_{page}.json``.

The timestamp in the file name is the fetch time.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagereel.schemas import KINDS

_FILE_NAME_PATTERN = r"(?:\A|/)(\d{8}_\d{6})_(\d+)\.json\z"


def kind_folder(kind: str) -> str:
    """Return the folder for the given title kind, relative to the landing area."""
    if kind not in KINDS:
        raise ValueError(f"kind must be one of {KINDS}, not {kind!r}")
    return f"raw/{kind}"


def stamp_text(fetched_at: datetime) -> str:
    return fetched_at.strftime("%Y%m%d_%H%M%S")


def page_file_name(timestamp_str: Column, page: Column) -> Column:
    return F.concat(timestamp_str, F.lit("_"), page.cast("string"), F.lit(".json"))


def file_kind(path: Column) -> Column:
    """Extract the title kind, which is the name of the file's parent folder."""
    return F.substring_index(F.substring_index(path, "/", -2), "/", 1)


def file_timestamp(path: Column) -> Column:
    """Extract the fetch time as ``timestamp_ntz``, or null if the file name doesn't match the pattern."""
    timestamp_str = F.regexp_extract(path, _FILE_NAME_PATTERN, 1)
    return F.regexp_replace(
        timestamp_str, "(....)(..)(..)_(..)(..)", "$1-$2-$3 $4:$5:"
    ).try_cast("timestamp_ntz")


def file_page(path: Column) -> Column:
    """Extract the page number, or null if the file name doesn't match the pattern."""
    return F.regexp_extract(path, _FILE_NAME_PATTERN, 2).try_cast("bigint")
