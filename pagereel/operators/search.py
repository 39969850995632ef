"""Filter the catalog by a pull's search criteria: date window, language and content flags."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagereel.functions.dates import is_date_between


def is_listed(include_adult: bool = False, include_video: bool = False) -> Column:
    """Return whether a title passes the content filters. An excluded flag must be false; null does not pass."""
    return (F.lit(include_adult) | ~F.col("adult")) & (
        F.lit(include_video) | ~F.col("video")
    )


@dataclass(frozen=True)
class Search:
    """Search criteria for a pull. The date window runs from ``delay_days`` before the pull date to that date.

    A ``language`` of None matches every language. TV shows use ``first_air_date`` as their date column.
    """

    delay_days: int = 1
    language: str | None = "en"
    include_adult: bool = False
    include_video: bool = False
    date_column: str = "release_date"

    def window_start(self, pull_date: date) -> date:
        """Return the first date of the search window for a pull on ``pull_date``."""
        return pull_date - timedelta(
            days=min(self.delay_days, pull_date.toordinal() - 1)
        )

    def matches(
        self, catalog: DataFrame, start_date: date, end_date: date
    ) -> DataFrame:
        """Return the titles that a pull on any day from ``start_date`` to ``end_date`` would list."""
        if self.delay_days < 0:
            return catalog.limit(0)
        in_window = is_date_between(
            F.col(self.date_column), self.window_start(start_date), end_date
        )
        matches_language = (
            F.lit(True)
            if self.language is None
            else F.col("original_language") == self.language
        )
        allow_video = self.include_video or "video" not in catalog.columns
        return catalog.filter(
            in_window & matches_language & is_listed(self.include_adult, allow_video)
        )


def popularity_order() -> list[Column]:
    """Return ascending sort keys that put the most popular title first and null and NaN last, breaking ties by id."""
    return [F.coalesce(-F.col("popularity"), F.lit(float("nan"))), F.col("id")]


def discover(catalog: DataFrame, as_of: date, search: Search = Search()) -> DataFrame:
    """Return the titles that a pull on ``as_of`` would list, most popular first."""
    return search.matches(catalog, as_of, as_of).orderBy(*popularity_order())
