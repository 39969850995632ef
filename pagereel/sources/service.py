"""Client for the catalog service's paginated search API."""

from dataclasses import dataclass, field
from datetime import date
from functools import reduce
from http import HTTPStatus
from http.client import HTTPException
from time import sleep
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagereel.operators.search import Search
from pagereel.scratch import materialize
from pagereel.sources.files import map_files


@dataclass(frozen=True)
class CatalogService:
    """Client for an API that lists each kind of title at ``{url}/{kind}``, authenticated with a bearer ``token``.

    ``translation`` sets the language of titles and overviews. ``connections`` limits the number of concurrent
    requests, regardless of cluster size.
    """

    url: str
    token: str | None = field(default=None, repr=False)
    translation: str = "pt-BR"
    connections: int = 8
    retries: int = 5
    timeout_seconds: float = 30

    def page_url(self, kind: str, search: Search, day: date, page: int) -> str:
        """Build the URL for one page of search results as of ``day``."""
        # The API filters movies by primary release date and shows by air date.
        params = {
            "language": self.translation,
            "include_adult": str(search.include_adult).lower(),
            "include_video": str(search.include_video).lower(),
            "page": page,
            "with_original_language": search.language,
            "primary_release_date.gte": search.window_start(day),
            "primary_release_date.lte": day,
            "air_date.gte": search.window_start(day),
            "air_date.lte": day,
        }
        non_null_params = {
            name: value for name, value in params.items() if value is not None
        }
        return f"{self.url.rstrip('/')}/{kind}?{urlencode(non_null_params)}"

    def get(self, url: str) -> bytes:
        """Return the response body, retrying with backoff on rate limiting, server errors and connection failures."""
        for attempt in range(self.retries):
            try:
                return self._request(url)
            except HTTPError as error:
                if (
                    error.code != HTTPStatus.TOO_MANY_REQUESTS
                    and error.code < HTTPStatus.INTERNAL_SERVER_ERROR
                ):
                    raise
                retry_after = error.headers.get("Retry-After", "")
                sleep(int(retry_after) if retry_after.isdigit() else 2**attempt)
            except (OSError, HTTPException):
                sleep(2**attempt)
        return self._request(url)

    def _request(self, url: str) -> bytes:
        request = Request(url, headers={"Accept": "application/json"})
        if self.token:
            # Avoid leaking the token to another host on a redirect.
            request.add_unredirected_header("Authorization", f"Bearer {self.token}")
        with urlopen(request, timeout=self.timeout_seconds) as response:
            return response.read()


def fetch_pages(
    spark: SparkSession, service: CatalogService, kind: str, search: Search, day: date
) -> DataFrame:
    """Fetch the ``page`` number and raw ``body`` of every page of search results as of ``day``.

    The first page gives the page count, and tasks then fetch the rest in parallel. If the count grows during
    the fetch, the new pages are fetched too; if it shrinks, pages past the end are dropped. Responses are
    checkpointed as they arrive, because repeating a request could return different data.
    """

    def fetch_page(page: int) -> tuple[int, bytes]:
        return page, service.get(service.page_url(kind, search, day, page))

    def fetch_range(first_page: int, last_page: int) -> tuple[DataFrame, int | None]:
        page_numbers_df = spark.range(
            first_page,
            last_page + 1,
            numPartitions=min(service.connections, last_page - first_page + 1),
        )
        responses_df = materialize(
            map_files(page_numbers_df, fetch_page, "page bigint, body binary")
        )
        return responses_df, responses_df.agg(F.max(total_pages)).first()[0]

    total_pages = F.get_json_object(
        F.col("body").cast("string"), "$.total_pages"
    ).try_cast("bigint")
    responses_df, page_count = fetch_range(1, 1)
    if page_count is None:
        raise ValueError(
            f"The first answer of {service.url} does not say how many pages there are."
        )

    batches, pages_fetched = [responses_df], 1
    while pages_fetched < page_count:
        responses_df, latest_page_count = fetch_range(pages_fetched + 1, page_count)
        batches.append(responses_df)
        pages_fetched = page_count
        page_count = latest_page_count or 0
    # A malformed response has no page count. Keep it so the quarantine shows which page was lost.
    return reduce(DataFrame.union, batches).filter(
        F.col("page") <= F.coalesce(total_pages, "page")
    )
