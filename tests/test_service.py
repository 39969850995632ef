"""Tests for pulling pages from the catalog API. Responses and tokens are fake; no network requests are made."""

import io
from datetime import date, datetime
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, urlsplit

import pytest

from pagereel.operators.search import Search
from pagereel.plans import daily, ingest
from pagereel.sources import service as service_module
from pagereel.sources.service import CatalogService
from tests.rows import movie, make_page_body, read_folder

URL = "https://catalogue.invalid/list"
RUN_TIME = datetime(2024, 3, 1, 23, 40)


def make_stub_service(*bodies: str) -> CatalogService:
    """Create a stub service that returns the Nth body for page N and raises for pages past the end."""

    class StubCatalogService(CatalogService):
        def get(self, url: str) -> bytes:
            return bodies[
                int(dict(parse_qsl(urlsplit(url).query))["page"]) - 1
            ].encode()

    return StubCatalogService(URL, connections=2)


def make_pages_with_totals(*totals: int) -> list[str]:
    return [
        make_page_body(movie(page), page=page, total_pages=total)
        for page, total in enumerate(totals, start=1)
    ]


@pytest.mark.parametrize(
    "totals, landed",
    [
        pytest.param([0], 0, id="empty"),
        pytest.param([1], 1, id="one page"),
        pytest.param([5, 5, 5, 5, 5], 5, id="steady"),
        pytest.param([2, 4, 4, 5, 5], 5, id="growing"),
        pytest.param([4, 2, 2, 2], 2, id="shrinking"),
    ],
)
def test_pull_writes_raw_pages_up_to_reported_total(spark, tmp_path, totals, landed):
    bodies = make_pages_with_totals(*totals)
    ingest.pull(spark, make_stub_service(*bodies), tmp_path, RUN_TIME)
    assert read_folder(tmp_path / "raw/movie") == {
        f"20240301_234000_{page}.json": body.encode()
        for page, body in enumerate(bodies[:landed], start=1)
    }


@pytest.mark.parametrize(
    "bodies, error",
    [(["<html>"], "how many pages"), (make_pages_with_totals(3, 3), "IndexError")],
)
def test_failed_pull_lands_no_files_and_can_be_retried(spark, tmp_path, bodies, error):
    with pytest.raises(Exception, match=error):
        ingest.pull(spark, make_stub_service(*bodies), tmp_path, RUN_TIME)
    assert not (tmp_path / "raw/movie").exists()

    ingest.pull(
        spark, make_stub_service(*make_pages_with_totals(3, 3, 3)), tmp_path, RUN_TIME
    )
    assert len(read_folder(tmp_path / "raw/movie")) == 3


def test_daily_run_publishes_movies_and_quarantines_malformed_page(spark, tmp_path):
    first_page, _, third_page = make_pages_with_totals(3, 3, 3)
    published_df = daily.daily_run(
        spark, make_stub_service(first_page, "<html>", third_page), tmp_path, RUN_TIME
    )

    assert sorted(row.id for row in published_df.collect()) == [1, 3]
    (quarantine_dir,) = tmp_path.glob("intake/*/files/outcome=quarantined")
    assert (
        spark.read.parquet(str(quarantine_dir)).first().file_path
        == "data/20240301_234000_2.json"
    )


def test_page_url_includes_all_search_parameters():
    url = urlsplit(
        CatalogService(URL).page_url(
            "tv", Search(delay_days=2, include_video=True), date(2024, 3, 1), 7
        )
    )
    assert url.path == "/list/tv"
    assert dict(parse_qsl(url.query)) == {
        "page": "7",
        "language": "pt-BR",
        "include_adult": "false",
        "include_video": "true",
        "with_original_language": "en",
        "primary_release_date.gte": "2024-02-28",
        "primary_release_date.lte": "2024-03-01",
        "air_date.gte": "2024-02-28",
        "air_date.lte": "2024-03-01",
    }


class FakeNetwork:
    """Network stub that raises the given exceptions in order, then returns a successful response."""

    def __init__(self, monkeypatch, *faults: Exception):
        self.faults = list(faults)
        self.requests = []
        self.pauses = []
        monkeypatch.setattr(service_module, "urlopen", self.open)
        monkeypatch.setattr(service_module, "sleep", self.pauses.append)

    def open(self, request, timeout):
        self.requests.append(request)
        if self.faults:
            raise self.faults.pop(0)
        return io.BytesIO(b"{}")


def make_http_error(code: int, headers: dict | None = None) -> HTTPError:
    return HTTPError(URL, code, "refused", headers or {}, None)


def test_transient_errors_are_retried_with_backoff(monkeypatch):
    network = FakeNetwork(
        monkeypatch,
        make_http_error(503),
        make_http_error(429, {"Retry-After": "30"}),
        URLError("no route"),
    )
    assert CatalogService(URL).get(URL) == b"{}"
    assert network.pauses == [1, 30, 4]


@pytest.mark.parametrize("code, requests", [(401, 1), (404, 1), (500, 3)])
def test_request_fails_on_non_retryable_error_or_exhausted_retries(
    monkeypatch, code, requests
):
    network = FakeNetwork(monkeypatch, *[make_http_error(code)] * 9)
    with pytest.raises(HTTPError):
        CatalogService(URL, retries=2).get(URL)
    assert len(network.requests) == requests


def test_token_is_sent_but_excluded_from_repr_and_redirects(monkeypatch):
    network = FakeNetwork(monkeypatch)
    service = CatalogService(URL, token="made-up")
    service.get(URL)
    assert network.requests[0].unredirected_hdrs == {"Authorization": "Bearer made-up"}
    assert "made-up" not in repr(service) + repr(network.requests[0].headers)
