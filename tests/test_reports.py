"""Test each report on a small input against hand-computed results."""

import math
from datetime import date

import pytest

from pagereel.registry import all_queries
from tests.compare import normalize_rows
from tests.odd_tables import write_tables
from tests.rows import GENRES, START, at, make_listing, movie, page, make_page_body

QUERIES = all_queries()
IMAGE_URL_PREFIX = "www.example.org/t/p/w600_and_h900_bestv2"
MARCH_1, MARCH_2, MARCH_4 = (date(2024, 3, day) for day in (1, 2, 4))


@pytest.fixture
def check(spark, tmp_path):
    """Assert a query's result with ``check(query, expected, table=rows, ...)``.

    ``columns`` selects the columns to compare and ``where`` filters the rows.
    """

    def assert_query_result(name, expected, columns="*", where="true", **tables):
        data_dir = write_tables(tmp_path, {"genres": GENRES} | tables, parts=1)
        assert normalize_rows(
            QUERIES[name](spark, str(data_dir)).filter(where).select(columns.split())
        ) == normalize_rows(expected)

    return assert_query_result


def run(pull_id, started_at=START, **fields):
    defaults = {"kind": "movie", "delay_days": 1, "original_language": "en"}
    return {"pull_id": pull_id, "started_at": started_at} | defaults | fields


def file(path, body, landed_at=START):
    return {"file_path": f"raw/{path}.json", "landed_at": landed_at, "body": body}


def published(**columns):
    return [
        {"id": movie_id, **dict(zip(columns, values))}
        for movie_id, values in enumerate(zip(*columns.values()))
    ]


MOVIES_WITH_MISSING_VALUES = [
    movie(1, title="Nonesuch", original_title=" NaN ", overview="none", genre_ids=[]),
    movie(
        2,
        title="",
        original_title="nano",
        overview=None,
        poster_path="/NULL.jpg",
        vote_count=None,
    ),
]


def test_missing_values_in_curated_landing(check):
    files = [
        file("movie/20240301_000000_1", make_page_body(*MOVIES_WITH_MISSING_VALUES)),
        file("movie/20240301_000000_2", make_page_body()),
    ]
    # The empty page adds one row, which is null except for its paths, genre ids and label.
    check(
        "curate_landing_missing_profile",
        [(0, 0, 1, 1, 2, 2, 1, 1, 1, 3, 1, 2, 0)],
        landing_files=files,
    )


def test_missing_values_in_raw_listings(check):
    listings = [
        make_listing(1, 1, **MOVIES_WITH_MISSING_VALUES[0]),
        make_listing(2, 2, **MOVIES_WITH_MISSING_VALUES[1]),
        make_listing(3, None, title="x", popularity=math.nan),
    ]
    columns = "id backdrop_path title overview popularity vote_count adult"
    check(
        "listing_missing_profile",
        [(1, 3, 2, 2, 1, 1, 0)],
        columns,
        movie_listings=listings,
    )


def test_missing_values_by_reason(check):
    rows = published(
        title=[None, " nAn", "", "empty", "a NULL", "None", " "],
        popularity=[None, math.nan, *[0.0] * 5],
    )
    expected = [
        ("title", 1, 1, 1, 1, 2, 1),
        ("popularity", 1, 1, 0, 0, 0, 5),
        ("id", 0, 0, 0, 0, 0, 7),
    ]
    check(
        "missing_values_by_reason", expected, where="nulls < 7", published_movies=rows
    )


def test_column_types(check):
    columns = (
        "id:bigint backdrop_path:string genre_ids:string original_language:string original_title:string "
        "overview:string popularity:double poster_path:string release_date:string title:string "
        "vote_average:double vote_count:bigint genre:string fetched_at:timestamp_ntz"
    )
    check(
        "published_column_types",
        [
            (position, *column.split(":"))
            for position, column in enumerate(columns.split(), 1)
        ],
    )


def test_duplicate_titles(check):
    rows = published(
        original_title=[
            "Up",
            "Up",
            "Up",
            "up",
            "Up ",
            None,
            None,
            "",
            "",
            "é",
            "e\u0301",
        ]
    )
    check(
        "duplicate_original_titles",
        [("Up", 3), (None, 2), ("", 2)],
        published_movies=rows,
    )


@pytest.mark.parametrize(
    "results, more",
    [([movie(1)], []), ([], [(None,)]), (None, [(None,)]), ([None], [(None,)])],
)
def test_distinct_ids(check, results, more):
    pages = [page(1, [movie(1), movie(2**40), movie(1)]), page(2, results)]
    check("distinct_movie_ids", [(1,), (2**40,), *more], movie_pages=pages * 2)


def test_duplicate_files_and_daily_inventory(check):
    files = [
        file("movie/20240301_000000_1", "é", at(seconds=3601)),
        file("movie/20240301_000000_2", "é", at(seconds=3600.5)),
        file("movie/20240301_000000_10", "é", at(seconds=3600.5)),
        file("tv/20240302_000000_2", "é", at(days=1, seconds=-0.5)),
    ]
    expected_duplicates = [
        (
            f"raw/movie/20240301_000000_{page_number}.json",
            "raw/movie/20240301_000000_10.json",
            2,
        )
        for page_number in (1, 2)
    ]
    check("repeated_landing_files", expected_duplicates, landing_files=files)
    expected_inventory = [
        ("movie", MARCH_1, 3, 1, 10, 6, 1, 3601),
        ("tv", MARCH_2, 1, 0, 2, 2, 0, -1),
    ]
    check("landing_daily_inventory", expected_inventory, landing_files=files)


def test_pull_completeness(check):
    first_page = page(1, [movie(1), movie(2), None], total_pages=2, total_results=5)
    refetched_page = page(2, [movie(2)], total_results=4)
    null_page = page(3, None, pull_id=2, total_pages=None, total_results=None)
    expected = [
        (1, 2, 1, 2, 5, True, 4, 2, 3),
        (2, 1, 1, None, None, False, 0, 0, None),
    ]
    check(
        "pull_completeness",
        expected,
        movie_pages=[first_page, first_page, refetched_page, null_page],
    )


def test_pagination_drift(check):
    observations = [
        (1, 1),
        (1, 2),
        (1, 2),
        (2, 1),
        (2, 3),
        (3, 4),
        (3, 4),
        (None, 1),
        (None, 2),
    ]
    listings = [
        make_listing(i, movie_id, page=page_number)
        for i, (movie_id, page_number) in enumerate(observations)
    ]
    check(
        "pagination_drift",
        [(1, 1, 2, 1, 2, 3, True), (1, 2, 2, 1, 3, 2, False)],
        movie_listings=listings * 2,
    )


def test_filter_violations(check):
    listings = [
        make_listing(1, 1, release_date="2024-02-29", adult=None),
        make_listing(2, 2, release_date="2024-02-28", video=True),
        make_listing(3, 3, release_date="2024-02-30", original_language="EN"),
        make_listing(4, 4, original_language=None),
        make_listing(5, 5, pull_id=404),
        make_listing(6, None),
    ]
    check(
        "pull_filter_violations",
        [(1, 4, 1, 2, 1, 1, 3)],
        movie_listings=listings * 2,
        pull_runs=[run(1), run(2)],
    )


def test_expected_totals(check):
    edge_cases = [
        movie(50, release_date="2024-02-29"),
        movie(51, adult=None),
        movie(52, release_date="2024-3-1"),
    ]
    runs = [
        run(1),
        run(2, delay_days=0),
        run(3, delay_days=-1),
        run(4, kind="tv"),
        run(5, original_language="pt"),
    ]
    expected = [(1, 21, 2, 3), (2, 20, 1, 2), (3, 0, 0, 1), (5, 0, 0, 1)]
    check(
        "pull_expected_totals",
        expected,
        catalog_movies=[*map(movie, range(20)), *edge_cases],
        pull_runs=runs,
    )


def test_coverage_gaps(check):
    runs = [
        run(1, at(days=-1), delay_days=999),
        run(2, at(days=29), delay_days=27),
        run(3, kind="tv"),
    ]
    runs += [run(4, at(days=30), delay_days=90, original_language="pt")]
    expected = [
        ("en", MARCH_1, MARCH_2, 2, 1),
        ("en", date(2024, 3, 31), date(2024, 3, 31), 1, 0),
    ]
    check(
        "release_coverage_gaps",
        expected,
        pull_runs=runs,
        catalog_movies=[movie(1), movie(2, video=True)],
    )


def test_latest_and_best_known_records(check):
    listings = [
        make_listing(9, 1, title="oldest", overview="plot", popularity=2.0),
        make_listing(1, 1, at(days=1), title="tied"),
        make_listing(2, 1, at(days=1), title="", popularity=math.nan, genre_ids=[]),
        make_listing(3, None, title=None),
    ] * 2
    expected_latest = [(1, 2, "", 3, START), (None, 3, None, 1, START)]
    check(
        "latest_listing_per_movie",
        expected_latest,
        "id listing_id title times_listed first_seen",
        movie_listings=listings,
    )
    expected_best_known = (
        1,
        "tied",
        "plot",
        "2024-03-01",
        "/1.jpg",
        None,
        [1],
        1.5,
        7.0,
        10,
    )
    check("best_known_movie_record", [expected_best_known], movie_listings=listings)


def test_snapshot_diff_and_reverted_changes(check):
    titles = [
        (1, -40, "a"),
        (1, -9, None),
        (2, -40, "a"),
        (2, -9, "b"),
        (2, -8, "a"),
        (3, -29, "c"),
        (4, 0, "d"),
    ]
    listings = [
        make_listing(i, movie_id, at(days=day), title=title)
        for i, (movie_id, day, title) in enumerate(titles)
    ]
    expected_changes = [
        (1, "changed", "a", None, "/1.jpg"),
        (3, "added", None, "c", None),
    ]
    check(
        "snapshot_diff",
        expected_changes,
        "id change old_title new_title old_poster_path",
        movie_listings=listings,
    )
    check(
        "reverted_movie_changes",
        [(2, 3, at(days=-8), ["title"], True)],
        movie_listings=listings,
    )


def test_dedup_conflicts(check):
    listings = [
        make_listing(i, 1, title=title, popularity=math.nan)
        for i, title in enumerate(["a", "A", None])
    ]
    listings += [
        make_listing(5, 2, title="a", genre_ids=[1, 2]),
        make_listing(6, 2, genre_ids=[2, 1]),
    ]
    expected = [("title", 2, 3, 3), ("genre_ids", 1, 1, 2)]
    check(
        "dedup_conflicts", expected, where="most_values != 1", movie_listings=listings
    )


def test_image_manifest(check):
    listings = [
        make_listing(1, 1, at(days=1), poster_path="/a", backdrop_path=""),
        make_listing(2, 2, poster_path=None, backdrop_path="/a"),
        make_listing(3, None, poster_path="/b"),
    ]
    expected = [
        (f"{IMAGE_URL_PREFIX}/a", True, True, 2, START),
        (f"{IMAGE_URL_PREFIX}/b", True, False, 0, START),
    ]
    check("image_link_manifest", expected, movie_listings=listings)


def test_votes_after_release(check):
    votes = [(-0.1, 1), (3, 4), (6.5, 12), (6.9, None), (7, 99)]
    listings = [
        make_listing(i, 1, at(days=day), vote_count=count)
        for i, (day, count) in enumerate(votes)
    ]
    catalog = [movie(1), movie(2), movie(3, release_date="2024")]
    expected = [
        (1, MARCH_1, at(days=6.5), 12, 10, -2),
        (2, MARCH_1, None, None, 10, None),
    ]
    check(
        "votes_after_release", expected, catalog_movies=catalog, movie_listings=listings
    )


def test_daily_new_movies_and_lookback_yield(check):
    observations = [(1, 0), (1, 0), (2, 0), (1, 1), (3, 1), (None, 2), (2, 3), (4, 3)]
    listings = [
        make_listing(i, movie_id, at(days=day))
        for i, (movie_id, day) in enumerate(observations)
    ] * 2
    expected_daily = [
        (MARCH_1, 3, 2, 2, 0, 2),
        (MARCH_2, 2, 2, 1, 1, 3),
        (MARCH_4, 2, 2, 1, 0, 4),
    ]
    check("daily_new_movies", expected_daily, movie_listings=listings)
    check(
        "lookback_yield",
        [(0, 2, 0.5), (1, 1, 0.75), (3, 1, 1.0)],
        movie_listings=listings,
    )


def test_popularity_movers(check):
    observations = [
        (1, 0, 1),
        (1, 1, 9),
        (1, 1.5, 3),
        (1, 1.6, math.nan),
        (2, 0, 5),
        (2, 1, 7),
        (3, 0, 1),
        (3, 2, 8),
    ]
    listings = [
        make_listing(i, movie_id, at(days=day), popularity=value)
        for i, (movie_id, day, value) in enumerate(observations)
    ]
    expected = [(MARCH_2, 1, 1, 3.0, 1.0, 2.0), (MARCH_2, 2, 2, 7.0, 5.0, 2.0)]
    check("daily_popularity_movers", expected, movie_listings=listings)


def test_poster_lag(check):
    posters = [
        (1, 0, ""),
        (1, 10.9, "/p"),
        (1, 50, "/p"),
        (2, 0, None),
        (2, 30, "/p"),
        (3, 0, ""),
        (4, 0, "/p"),
    ]
    listings = [
        make_listing(i, movie_id, at(seconds=lag), poster_path=path)
        for i, (movie_id, lag, path) in enumerate(posters)
    ]
    listings += [make_listing(9, 5, poster_path=None, original_language=None)]
    check(
        "poster_arrival_lag",
        [("en", 3, 2, 10, 30), (None, 1, 0, None, None)],
        movie_listings=listings,
    )


def test_reconciliation(check):
    catalog = [
        movie(1, vote_average=math.nan),
        movie(2, title=None, vote_count=11),
        movie(3),
    ]
    published_rows = [
        row | {"genre_ids": "1"}
        for row in (movie(1, vote_average=math.nan, overview="x"), movie(2), movie(4))
    ]
    expected = [
        (2, "stale", ["title", "vote_count"]),
        (3, "unpublished", []),
        (4, "withdrawn", []),
    ]
    check(
        "catalog_reconciliation",
        expected,
        catalog_movies=catalog,
        published_movies=published_rows,
    )


def test_translation_coverage(check):
    catalog = [
        movie(1, overview=" ", backdrop_path="/b"),
        movie(2, title=""),
        movie(3, release_date="2024"),
    ]
    expected = [("en", 2024, 2, 1, 1, 2, 1, 0.5), ("en", None, 1, 1, 0, 1, 0, 0.0)]
    check("translation_coverage", expected, catalog_movies=catalog)


def test_language_genre_cube(check):
    rows = published(
        original_language=[None, None, "en", "en"],
        genre=["Farce", "Farce", "Farce", "Heist"],
        poster_path=["empty", "/p", "/p", "empty"],
        original_title=["a", "a", "b", None],
    )
    expected = [
        ("both", None, "Farce", 2, 1, 1),
        ("language", None, None, 2, 1, 1),
        ("language", "en", None, 2, 1, 1),
        ("genre", None, "Farce", 3, 1, 2),
        ("total", None, None, 4, 2, 2),
    ]
    check("language_genre_cube", expected, published_movies=rows)


def test_unknown_genre_ids(check):
    listings = [
        make_listing(1, 1, genre_ids=[9, 9, 1, None]),
        make_listing(2, None, at(days=1), genre_ids=[8, 9]),
    ] * 2
    expected = [(9, 2, 1, START, at(days=1)), (8, 1, 0, at(days=1), at(days=1))]
    check("unknown_genre_ids", expected, movie_listings=listings)


MIXED_GENRES = [
    movie(1, genre_ids=[2, 1, 1], popularity=4.0, vote_average=9.0, vote_count=30),
    movie(2, genre_ids=[1, 99], popularity=4.0, vote_average=5.0),
    movie(
        3,
        genre_ids=[40, 2, 1],
        popularity=-1.0,
        vote_count=0,
        release_date="2023-12-26",
    ),
    movie(4, genre_ids=[40], adult=None, release_date=""),
    movie(5, genre_ids=[99]),
]


def test_genre_monthly_stats_top_movies_and_release_calendar(check):
    unrated = [
        (genre_id, "2023-12", name, 1, None, 0, None)
        for genre_id, name in [(1, "Farce"), (2, "Heist"), (40, "Quest")]
    ]
    rated = [
        (1, "2024-03", "Farce", 2, 4.0, 40, 8.0),
        (2, "2024-03", "Heist", 1, 4.0, 30, 9.0),
    ]
    check("genre_month_stats", unrated + rated, catalog_movies=MIXED_GENRES)

    expected_ranks = [(1, 1, 1), (1, 2, 2), (1, 3, 3), (2, 1, 1), (2, 2, 3), (40, 1, 3)]
    check(
        "top_movies_per_genre",
        expected_ranks,
        "genre_id place id",
        catalog_movies=MIXED_GENRES,
    )

    expected_calendar = [
        (date(2024, 1, 1), 0, 1),
        (MARCH_1, 2, 2),
        *[(date(2024, 3, day), 0, 2) for day in range(2, 8)],
    ]
    columns = "release_day releases releases_7d"
    predicate = "genre_id = 1 AND releases_7d > 0"
    check(
        "release_calendar",
        expected_calendar,
        columns,
        predicate,
        catalog_movies=MIXED_GENRES,
    )


def test_genre_pair_lift_and_frequent_itemsets(check):
    expected_lifts = [
        (1, 2, "Farce", "Heist", 2, 8 / 6),
        (1, 40, "Farce", "Quest", 1, 4 / 6),
        (2, 40, "Heist", "Quest", 1, 1.0),
    ]
    check("genre_pair_lift", expected_lifts, catalog_movies=MIXED_GENRES)
    support_counts = {
        "1": 3,
        "2": 2,
        "40": 2,
        "1, 2": 2,
        "1, 40": 1,
        "2, 40": 1,
        "1, 2, 40": 1,
    }
    expected_itemsets = [
        (ids, ids.count(",") + 1, movie_count, movie_count / 4)
        for ids, movie_count in support_counts.items()
    ]
    check("frequent_genre_sets", expected_itemsets, catalog_movies=MIXED_GENRES)


def test_near_duplicate_titles_and_duplicate_clusters(check):
    catalog = [
        movie(1, original_title="Night  Train "),
        movie(2, original_title="NIGHT TRAIN", poster_path="/shared"),
        movie(3, original_title="Night Rain", poster_path="/shared"),
        movie(
            4, original_title="Night Rain", poster_path="", release_date="2024-03-02"
        ),
        movie(5, original_title="Train", poster_path=""),
        movie(6, original_title="Trains"),
    ]
    check(
        "near_duplicate_titles",
        [("2024-03-01", "night rain", "night train", 1, 2, 3, 1)],
        catalog_movies=catalog,
    )
    expected_clusters = [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
        (6, 6, 1),
    ]
    check("duplicate_movie_clusters", expected_clusters, catalog_movies=catalog)
