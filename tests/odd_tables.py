"""Small test tables dominated by edge-case values. All data, including the malformed files, is synthetic."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from pagereel.schemas import TABLES, TV_FIELD_NAMES
from tests.rows import GENRES, make_arrow_table

SKEWED_ID = 7
IDS = [-5, 0, SKEWED_ID, 2**40, 2**63 - 1, -(2**63), *range(100, 400)]
TEXTS = [
    None,
    "",
    " ",
    "empty",
    "None",
    "a NULL b",
    " nAn ",
    "nano",
    "Untitled",
    "untitled",
    "Untitled ",
    "Night  Train",
    " night train",
    "Night Trains",
    "Night Brain",
    "Night Tain",
    "Night Tr😀in",
    "Night Tr😁in",
    "Night Tráin",
    "Night Tráin",
    "Nightt Train",
    "Night\tTrain",
    'say "hi", twice',
    '"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "cr\rand\r\ncrlf\r",
    "\n",
    "# 100% _o'clock_",
    "夜の列車は行く",
    "夜の列車が行く",
]
DATES = [
    *["2024-03-01", "2024-02-29"] * 8,
    *[
        "2023-12-26",
        "2023-12-25",
        "2024-01-01",
        "2024-01-30",
        "2024-01-31",
        "2024-03-02",
        "2024-03-05",
        "2024-03-09",
    ],
    *[
        "2024-03-23",
        "2024-03-24",
        "2024-03-25",
        "2024-03-30",
        "2024-03-31",
        "2024-04-01",
        "1888-10-14",
        "9999-12-31",
    ],
    *[
        None,
        "",
        "2023-02-29",
        "2024-02-30",
        "2024-3-1",
        "2024",
        "0000-01-01",
        "2024-02-29 ",
        "2024-02-29\n",
    ],
    *["2024-02-29T00", " 2024-03-01", "２０２４-03-01"],
]
MALFORMED_BODIES = [
    "",
    " \t\r\n",
    "<html>gateway timeout</html>",
    '{"page": 1, "results": [{"id": 1',
    '{"page": 1} trailing',
    '{"page": 1}{"page": 2}',
    '[{"page": 1}]',
    "null",
    "{}",
    '{"error_code": 7, "page": null}',
    '{"page": "1"}',
    '{"page": 1.5}',
    '{"page": 1, "results": {}}',
    '{"page": 1, "results": "[{}]"}',
    '{"page": 1, "results": [7, "{}", [], {"Id": 1e3}]}',
    '{"page": 1, "results": [{"id": 1}, {"popularity": "NaN"}]}',
    '{"page": 1, "results": [{"genre_ids": [1, "2"]}]}',
    '{"results": [{"adult": 0}]}',
]


class _RowFactory(random.Random):
    def time(self) -> datetime:
        """Return a random timestamp near a month end or a DST transition. Ties are frequent."""
        day = self.choice(
            [datetime(2024, 1, 29), datetime(2024, 2, 28), datetime(2024, 3, 8)]
        )
        hours = self.choice([0, 1, 2, 23]) + 24 * self.randrange(5)
        return day + timedelta(
            hours=hours, microseconds=self.choice([0, 0, 0, 1, 1_800_999_999])
        )

    def landing(self, fetched_at: datetime) -> datetime:
        return fetched_at + timedelta(
            seconds=self.choice([-0.5, 0, 10, 3600, 3600.5, 3601, 2_000_000])
        )

    def genre_ids(self) -> list | None:
        return self.choice(
            [
                None,
                *[
                    self.choices([1, 1, 2, 3, 40, 99, -1, None], k=size)
                    for size in range(6)
                ],
            ]
        )

    def record(self, movie_id: int | None) -> dict:
        return {
            "adult": self.choice([False] * 10 + [True, None]),
            "backdrop_path": self.choice(
                [None, "", "/shared.jpg", f"/b{movie_id}.jpg"]
            ),
            "genre_ids": self.genre_ids(),
            "id": movie_id,
            "original_language": self.choice(
                ["en"] * 10 + ["pt", "pt", "EN", "en ", "", None]
            ),
            "original_title": self.choice(TEXTS),
            "overview": self.choice(TEXTS + [""] * 10),
            "popularity": self.choice(
                [
                    None,
                    math.nan,
                    math.inf,
                    -math.inf,
                    -1.0,
                    -0.0,
                    0.0,
                    1e-7,
                    *range(1, 9),
                ]
            ),
            "poster_path": self.choice(
                [None, None, "", "/shared.jpg", *[f"/p{self.randrange(150)}.jpg"] * 4]
            ),
            "release_date": self.choice(DATES),
            "title": self.choice(TEXTS),
            "video": self.choice([False] * 10 + [True, None]),
            "vote_average": self.choice([None, math.nan, -0.5, 0, 6.5, 8, 10, 10.5]),
            "vote_count": self.choice([None, -1, 0, 4, 5, 80, 2**33]),
        }

    def sighting(self) -> dict:
        """Return a random movie observation. About a third use SKEWED_ID, which mostly repeats a few states."""
        movie_id = self.choice(
            [SKEWED_ID, self.choice([None, *IDS[:12]]), self.choice(IDS)]
        )
        base_record = _RowFactory(f"{movie_id} {self.choice([0] * 6 + [1, 2])}").record(
            movie_id
        )
        random_record = self.record(movie_id)
        return base_record | {
            name: random_record[name]
            for name in ("popularity", "vote_count", "overview")
        }

    def results(self) -> list | None:
        records = [
            self.sighting() if self.random() > 0.05 else None
            for _ in range(self.randrange(1, 9))
        ]
        return self.choice([records] * 6 + [None, []])

    def delivery(self) -> dict:
        fetched_at = self.time()
        pull_id = self.choice([1, self.randrange(40), self.randrange(40)])
        boundary_pages = [-1, 0, 31, 32, 64, 4095, 4096, 9000] if pull_id < 10 else []
        return {
            "pull_id": pull_id,
            "fetched_at": fetched_at,
            "landed_at": self.landing(fetched_at),
            "page": self.choice([1, 2, 3, *boundary_pages]),
            "total_pages": self.choice(
                [None, pull_id % 5 - 1, 13_000 if pull_id < 4 else None]
            ),
            "total_results": self.choice([None, pull_id, pull_id, pull_id, 3]),
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = (
            rows + self.choices(rows, k=len(rows) // 5) + [rows[0]] * 30
        )
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))

    def run(self, pull_id: int) -> dict:
        return {
            "pull_id": pull_id,
            "started_at": self.choice(
                [self.time()] * 8 + [datetime(2023, 6, 1), datetime(2024, 4, 2)]
            ),
            "kind": self.choice(["movie"] * 5 + ["tv", "Movie"]),
            "delay_days": (
                2**31 - 1
                if pull_id == 2
                else self.choice([-(2**31), -3, -1, 0, 1, 1, 7, 30])
            ),
            "original_language": (
                "xx"
                if pull_id == 2
                else self.choice(["en", "en", "pt", "EN", "", f"l{pull_id}"])
            ),
            "container": self.choice(["bronze", "bronze", "data", "Bronze"]),
            "local_only": False,
        }

    def file(self, index: int) -> dict:
        kind = self.choice(["movie", "movie", "tv"])
        fetched_at = self.time()
        results = self.results()
        for record in filter(None, results or []):
            record.update(
                {
                    name: None
                    for name, value in record.items()
                    if repr(value) in ("nan", "inf", "-inf")
                }
            )
            record[self.choice(["runtime", "a b"])] = self.choice(
                [90, 1.0, "7", {"page": "x"}]
            )
            del record[self.choice(sorted(record))]
            if kind == "tv":
                record.update(
                    {
                        tv_name: record.pop(name, None)
                        for name, tv_name in TV_FIELD_NAMES.items()
                    }
                )
        document = {
            "total_pages": self.choice([None, 3]),
            "results": results,
            "page": self.randrange(3),
        }
        body = json.dumps(
            document, indent=self.choice([None, 2]), ensure_ascii=self.random() < 0.5
        )
        return {
            "file_path": f"raw/{kind}/{fetched_at:%Y%m%d_%H%M%S}_{self.choice([2, 10])}.json",
            "landed_at": self.landing(fetched_at),
            "body": (
                MALFORMED_BODIES[index // 3]
                if index < 3 * len(MALFORMED_BODIES)
                else body
            ),
        }

    def published(self, movie_id: int) -> dict:
        return self.record(movie_id) | {
            "backdrop_path": self.choice(["empty", "", "www.example.org/b.jpg"]),
            "poster_path": self.choice(["empty", "www.example.org/p.jpg"]),
            "genre_ids": self.choice(
                [
                    "empty",
                    "",
                    "1",
                    "2, 1",
                    "1, 1, 99",
                    "01, +2, 3,40,  1, -0, -1",
                    "9" * 19,
                ]
            ),
            "genre": self.choice(
                ["empty", "", "Farce", "Heist, Farce", "Farce, Heist", "Farce, , empty"]
            ),
            "fetched_at": self.choice([self.time(), datetime(2024, 3, 1, 23, 40)]),
        }


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    factory = _RowFactory(seed)
    listings = [
        {"listing_id": i} | factory.delivery() | factory.sighting()
        for i in range(-9, 1200)
    ]
    pages = [
        {"file_id": i, "results": factory.results()} | factory.delivery()
        for i in range(300)
    ]
    files = {
        file["file_path"]: file for file in map(factory.file, reversed(range(180)))
    }
    return {
        "genres": GENRES,
        "catalog_movies": [factory.record(movie_id) for movie_id in IDS[:-20]],
        "pull_runs": [
            factory.run(pull_id) for pull_id in range(1, 50) if pull_id != 20
        ],
        "landing_files": list(files.values()),
        "movie_pages": factory.with_copies(pages),
        "movie_listings": factory.with_copies(listings),
        "published_movies": [factory.published(movie_id) for movie_id in IDS[::2]],
    }


def write_part(
    data_dir: Path, table_name: str, rows: list[dict], part_index: int
) -> None:
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a temporary file and rename it so a running stream never reads a partial file.
    pq.write_table(make_arrow_table(table_name, rows), table_dir / "_unfinished")
    (table_dir / "_unfinished").rename(table_dir / f"part-{part_index}.parquet")


def write_tables(data_dir: Path, tables: dict[str, list[dict]], parts: int = 3) -> Path:
    """Write each table as a directory of Parquet part files. Tables missing from ``tables`` are written empty."""
    for table_name in TABLES:
        for part_index in range(parts):
            write_part(
                data_dir,
                table_name,
                tables.get(table_name, [])[part_index::parts],
                part_index,
            )
    return data_dir
