"""Explicit schemas for records, pages and stored tables. Schemas are never inferred from data."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_FLAG = BooleanType()
_TIME = TimestampNTZType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _page_schema(record_schema: StructType) -> StructType:
    return _struct(
        page=_LONG,
        results=ArrayType(record_schema),
        total_pages=_LONG,
        total_results=_LONG,
    )


def _fields(schema: StructType) -> dict[str, DataType]:
    return {field.name: field.dataType for field in schema}


PAGE_SIZE = 20
KINDS = ("movie", "tv")

RECORD = _struct(
    adult=_FLAG,
    backdrop_path=_TEXT,
    genre_ids=ArrayType(_LONG),
    id=_LONG,
    original_language=_TEXT,
    original_title=_TEXT,
    overview=_TEXT,
    popularity=_DOUBLE,
    poster_path=_TEXT,
    release_date=_TEXT,
    title=_TEXT,
    video=_FLAG,
    vote_average=_DOUBLE,
    vote_count=_LONG,
)
PAGE = _page_schema(RECORD)

# Maps movie field names to their equivalents in TV records.
TV_FIELD_NAMES = {
    "title": "name",
    "original_title": "original_name",
    "release_date": "first_air_date",
}
MOVIE_OR_TV_RECORD = _struct(
    **_fields(RECORD), **dict.fromkeys(TV_FIELD_NAMES.values(), _TEXT)
)
MOVIE_OR_TV_PAGE = _page_schema(MOVIE_OR_TV_RECORD)
PAGE_SCHEMA_BY_KIND = {"movie": PAGE, "tv": MOVIE_OR_TV_PAGE}

LANDED_RECORD = _struct(
    file_path=_TEXT,
    slot=IntegerType(),
    page=_LONG,
    total_pages=_LONG,
    total_results=_LONG,
    **_fields(RECORD),
)
QUARANTINED_FILE = _struct(file_path=_TEXT, status=_TEXT, body=BinaryType())

CURATED = _struct(
    backdrop_path=_TEXT,
    genre_ids=_TEXT,
    id=_LONG,
    original_language=_TEXT,
    original_title=_TEXT,
    overview=_TEXT,
    popularity=_DOUBLE,
    poster_path=_TEXT,
    release_date=_TEXT,
    title=_TEXT,
    vote_average=_DOUBLE,
    vote_count=_LONG,
    genre=_TEXT,
)
PUBLISHED = _struct(**({"id": _LONG} | _fields(CURATED)), fetched_at=_TIME)
GENRES = _struct(id_cat=_LONG, category=_TEXT)

TABLES = {
    "genres": GENRES,
    "catalog_movies": _struct(**({"id": _LONG} | _fields(RECORD))),
    "pull_runs": _struct(
        pull_id=_LONG,
        started_at=_TIME,
        kind=_TEXT,
        delay_days=IntegerType(),
        original_language=_TEXT,
        container=_TEXT,
        local_only=_FLAG,
    ),
    "landing_files": _struct(file_path=_TEXT, landed_at=_TIME, body=_TEXT),
    "movie_pages": _struct(
        file_id=_LONG, pull_id=_LONG, fetched_at=_TIME, landed_at=_TIME, **_fields(PAGE)
    ),
    "movie_listings": _struct(
        listing_id=_LONG,
        pull_id=_LONG,
        fetched_at=_TIME,
        landed_at=_TIME,
        page=_LONG,
        total_pages=_LONG,
        total_results=_LONG,
        **_fields(RECORD),
    ),
    "published_movies": PUBLISHED,
}
