"""Explicit schemas for all stored tables. The pipeline does not rely on schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
STRINGS = ArrayType(STRING)
POPULARITY = DecimalType(10, 2)
POPULARITY_TOTAL = DecimalType(20, 2)


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LANDED = {
    "api_responses": struct(
        response_id=LONG,
        endpoint=STRING,
        request_key=STRING,
        fetched_at=TIMESTAMP,
        status=INT,
        body=STRING,
    ),
    "record_batches": struct(
        batch_id=LONG,
        received_at=TIMESTAMP,
        output_key=STRING,
        records=STRING,
        input_key=STRING,
    ),
}

RAW = {
    "content_ids": struct(id=STRING, type=STRING, ext_id=STRING),
    "stg_popularity": struct(
        id=STRING, type=STRING, ext_id=STRING, popularity=DOUBLE, load_date=STRING
    ),
}

_TITLE_FIELDS = dict(
    content_id=STRING,
    content_type=STRING,
    primary_title=STRING,
    original_title=STRING,
    release_date=STRING,
    trailer=STRING,
    runtime_minutes=INT,
    content_poster=STRING,
    average_rating=DOUBLE,
    vote_count=INT,
    content_homepage=STRING,
    overview=STRING,
    original_language=STRING,
    status=STRING,
    tagline=STRING,
    budget=LONG,
    revenue=LONG,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
)
_SEASON_FIELDS = dict(
    content_id=STRING,
    season_number=INT,
    air_date=STRING,
    episode_count=INT,
    name=STRING,
    overview=STRING,
    poster_path=STRING,
)
_EPISODE_FIELDS = dict(
    content_id=STRING,
    season_number=INT,
    episode_number=INT,
    primary_title=STRING,
    original_title=STRING,
    runtime_minutes=INT,
    average_rating=DOUBLE,
    vote_count=INT,
    still_path=STRING,
    episode_type=STRING,
    air_date=STRING,
)
_PERSON_FIELDS = dict(
    person_id=STRING, person_name=STRING, person_homepage=STRING, person_poster=STRING
)
_ROLE_FIELDS = dict(role_type=STRING, character_names=STRINGS, order_no=INT)

STAGING = {
    "content_detail": struct(**_TITLE_FIELDS),
    "content_person": struct(content_id=STRING, **_PERSON_FIELDS, **_ROLE_FIELDS),
    "content_genre": struct(content_id=STRING, genre_name=STRING),
    "content_interest": struct(content_id=STRING, interest_name=STRING),
    "content_production": struct(
        content_id=STRING, company_id=LONG, company_name=STRING, company_poster=STRING
    ),
    "content_network": struct(
        content_id=STRING, network_id=LONG, network_poster=STRING, network_name=STRING
    ),
    "content_season": struct(**_SEASON_FIELDS),
    "content_episode": struct(**_EPISODE_FIELDS),
    "content_error": struct(content_id=STRING, error=STRING),
}

# These tables may be missing if a pipeline run has no series, or its titles have no sub-genres.
OPTIONAL_STAGING = frozenset(
    {"content_interest", "content_network", "content_season", "content_episode"}
)

DIMENSIONS = {
    "dim_content": struct(**_TITLE_FIELDS),
    "dim_person": struct(**_PERSON_FIELDS),
    "dim_genre": struct(genre_name=STRING),
    "dim_interest": struct(interest_name=STRING),
    "dim_production_company": struct(
        company_id=LONG, company_name=STRING, company_poster=STRING
    ),
    "dim_network": struct(network_id=LONG, network_name=STRING, network_poster=STRING),
    "dim_season": struct(season_key=STRING, **_SEASON_FIELDS),
    "dim_episode": struct(episode_key=STRING, season_key=STRING, **_EPISODE_FIELDS),
}

BRIDGES = {
    "bridge_content_person": struct(
        content_id=STRING, person_id=STRING, **_ROLE_FIELDS
    ),
    "bridge_content_genre": struct(content_id=STRING, genre_name=STRING),
    "bridge_content_interest": struct(content_id=STRING, interest_name=STRING),
    "bridge_content_company": struct(content_id=STRING, company_id=LONG),
    "bridge_content_network": struct(content_id=STRING, network_id=LONG),
}

FACT_TABLE = "fact_popularity"
FACT = struct(
    load_date=DATE,
    content_id=STRING,
    rank=INT,
    popularity=POPULARITY,
    rank_change=INT,
    is_new_joiner=BOOLEAN,
    is_leaver=BOOLEAN,
)

GOLD = {**DIMENSIONS, **BRIDGES, FACT_TABLE: FACT}

TABLES = {**LANDED, **RAW, **STAGING, **GOLD}
