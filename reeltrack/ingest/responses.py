"""Select the response to use for each request from the landed attempts, and parse its body."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from reeltrack.functions.payloads import (
    SENTINEL_FIELD,
    OBJECT,
    json_shape,
    starts_with_json_field,
    parse_with_sentinel,
)
from reeltrack.schemas import DOUBLE, INT, LONG, STRING, STRINGS, struct

OK = 200
NOT_FOUND = 404

REQUEST_KEY_COLUMNS = ["endpoint", "request_key"]
LIST_ENDPOINTS = ("movie_list", "series_list")


def _array_of_structs(**fields: DataType) -> ArrayType:
    return ArrayType(struct(**fields))


_LIST_PAGE_SCHEMA = _array_of_structs(id=STRING, type=STRING)
_ORGANISATIONS_SCHEMA = _array_of_structs(id=LONG, name=STRING, logo_path=STRING)

# Response body schema per endpoint. Ratings and person ids arrive as numbers or strings, so they are read as strings.
BODY_SCHEMAS = {
    "movie_list": _LIST_PAGE_SCHEMA,
    "series_list": _LIST_PAGE_SCHEMA,
    "id_map": struct(extId=STRING),
    "title": struct(
        primaryTitle=STRING,
        originalTitle=STRING,
        releaseDate=STRING,
        trailer=STRING,
        runtimeMinutes=INT,
        primaryImage=STRING,
        averageRating=STRING,
        numVotes=INT,
        genres=STRINGS,
        interests=STRINGS,
        directors=_array_of_structs(id=STRING, fullName=STRING, url=STRING),
        cast=_array_of_structs(
            id=STRING,
            fullName=STRING,
            url=STRING,
            primaryImage=STRING,
            job=STRING,
            characters=STRINGS,
        ),
        episodes=_array_of_structs(
            seasonNumber=INT,
            episodeNumber=INT,
            primaryTitle=STRING,
            originalTitle=STRING,
            runtimeMinutes=INT,
            averageRating=STRING,
            numVotes=INT,
        ),
    ),
    "detail": struct(
        homepage=STRING,
        overview=STRING,
        original_language=STRING,
        status=STRING,
        tagline=STRING,
        budget=LONG,
        revenue=LONG,
        popularity=DOUBLE,
        production_companies=_ORGANISATIONS_SCHEMA,
        networks=_ORGANISATIONS_SCHEMA,
        created_by=_array_of_structs(id=STRING, name=STRING),
        seasons=_array_of_structs(
            season_number=INT,
            air_date=STRING,
            episode_count=INT,
            name=STRING,
            overview=STRING,
            poster_path=STRING,
        ),
    ),
    "season": struct(
        episodes=_array_of_structs(
            episode_number=INT, still_path=STRING, episode_type=STRING, air_date=STRING
        )
    ),
}


def season_request_key(ext_id: Column, season_number: Column) -> Column:
    return F.concat(ext_id, F.lit("/season/"), season_number.cast("string"))


def answers(
    responses: DataFrame, endpoint: str, fields: set[str] | None = None
) -> DataFrame:
    """Return the first successful response, in landing order, for each request to an endpoint.

    The result has ``request_key``, ``response_id``, ``shape`` and ``payload``. Later attempts are ignored. The
    payload contains the given top-level ``fields`` (default: all) and is only valid if ``shape`` is the one expected
    for the endpoint. Bodies are parsed before the aggregation, so only those fields are shuffled.
    """
    successes = responses.filter(
        (F.col("endpoint") == endpoint) & (F.col("status") == OK)
    )
    schema = BODY_SCHEMAS[endpoint]
    body = F.col("body")
    if isinstance(schema, StructType):
        selected_fields = [
            field for field in schema if fields is None or field.name in fields
        ]
        parsed = _parse_object_body(
            successes, StructType([*selected_fields, SENTINEL_FIELD])
        )
    else:
        parsed = successes.withColumns(
            {"shape": json_shape(body), "payload": F.from_json(body, schema)}
        )
    response = F.struct("response_id", "shape", "payload")
    first_responses = parsed.groupBy("request_key").agg(
        F.min_by(response, "response_id").alias("answer")
    )
    return first_responses.select("request_key", "answer.*")


def _parse_object_body(responses: DataFrame, schema: StructType) -> DataFrame:
    """Add ``shape`` and ``payload``. Well-formed bodies are parsed once; only the rest take the slower fallback."""
    body = F.col("body")
    is_well_formed = F.get("values", 1)[SENTINEL_FIELD.name] & starts_with_json_field(
        body
    )
    return responses.withColumn(
        "values", parse_with_sentinel(body, schema)
    ).withColumns(
        {
            "shape": F.when(is_well_formed, OBJECT).otherwise(json_shape(body)),
            "payload": F.when(is_well_formed, F.get("values", 0)).otherwise(
                F.from_json(body, schema)
            ),
        }
    )
