"""Enrichment: join each id to both sources' payloads and flatten them into the nine staging tables."""

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltrack import schemas
from reeltrack.functions.numbers import numeric_text
from reeltrack.functions.payloads import BLANK, OBJECT
from reeltrack.functions.text import has_text, build_image_url
from reeltrack.ingest.responses import answers, season_request_key
from reeltrack.operators.joins import skew_join

IMAGE_PREFIX = "https://image.example/t/p/w92"
SERIES_TYPE = "tvSeries"
UNKNOWN_ID = "UNKNOWN"

# Mappings from staging column to payload field. The first is shared by titles and episodes.
_RATED_FIELDS = {
    "primary_title": "primaryTitle",
    "original_title": "originalTitle",
    "runtime_minutes": "runtimeMinutes",
    "average_rating": "averageRating",
    "vote_count": "numVotes",
}
_TITLE_FIELDS = {
    **_RATED_FIELDS,
    "release_date": "releaseDate",
    "trailer": "trailer",
    "content_poster": "primaryImage",
}
_DETAIL_FIELDS = {
    "content_homepage": "homepage",
    **{
        name: name
        for name in (
            "overview",
            "original_language",
            "status",
            "tagline",
            "budget",
            "revenue",
        )
    },
}

# The (title, detail) payload fields required by each staging table.
_PAYLOAD_FIELDS_BY_TABLE = {
    "content_detail": (_TITLE_FIELDS.values(), _DETAIL_FIELDS.values()),
    "content_person": (["directors", "cast"], ["created_by"]),
    "content_genre": (["genres"], []),
    "content_interest": (["interests"], []),
    "content_production": ([], ["production_companies"]),
    "content_network": ([], ["networks"]),
    "content_season": ([], ["seasons"]),
    "content_episode": (["episodes"], ["seasons"]),
    "content_error": ([], []),
}


def has_required_fields() -> Column:
    return has_text(F.col("id")) & has_text(F.col("type")) & has_text(F.col("ext_id"))


def id_or_unknown(title_id: Column) -> Column:
    """Return the id used to stage or quarantine a row, falling back to ``UNKNOWN_ID``."""
    return F.when(has_text(title_id), title_id).otherwise(UNKNOWN_ID)


def payload_error(title_shape: Column, detail_shape: Column) -> Column:
    """Return the payloads' error code, or null if valid. The detail payload may be missing but not malformed."""
    return F.when(title_shape.isNull() | (title_shape == BLANK), "title_empty").when(
        (title_shape != OBJECT) | ~detail_shape.isin(OBJECT, BLANK), "malformed_payload"
    )


def match_payloads(
    ids: DataFrame, responses: DataFrame, tables: Iterable[str] = schemas.STAGING
) -> DataFrame:
    """Join ids to their ``title`` and ``detail`` payloads, pruned to the fields ``tables`` need, and add ``error``."""
    table_fields = [_PAYLOAD_FIELDS_BY_TABLE[table] for table in tables]
    title_fields = {field for fields, _ in table_fields for field in fields}
    detail_fields = {field for _, fields in table_fields for field in fields}
    matched = ids
    for endpoint, key, fields in (
        ("detail", "ext_id", detail_fields),
        ("title", "id", title_fields),
    ):
        payloads = answers(responses, endpoint, fields).select(
            F.col("request_key").alias(key),
            F.col("shape").alias(f"{endpoint}_shape"),
            F.col("payload").alias(endpoint),
        )
        matched = skew_join(matched, payloads, key, "left")
    error = F.when(~has_required_fields(), "missing_required_fields").otherwise(
        payload_error(F.col("title_shape"), F.col("detail_shape"))
    )
    return matched.select(
        F.col("id").alias("content_id"),
        "type",
        "ext_id",
        "title",
        "detail",
        error.alias("error"),
    )


def _map_payload_fields(
    payload_col: str, field_mapping: dict[str, str]
) -> dict[str, Column]:
    columns = {name: F.col(payload_col)[field] for name, field in field_mapping.items()}
    if "average_rating" in columns:
        columns["average_rating"] = numeric_text(columns["average_rating"])
    return columns


def _build_credit(**values: Column) -> Column:
    """Build a credit struct from ``values``, filling missing fields with null."""
    fields = schemas.STAGING["content_person"].fields[1:]
    return F.struct(
        *(
            values.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name)
            for field in fields
        )
    )


def _build_director_credit(person: Column) -> Column:
    return _build_credit(
        person_id=person["id"],
        person_name=person["fullName"],
        person_homepage=person["url"],
        role_type=F.lit("director"),
    )


def _build_cast_credit(person: Column, index: Column) -> Column:
    return _build_credit(
        person_id=person["id"],
        person_name=person["fullName"],
        person_homepage=person["url"],
        person_poster=person["primaryImage"],
        role_type=person["job"],
        character_names=F.coalesce(person["characters"], F.array()),
        order_no=index + 1,
    )


def _build_creator_credit(person: Column, index: Column) -> Column:
    return _build_credit(
        person_id=person["id"],
        person_name=person["name"],
        role_type=F.lit("creator"),
        order_no=index + 1,
    )


@dataclass(frozen=True)
class Enrichment:
    """Builds the staging tables for one run. ``matched`` comes from ``match_payloads``; ``run_time`` is in UTC."""

    matched: DataFrame
    responses: DataFrame
    run_time: dt.datetime
    image_prefix: str = IMAGE_PREFIX

    def table(self, name: str) -> DataFrame:
        """Build the named staging table. Cleaning and merging happen downstream, in the star schema."""
        builders = {
            "content_detail": self._details,
            "content_person": self._credits,
            "content_genre": lambda: self._elements("title.genres", "genre_name"),
            "content_interest": lambda: self._elements(
                "title.interests", "interest_name"
            ),
            "content_production": lambda: self._organisations(
                "detail.production_companies", "company"
            ),
            "content_network": lambda: self._organisations(
                "detail.networks", "network"
            ),
            "content_season": self._seasons,
            "content_episode": self._episodes,
            "content_error": self._errors,
        }
        return builders[name]().select(*schemas.STAGING[name].names)

    @property
    def _accepted(self) -> DataFrame:
        return self.matched.filter(F.isnull("error"))

    @property
    def _series(self) -> DataFrame:
        return self._accepted.filter(F.col("type") == SERIES_TYPE)

    def _image(self, path_col: str) -> Column:
        return build_image_url(self.image_prefix, F.col(path_col))

    def _errors(self) -> DataFrame:
        return self.matched.filter(F.isnotnull("error")).withColumn(
            "content_id", id_or_unknown(F.col("content_id"))
        )

    def _details(self) -> DataFrame:
        run_timestamp = F.lit(self.run_time.isoformat()).cast(schemas.TIMESTAMP)
        metadata = {
            "content_type": F.col("type"),
            "created_at": run_timestamp,
            "updated_at": run_timestamp,
        }
        return self._accepted.withColumns(
            metadata
            | _map_payload_fields("title", _TITLE_FIELDS)
            | _map_payload_fields("detail", _DETAIL_FIELDS)
        )

    def _elements(self, array_col: str, output_col: str) -> DataFrame:
        return self._accepted.select(
            "content_id", F.explode(array_col).alias(output_col)
        )

    def _organisations(self, array_col: str, prefix: str) -> DataFrame:
        return self._elements(array_col, "entry").select(
            "content_id",
            F.col("entry.id").alias(f"{prefix}_id"),
            F.col("entry.name").alias(f"{prefix}_name"),
            self._image("entry.logo_path").alias(f"{prefix}_poster"),
        )

    def _credits(self) -> DataFrame:
        credit_arrays = F.array(
            F.transform("title.directors", _build_director_credit),
            F.transform("title.cast", _build_cast_credit),
            F.transform("detail.created_by", _build_creator_credit),
        )
        credits = self._accepted.select(
            "content_id", F.explode(credit_arrays).alias("credits")
        )
        return credits.select("content_id", F.inline("credits"))

    def _seasons(self) -> DataFrame:
        seasons = self._series.select(
            "content_id", "ext_id", F.inline("detail.seasons")
        )
        return seasons.withColumn("poster_path", self._image("poster_path"))

    def _episodes(self) -> DataFrame:
        """Left join the second source's episodes to the first source's titles and ratings."""
        request_key = season_request_key(F.col("ext_id"), F.col("season_number"))
        seasons = self._seasons().select(
            "content_id", "season_number", request_key.alias("request_key")
        )
        season_payloads = answers(self.responses, "season").filter(
            F.col("shape") == OBJECT
        )
        episodes = skew_join(seasons, season_payloads, "request_key").select(
            "content_id", "season_number", F.inline("payload.episodes")
        )
        episodes = episodes.withColumn(
            "place", _episode_join_key(F.col("season_number"), F.col("episode_number"))
        )
        ratings = (
            self._series.select(
                "content_id", F.posexplode("title.episodes").alias("index", "rated")
            )
            .groupBy(
                "content_id",
                _episode_join_key(
                    F.col("rated.seasonNumber"), F.col("rated.episodeNumber")
                ).alias("place"),
            )
            .agg(F.min_by("rated", "index").alias("rated"))
        )
        enriched = skew_join(episodes, ratings, ["content_id", "place"], "left")
        return enriched.withColumns(
            {
                "still_path": self._image("still_path"),
                **_map_payload_fields("rated", _RATED_FIELDS),
            }
        )


def _episode_join_key(season_number: Column, episode_number: Column) -> Column:
    """Build a composite (season, episode) join key. It is null-safe because nulls compare equal inside a struct."""
    return F.struct(season_number.alias("season"), episode_number.alias("episode"))
