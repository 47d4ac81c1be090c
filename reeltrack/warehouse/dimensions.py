"""Dimension tables with one record per key, built from staging data with duplicate and late-arriving rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrack import schemas
from reeltrack.functions.text import episode_key, season_key
from reeltrack.operators.dedup import deduplicate_by_key
from reeltrack.operators.joins import broadcast_if_small, union_all

_WIDE_COLUMN = "overview"


@dataclass(frozen=True)
class Dimension:
    """A dimension definition: its ``source`` staging table and how to deduplicate it.

    For each key, the row with the highest value in the ``greatest`` column is kept. Ties go to the row that
    sorts first.
    """

    source: str
    keys: tuple[str, ...]
    greatest: str | None = None


DIMENSIONS = {
    "dim_content": Dimension("content_detail", ("content_id",), greatest="updated_at"),
    "dim_person": Dimension("content_person", ("person_id",)),
    "dim_genre": Dimension("content_genre", ("genre_name",)),
    "dim_interest": Dimension("content_interest", ("interest_name",)),
    "dim_production_company": Dimension("content_production", ("company_id",)),
    "dim_network": Dimension("content_network", ("network_id",)),
    "dim_season": Dimension(
        "content_season", ("content_id", "season_number"), greatest="episode_count"
    ),
    "dim_episode": Dimension(
        "content_episode",
        ("content_id", "season_number", "episode_number"),
        greatest="vote_count",
    ),
}


def resolve_key_column(key: str, df: DataFrame) -> str:
    """Return the column to use for ``key`` in ``df``. Legacy network data without IDs is keyed by name."""
    return "network_name" if key == "network_id" and key not in df.columns else key


def build_dimension(name: str, staging_df: DataFrame) -> DataFrame:
    """Build a full dimension table from its staging table."""
    df = build_dimension_columns(name, staging_df, _attributes(name, staging_df))
    schema_columns = schemas.DIMENSIONS[name].names
    if "season_key" in schema_columns:
        df = df.withColumn(
            "season_key", season_key(F.col("content_id"), F.col("season_number"))
        )
    if "episode_key" in schema_columns:
        key = episode_key(
            F.col("content_id"), F.col("season_number"), F.col("episode_number")
        )
        df = df.withColumn("episode_key", key)
    return df.select(*(column for column in schema_columns if column in df.columns))


def build_dimension_columns(
    name: str, staging_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Build only a dimension's keys and the requested ``columns``, with the same values as the full dimension.

    Attributes after the last requested one are pruned, as they could only break ties between rows that match on
    every requested column. The wide ``overview`` column is also kept out of sorts and shuffles: unless requested,
    it is read only for keys whose tied rows conflict, and not at all if there are no conflicts.
    """
    dimension = DIMENSIONS[name]
    keys = [resolve_key_column(key, staging_df) for key in dimension.keys]
    if not columns:
        return staging_df.select(*keys).distinct()
    attributes = _attributes(name, staging_df)
    sort_columns = attributes[: max(map(attributes.index, columns)) + 1]
    if dimension.greatest and dimension.greatest not in sort_columns:
        sort_columns.append(dimension.greatest)
    df = staging_df.select(*keys, *sort_columns)
    if _WIDE_COLUMN in sort_columns and _WIDE_COLUMN not in columns:
        df = _prune_attributes(df, keys, dimension.greatest, columns)
    return deduplicate_by_key(df, keys, dimension.greatest).select(*keys, *columns)


def _prune_attributes(
    df: DataFrame, keys: Sequence[str], order_column: str, columns: Sequence[str]
) -> DataFrame:
    """Prune attributes not in ``columns``, except for the keys that need them as tiebreakers."""
    pruned_df = df.select(
        *(name for name in df.columns if name in (*keys, order_column, *columns))
    )
    key = F.struct(*keys).alias("_key")
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    ties = pruned_df.groupBy(*keys, order_column).agg(
        (F.min(row_hash) != F.max(row_hash)).alias("disagree")
    )
    conflicts = ties.filter("disagree").select(key)
    conflict_count = conflicts.count()
    if not conflict_count:
        return pruned_df
    conflicts = broadcast_if_small(conflicts, conflict_count)
    inputs = {"semi": df, "anti": pruned_df}
    return union_all(
        left.select("*", key).join(conflicts, "_key", how)
        for how, left in inputs.items()
    ).drop("_key")


def _attributes(name: str, staging_df: DataFrame) -> list[str]:
    non_key_columns = set(staging_df.columns) - {
        resolve_key_column(key, staging_df) for key in DIMENSIONS[name].keys
    }
    return [
        column for column in schemas.DIMENSIONS[name].names if column in non_key_columns
    ]
