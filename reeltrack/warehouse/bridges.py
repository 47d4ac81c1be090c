"""Bridge tables that hold the distinct links from titles to people, tags and organisations."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrack import schemas
from reeltrack.operators.joins import skew_join
from reeltrack.warehouse.dimensions import resolve_key_column


@dataclass(frozen=True)
class Bridge:
    """A bridge definition: its source staging table and the foreign key to the linked dimension."""

    source: str
    key: str


BRIDGES = {
    "bridge_content_person": Bridge("content_person", "person_id"),
    "bridge_content_genre": Bridge("content_genre", "genre_name"),
    "bridge_content_interest": Bridge("content_interest", "interest_name"),
    "bridge_content_company": Bridge("content_production", "company_id"),
    "bridge_content_network": Bridge("content_network", "network_id"),
}


def get_staged_links(name: str, staging_df: DataFrame) -> DataFrame:
    """Return the staged links with a non-null foreign key to the linked dimension.

    That dimension is built from the same staging rows, so it contains every non-null key and no join is needed.
    """
    columns = [
        resolve_key_column(column, staging_df) for column in schemas.BRIDGES[name].names
    ]
    return staging_df.select(*columns).filter(
        F.isnotnull(resolve_key_column(BRIDGES[name].key, staging_df))
    )


def filter_links_to_known_titles(links: DataFrame, title_ids: DataFrame) -> DataFrame:
    """Return the distinct links whose ``content_id`` is in ``title_ids``, which must already be deduplicated."""
    return skew_join(links, title_ids, "content_id", "semi").distinct()


def build_bridge(name: str, staging_df: DataFrame, title_ids: DataFrame) -> DataFrame:
    """Build a bridge table from its staging table, with referential integrity to both dimensions."""
    return filter_links_to_known_titles(get_staged_links(name, staging_df), title_ids)
