"""Map gold columns to the names, types and sort orders used in the report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrack.functions.dates import exact_date

_COMMON_RENAMES = {
    "primary_title": "title",
    "runtime_minutes": "runtime_min",
    "average_rating": "score",
    "vote_count": "total_vote",
}
REPORT_COLUMN_NAMES = {
    "dim_content": {
        **_COMMON_RENAMES,
        "content_type": "type",
        "content_poster": "poster",
        "content_homepage": "homepage",
        "original_language": "language",
    },
    "dim_person": {
        "person_name": "name",
        "person_homepage": "homepage",
        "person_poster": "poster",
    },
    "dim_genre": {"genre_name": "genre"},
    "dim_interest": {"interest_name": "sub_genre"},
    "dim_production_company": {"company_name": "company", "company_poster": "poster"},
    "dim_network": {"network_name": "network", "network_poster": "poster"},
    "dim_season": {
        "season_number": "season_no",
        "episode_count": "total_episodes",
        "poster_path": "poster",
    },
    "dim_episode": {
        **_COMMON_RENAMES,
        "season_number": "season_no",
        "episode_number": "episode_no",
        "still_path": "poster",
    },
}

# Sort keys for labels that should not be sorted lexicographically. "name" refers to the season name.
SORT_BY_COLUMNS = {
    "runtime_display": "runtime_min",
    "avg_runtime_display": "avg_episode_runtime",
    "total_runtime_display": "total_runtime",
    "name": "season_no",
}


def to_report_schema(table_name: str, df: DataFrame) -> DataFrame:
    """Convert the gold columns present in ``df`` to their report names and types. Invalid dates become null."""
    conversions = {
        "release_date": exact_date,
        "air_date": exact_date,
        "original_language": F.upper,
    }
    converted_columns = {
        column: convert(F.col(column))
        for column, convert in conversions.items()
        if column in df.columns
    }
    return df.withColumns(converted_columns).withColumnsRenamed(
        REPORT_COLUMN_NAMES.get(table_name, {})
    )


def sort_for_report(df: DataFrame, *sort_specs: str) -> DataFrame:
    """Sort by the given columns, each specified as ``name`` or ``name:desc``, with nulls last.

    A label is sorted by its numeric sort key if ``df`` has that column, so '2h' comes after '45m'.
    """
    sort_keys = []
    for spec in sort_specs:
        name = spec.removesuffix(":desc")
        direction = F.asc_nulls_last if name == spec else F.desc_nulls_last
        sort_keys.append(
            direction(
                SORT_BY_COLUMNS[name]
                if SORT_BY_COLUMNS.get(name) in df.columns
                else name
            )
        )
    return df.orderBy(*sort_keys)
