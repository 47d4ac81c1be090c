"""Build the tables of the report model."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from reeltrack import schemas
from reeltrack.functions.labels import flag_label
from reeltrack.model import columns
from reeltrack.model.calendars import build_date_dimension
from reeltrack.model.terms import to_report_schema
from reeltrack.warehouse.star import Star

DATE_TABLE = "date_table"
MODEL_TABLES = (*schemas.GOLD, DATE_TABLE)
_FLAGS = ("is_new_joiner", "is_leaver")
MODEL_FACT = StructType(
    [
        *schemas.FACT,
        *(StructField(f"{flag}_display", schemas.STRING) for flag in _FLAGS),
    ]
)

# Columns of the model's title table that are shown on the title pages.
TITLE_PAGE_COLUMNS = (
    "content_id",
    "type",
    "title",
    "score",
    "total_vote",
    "runtime_min",
    "poster",
    "homepage",
    "status",
    "budget",
    "revenue",
    "language",
    "release_date",
    "type_display",
    "genres",
    "top_cast",
    "networks_display",
    "production_companies",
    "runtime_united",
    "total_runtime_display",
    "overview_short",
)


def model_table(
    star: Star, name: str, wanted: Collection[str] | None = None
) -> DataFrame:
    """Build a model table with its calculated columns, selecting only the ``wanted`` columns if given."""
    df = build_date_dimension(star.spark) if name == DATE_TABLE else star.table(name)
    for transform in _get_calculated_column_steps(star, name):
        transformed_df = transform(df)
        if wanted is None or not set(transformed_df.columns).difference(
            df.columns
        ).isdisjoint(wanted):
            df = transformed_df
    df = to_report_schema(name, df)
    return (
        df
        if wanted is None
        else df.select(*(column for column in df.columns if column in wanted))
    )


def _get_calculated_column_steps(
    star: Star, name: str
) -> list[Callable[[DataFrame], DataFrame]]:
    """Return the transforms that add a table's calculated columns. They are independent, so any can be skipped."""
    steps_by_table = {
        "dim_content": [
            lambda df: columns.join_title_columns(
                df, columns.genre_lists(star), columns.sub_genre_lists(star)
            ),
            lambda df: columns.join_title_columns(df, columns.top_cast(star)),
            lambda df: columns.with_organisations(df, star),
            lambda df: columns.with_episode_runtimes(df, star),
            lambda df: df.withColumns(
                columns.title_labels() | columns.countdown(star.latest_date)
            ),
        ],
        "dim_season": [lambda df: df.withColumns(columns.season_labels())],
        "dim_episode": [lambda df: columns.with_episode_labels(df, star)],
        "bridge_content_person": [
            lambda df: df.withColumns(columns.credit_labels()).drop(
                "role_type", "character_names"
            )
        ],
        schemas.FACT_TABLE: [
            lambda df: df.withColumns(
                {f"{flag}_display": flag_label(F.col(flag)) for flag in _FLAGS}
            )
        ],
    }
    return steps_by_table.get(name, [])
