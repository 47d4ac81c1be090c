"""Propagate slicers and groupings through the model's table relationships.

Every table joins to the title table either directly or through one intermediate table. Filters propagate from
titles to all related tables. All relationships except seasons and episodes are bidirectional: a genre slicer
filters the titles and therefore the fact table, while a season slicer does not filter the titles.

Fields use the format ``table.column``. A date column can be followed by a date hierarchy level, as in
``dim_content.release_date.year``.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltrack import schemas
from reeltrack.model.calendars import DATE_LEVELS, date_levels
from reeltrack.model.tables import DATE_TABLE
from reeltrack.operators.joins import block_join, skew_join
from reeltrack.warehouse.dimensions import resolve_key_column

# Either the values to keep (None matches null) or a function that builds a filter condition from the column.
Slicer = Collection | Callable[[Column], Column]

GROUP_PREFIX = "by:"
NETWORK_NAME_KEYS = ("network_name", "network")


@dataclass(frozen=True)
class TableRelationship:
    """A table that joins to titles on ``content_id``, with its optional lookup table and their join keys."""

    table: str
    lookup: str | None = None
    key: str | None = None
    lookup_key: str | None = None
    filters_titles: bool = True

    def holds(self, field: str) -> bool:
        return get_table_name(field) in (self.table, self.lookup)

    def stored_keys(self, df: DataFrame) -> tuple[str, str]:
        """Return the join key names for ``df`` and its lookup table. Legacy network tables join on name."""
        return (
            (self.key, self.lookup_key)
            if resolve_key_column(self.key, df) == self.key
            else NETWORK_NAME_KEYS
        )


TITLES = TableRelationship("dim_content")
FACT = TableRelationship(schemas.FACT_TABLE, DATE_TABLE, "load_date", "calendar_date")
GENRES = TableRelationship("bridge_content_genre", "dim_genre", "genre_name", "genre")
INTERESTS = TableRelationship(
    "bridge_content_interest", "dim_interest", "interest_name", "sub_genre"
)
CREDITS = TableRelationship(
    "bridge_content_person", "dim_person", "person_id", "person_id"
)
COMPANIES = TableRelationship(
    "bridge_content_company", "dim_production_company", "company_id", "company_id"
)
NETWORKS = TableRelationship(
    "bridge_content_network", "dim_network", "network_id", "network_id"
)
EPISODES = TableRelationship(
    "dim_episode", "dim_season", "season_key", "season_key", filters_titles=False
)
RELATIONSHIPS = (
    TITLES,
    FACT,
    GENRES,
    INTERESTS,
    CREDITS,
    COMPANIES,
    NETWORKS,
    EPISODES,
)


def get_table_name(field: str) -> str:
    return field.partition(".")[0]


def get_column_name(field: str) -> str:
    return field.partition(".")[2].partition(".")[0]


def get_short_name(field: str) -> str:
    """Return the field name without its table prefix, e.g. 'genre' or 'release_date_year'."""
    return field.partition(".")[2].replace(".", "_")


def _get_date_level(field: str) -> str:
    return field.partition(".")[2].partition(".")[2]


def _field_to_column(field: str) -> Column:
    column = F.col(get_column_name(field))
    level = _get_date_level(field)
    return date_levels(column)[level] if level else column


def _get_field_alias(field: str) -> str:
    return field.replace(".", ":")


def _build_slicer_condition(column: Column, slicer: Slicer) -> Column:
    if callable(slicer):
        return slicer(column)
    condition = column.isin([value for value in slicer if value is not None])
    return condition | column.isNull() if None in slicer else condition


@dataclass(frozen=True)
class Selection:
    """A query's filter context: its groupings (output name to field) and slicers (keyed by field)."""

    model: Mapping[str, DataFrame]
    by: Mapping[str, str]
    slicers: Mapping[str, Slicer]

    def __post_init__(self):
        for field in self.fields:
            columns = (
                self.model[get_table_name(field)].columns
                if get_table_name(field) in self.model
                else []
            )
            if get_column_name(field) not in columns or _get_date_level(field) not in (
                "",
                *DATE_LEVELS,
            ):
                raise ValueError(f"the model has no field {field}")
        for field, slicer in self.slicers.items():
            if isinstance(slicer, str):
                raise TypeError(
                    f"the slicer on {field} must be a list of values, not one text"
                )

    @property
    def groups(self) -> list[str]:
        """The names of the grouping columns in the DataFrame returned by ``rows``."""
        return [GROUP_PREFIX + name for name in self.by]

    def uses(self, relationship: TableRelationship) -> bool:
        """Return whether any grouping or slicer references one of the relationship's tables."""
        return any(map(relationship.holds, self.fields))

    def ignoring(self, is_ignored: Callable[[str], bool]) -> "Selection":
        """Return a copy without the groupings and slicers on fields that match ``is_ignored``."""
        by = {name: field for name, field in self.by.items() if not is_ignored(field)}
        slicers = {
            field: slicer
            for field, slicer in self.slicers.items()
            if not is_ignored(field)
        }
        return replace(self, by=by, slicers=slicers)

    def at_titles(self) -> "Selection":
        """Return a copy with only the groupings and slicers that propagate to the title table."""
        one_way_relationships = [rel for rel in RELATIONSHIPS if not rel.filters_titles]
        return self.ignoring(
            lambda field: any(rel.holds(field) for rel in one_way_relationships)
        )

    def rows(
        self,
        target: TableRelationship,
        pre_aggregate: Callable[..., DataFrame] | None = None,
    ) -> DataFrame:
        """Return the rows of the ``target`` table that match all slicers, once for each group they belong to.

        If given, ``pre_aggregate(df, *keys)`` aggregates the rows per title before they are joined to the other
        relationships. This avoids join fan-out, such as pairing every episode of a series with every credited person.
        """
        target_groups = [
            GROUP_PREFIX + name
            for name, field in self.by.items()
            if target.holds(field)
        ]
        df = self._passing(target, self._described(target)).select(
            *self.model[target.table].columns, *target_groups
        )
        other_relationships = [
            rel for rel in RELATIONSHIPS if rel != target and self.uses(rel)
        ]
        if other_relationships and target == EPISODES:
            df = skew_join(
                df, self.model[target.lookup].select(target.key), target.key, "semi"
            )
        if pre_aggregate:
            df = pre_aggregate(df, "content_id", *target_groups)
        value_columns = [name for name in df.columns if name not in target_groups]
        has_many_per_title = target != TITLES and (
            bool(target_groups) or not pre_aggregate
        )
        for relationship in other_relationships:
            related_df = self._described(relationship)
            if relationship == TITLES:
                # Left join so that rows with no matching title are kept, with null title attributes.
                field_aliases = [
                    _get_field_alias(field)
                    for field in self.fields
                    if relationship.holds(field)
                ]
                titles = related_df.select("content_id", *field_aliases)
                df = self._passing(
                    relationship, skew_join(df, titles, "content_id", "left")
                )
            else:
                group_columns = [
                    GROUP_PREFIX + name
                    for name, field in self.by.items()
                    if relationship.holds(field)
                ]
                matched_df = (
                    self._passing(relationship, related_df)
                    .select("content_id", *group_columns)
                    .distinct()
                )
                if group_columns and has_many_per_title:
                    df = block_join(matched_df, df, "content_id")
                else:
                    df = skew_join(df, matched_df, "content_id")
                has_many_per_title |= bool(group_columns)
        return df.select(*value_columns, *self.groups)

    @property
    def fields(self) -> list[str]:
        return list(dict.fromkeys([*self.by.values(), *self.slicers]))

    def _working_columns(self, table: str | None) -> list[Column]:
        fields = (field for field in self.fields if get_table_name(field) == table)
        return [
            _field_to_column(field).alias(_get_field_alias(field)) for field in fields
        ]

    def _described(self, relationship: TableRelationship) -> DataFrame:
        """Return the relationship's table with an aliased column per field in use, joining the lookup only if needed."""
        df = self.model[relationship.table].select(
            "*", *self._working_columns(relationship.table)
        )
        if lookup_columns := self._working_columns(relationship.lookup):
            join_key, lookup_key = relationship.stored_keys(df)
            lookup_df = self.model[relationship.lookup].select(
                F.col(lookup_key).alias(join_key), *lookup_columns
            )
            df = skew_join(df, lookup_df, join_key, "left")
        return df

    def _passing(self, relationship: TableRelationship, df: DataFrame) -> DataFrame:
        for field, slicer in self.slicers.items():
            if relationship.holds(field):
                df = df.filter(
                    _build_slicer_condition(F.col(_get_field_alias(field)), slicer)
                )
        groups = {
            name: field for name, field in self.by.items() if relationship.holds(field)
        }
        return df.withColumns(
            {
                GROUP_PREFIX + name: F.col(_get_field_alias(field))
                for name, field in groups.items()
            }
        )
