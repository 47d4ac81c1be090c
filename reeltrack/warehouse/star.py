"""A common interface to the star schema for all reports, whether it is materialised or derived from staging."""

import datetime as dt
from abc import ABC, abstractmethod
from collections.abc import Collection
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrack import schemas
from reeltrack.operators.joins import skew_join
from reeltrack.sources import files
from reeltrack.sources.tables import read_table
from reeltrack.warehouse.bridges import (
    BRIDGES,
    build_bridge,
    filter_links_to_known_titles,
    get_staged_links,
)
from reeltrack.warehouse.dimensions import (
    DIMENSIONS,
    build_dimension,
    build_dimension_columns,
    resolve_key_column,
)
from reeltrack.warehouse.fact import (
    StoredFact,
    build_fact_rows,
    build_unranked_fact_rows,
)
from reeltrack.warehouse.listings import (
    LISTING_COLUMNS,
    ONE_DAY,
    extract_listings,
    load_date_in,
    rank_listings,
    count_rows_per_day,
    cast_snapshots,
    with_rank_change,
)
from reeltrack.warehouse.merging import MERGED_SUFFIX, find_merged_table

Days = Collection[dt.date]


def open_star(spark: SparkSession, data_dir: str) -> "Star":
    """Open the star schema in a gold directory, or derive it from a directory of staging tables and snapshots."""
    gold_tables = ("dim_content", "dim_content" + MERGED_SUFFIX, schemas.FACT_TABLE)
    is_gold = any(
        files.exists(spark, files.join_path(data_dir, name)) for name in gold_tables
    )
    return StoredStar(spark, data_dir) if is_gold else StagedStar(spark, data_dir)


class Star(ABC):
    """Base star schema reader. Callers specify the columns and days they need, so only those are read or derived."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._opened: dict[str, DataFrame] = {}

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Return a full gold table."""

    @abstractmethod
    def dimension(self, name: str, *columns: str) -> DataFrame:
        """Return a dimension's key columns and the given attributes."""

    @abstractmethod
    def links(self, bridge_name: str) -> DataFrame:
        """Return bridge rows that may include duplicates and unknown titles, for callers that filter them anyway."""

    @abstractmethod
    def bridge(self, name: str, *columns: str) -> DataFrame:
        """Return the distinct combinations of ``content_id`` and the given columns of a bridge table."""

    @property
    @abstractmethod
    def days(self) -> list[dt.date]:
        """The days that have listings, in ascending order."""

    @abstractmethod
    def listings(self, days: Days | None = None) -> DataFrame:
        """Return ``load_date``, ``content_id`` and ``popularity`` for the titles listed on ``days`` (default: all)."""

    @abstractmethod
    def ranks(self, days: Days | None = None) -> DataFrame:
        """Return the listings with their ``rank``."""

    @abstractmethod
    def moves(self, days: Days | None = None) -> DataFrame:
        """Return the listings with their ``rank``, ``rank_change`` and ``is_new_joiner``."""

    @abstractmethod
    def standings(self, days: Days) -> DataFrame:
        """Return the unranked listing and leaver rows for ``days``, with the ``is_leaver`` flag."""

    def titles(self, *columns: str) -> DataFrame:
        return self.dimension("dim_content", *columns)

    def in_known_seasons(self, df: DataFrame) -> DataFrame:
        """Keep only rows whose season is in ``dim_season``, since episodes join to titles through seasons."""
        return skew_join(
            df, self.dimension("dim_season"), ["content_id", "season_number"], "semi"
        )

    def last_days(self, num_days: int) -> list[dt.date]:
        """Return the days with listings in the ``num_days`` calendar days ending on the latest load date."""
        return [day for day in self.days if (self.days[-1] - day).days < num_days]

    @property
    def today(self) -> list[dt.date]:
        """The latest load date as a single-element list, or an empty list if there are no listings."""
        return self.days[-1:]

    @property
    def latest_date(self) -> Column:
        """The latest load date as a literal column, or null if there are no listings."""
        return F.lit(self.days[-1].isoformat() if self.days else None).cast("date")

    def _read(self, name: str) -> DataFrame:
        """Read a table, listing its files only once so that all parts of a report see the same files."""
        if name not in self._opened:
            self._opened[name] = read_table(self.spark, self.folder, name)
        return self._opened[name]


class StoredStar(Star):
    """Reads the tables that the daily job wrote to a gold directory."""

    def table(self, name: str) -> DataFrame:
        if name == schemas.FACT_TABLE:
            return self._fact.read()
        if name not in self._opened and (
            merged_table := find_merged_table(self.spark, self.folder, name)
        ):
            self._opened[name] = merged_table.read()
        return self._read(name)

    def dimension(self, name: str, *columns: str) -> DataFrame:
        df = self.table(name)
        return df.select(
            *(resolve_key_column(key, df) for key in DIMENSIONS[name].keys), *columns
        )

    def links(self, bridge_name: str) -> DataFrame:
        return self.table(bridge_name)

    def bridge(self, name: str, *columns: str) -> DataFrame:
        df = self.table(name)
        return (
            df
            if df.columns == ["content_id", *columns]
            else df.select("content_id", *columns).distinct()
        )

    @cached_property
    def days(self) -> list[dt.date]:
        return self._fact.days()

    def listings(self, days: Days | None = None) -> DataFrame:
        return self.ranks(days).drop("rank")

    def ranks(self, days: Days | None = None) -> DataFrame:
        return self._fact.ranks(days)

    def moves(self, days: Days | None = None) -> DataFrame:
        return self._fact.read(days).filter(~F.col("is_leaver")).drop("is_leaver")

    def standings(self, days: Days) -> DataFrame:
        return self._fact.read(days).select(*LISTING_COLUMNS, "is_leaver")

    @property
    def _fact(self) -> StoredFact:
        return StoredFact(self.spark, self.folder)


class StagedStar(Star):
    """Derives the star schema on demand from the staging tables and ``stg_popularity``."""

    def table(self, name: str) -> DataFrame:
        if name == schemas.FACT_TABLE:
            return build_fact_rows(self.ranks(), self.days)
        if name in BRIDGES:
            return build_bridge(name, self._read(BRIDGES[name].source), self.titles())
        return build_dimension(name, self._read(DIMENSIONS[name].source))

    def dimension(self, name: str, *columns: str) -> DataFrame:
        return build_dimension_columns(
            name, self._read(DIMENSIONS[name].source), columns
        )

    def links(self, bridge_name: str) -> DataFrame:
        return get_staged_links(bridge_name, self._read(BRIDGES[bridge_name].source))

    def bridge(self, name: str, *columns: str) -> DataFrame:
        return filter_links_to_known_titles(
            self.links(name).select("content_id", *columns), self.titles()
        )

    @cached_property
    def days(self) -> list[dt.date]:
        return list(self._day_sizes)

    def listings(self, days: Days | None = None) -> DataFrame:
        return extract_listings(self._read("stg_popularity"), days)

    def ranks(self, days: Days | None = None) -> DataFrame:
        daily_counts = {
            day: count
            for day, count in self._day_sizes.items()
            if days is None or day in days
        }
        return rank_listings(self.listings(daily_counts), daily_counts.values())

    def moves(self, days: Days | None = None) -> DataFrame:
        if days is None:
            return with_rank_change(self.ranks())
        days_with_lookback = {*days, *(day - ONE_DAY for day in days)}
        return with_rank_change(self.ranks(days_with_lookback)).filter(
            load_date_in(days)
        )

    def standings(self, days: Days) -> DataFrame:
        return build_unranked_fact_rows(
            days, cast_snapshots(self._read("stg_popularity"), self.days), self.days
        )

    @cached_property
    def _day_sizes(self) -> dict[dt.date, int]:
        return count_rows_per_day(self._read("stg_popularity"))
