"""The popularity fact table: ranked daily listings, plus a leaver row for each title that has left the list.

A title gets a leaver row every day until it is listed again or there is a gap in the load dates. After a gap, every
listed title is a new joiner and there are no leavers. The daily, backfill, repair and streaming jobs all use
``build_fact_rows``, which keeps their results consistent.
"""

import datetime as dt
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrack import schemas
from reeltrack.sources import files, tables
from reeltrack.warehouse.listings import (
    LISTING_COLUMNS,
    ONE_DAY,
    deduplicate_listings,
    load_date_in,
    rank_listings,
    get_run_end_dates,
    title_date_window,
    with_rank_change,
    with_run_end,
)

# Placeholder values that replace the listing's values in leaver rows.
LEAVER_VALUES = {
    "rank": None,
    "popularity": 0,
    "rank_change": 999,
    "is_new_joiner": False,
}


def _override_for_leavers(name: str) -> Column:
    return F.when(
        F.col("is_leaver"), F.lit(LEAVER_VALUES[name]).cast(schemas.FACT[name].dataType)
    ).otherwise(F.col(name))


def build_fact_rows(ranked_df: DataFrame, days: Iterable[dt.date]) -> DataFrame:
    """Build the fact rows for ``days`` from their ranked listings, assuming no earlier history.

    Each listing is exploded into leaver rows for the absence that follows it, which avoids joining titles to days.
    """
    day_before_next_listing = F.date_sub(
        F.lead("load_date").over(title_date_window()), 1
    )
    intervals = with_run_end(
        with_rank_change(ranked_df.withColumn("until", day_before_next_listing)), days
    )
    day_offset = F.explode(
        F.sequence(F.lit(0), F.datediff(F.least("until", "run_end"), "load_date"))
    )
    return (
        intervals.withColumn("days_gone", day_offset)
        .withColumns(
            {
                "load_date": F.date_add("load_date", "days_gone"),
                "is_leaver": F.col("days_gone") > 0,
            }
        )
        .withColumns({name: _override_for_leavers(name) for name in LEAVER_VALUES})
        .select(*schemas.FACT.names)
    )


def build_unranked_fact_rows(
    target_days: Collection[dt.date], typed_df: DataFrame, days: Iterable[dt.date]
) -> DataFrame:
    """Build unranked listing and leaver rows for a few ``target_days`` from the typed snapshots of all ``days``.

    A title has a row on a target day if it was listed on that day or earlier in the same run of consecutive days,
    so intermediate days need not be built. The broadcast table has at most one row per (day, target day) pair.
    """
    ends = get_run_end_dates(days)
    pairs = [
        (day, target)
        for target in target_days
        for day in ends
        if day <= target and ends[day] == ends.get(target)
    ]
    schema = schemas.struct(listed_on=schemas.DATE, load_date=schemas.DATE)
    date_pairs_df = tables.create_small_dataframe(typed_df.sparkSession, pairs, schema)
    is_listed = F.col("listed_on") == F.col("load_date")
    return (
        typed_df.withColumnRenamed("load_date", "listed_on")
        .join(F.broadcast(date_pairs_df), "listed_on")
        .groupBy("load_date", "content_id")
        .agg(
            F.max(F.when(is_listed, F.col("popularity"))).alias("popularity"),
            F.every(~is_listed).alias("is_leaver"),
        )
        .withColumn("popularity", _override_for_leavers("popularity"))
    )


class StoredFact:
    """The fact table in a gold directory, partitioned by day."""

    def __init__(self, spark: SparkSession, gold_dir: str):
        self.spark = spark
        self.path = files.join_path(gold_dir, schemas.FACT_TABLE)

    def days(self) -> list[dt.date]:
        return tables.list_stored_days(self.spark, self.path)

    def days_affected_by(self, changed_days: Collection[dt.date]) -> list[dt.date]:
        """Return the days that may need recomputing: ``changed_days`` and later days in the same consecutive runs."""
        ends = get_run_end_dates([*self.days(), *changed_days])
        first_change = {ends[day]: day for day in sorted(changed_days, reverse=True)}
        return sorted(
            day
            for day, end in ends.items()
            if end in first_change and day >= first_change[end]
        )

    def read(self, days: Iterable[dt.date] | None = None) -> DataFrame:
        """Read the partitions for ``days`` (default: all).

        A missing or empty directory returns no rows; other failures are raised.
        """
        return tables.read_days(self.spark, self.path, schemas.FACT, days)

    def ranks(self, days: Iterable[dt.date] | None = None) -> DataFrame:
        """Return the stored listings with their ranks, excluding leavers."""
        return (
            self.read(days).filter(~F.col("is_leaver")).select(*LISTING_COLUMNS, "rank")
        )

    def continued_with(
        self, ranked_df: DataFrame, days: Collection[dt.date]
    ) -> DataFrame:
        """Build the fact rows for ``days`` incrementally, using the partition before each date range as history."""
        prior_days = (
            {day - ONE_DAY for day in days if day > dt.date.min} - set(days)
        ).intersection(self.days())
        if not prior_days:
            return build_fact_rows(ranked_df, days)
        content_id = F.coalesce(
            "content_id", F.raise_error(f"{self.path} holds rows without a content_id")
        )
        history = (
            self.read(prior_days)
            .withColumn("content_id", content_id)
            .select(*LISTING_COLUMNS, "rank")
        )
        return build_fact_rows(
            ranked_df.unionByName(history), [*days, *prior_days]
        ).filter(~load_date_in(prior_days))

    def restated_with(
        self, ranked_df: DataFrame, days: Collection[dt.date]
    ) -> DataFrame:
        """Recompute the fact rows for ``days`` from new ranked listings, along with all affected stored days.

        Those later days keep their ranks, but their rank changes and leavers may differ.
        """
        affected = self.days_affected_by(days)
        return self.continued_with(
            ranked_df.unionByName(self.ranks(set(affected).difference(days))), affected
        )

    def reranked_with(
        self, incoming_df: DataFrame, days: Collection[dt.date]
    ) -> DataFrame:
        """Merge the typed snapshot rows in ``incoming_df`` with the stored listings for ``days`` and rerank them."""
        return rank_listings(
            deduplicate_listings(self.ranks(days).drop("rank").unionByName(incoming_df))
        )

    def replace(self, df: DataFrame, by_day: bool = False) -> None:
        """Overwrite the date partitions present in ``df``."""
        tables.overwrite_days(df, self.path, by_day)
