"""Streaming jobs that consume popularity snapshots."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrack.model.measures import total_popularity
from reeltrack.schemas import (
    DATE,
    INT,
    LONG,
    POPULARITY,
    POPULARITY_TOTAL,
    STRING,
    struct,
)
from reeltrack.sources import files
from reeltrack.sources.scratch import new_output_path
from reeltrack.sources.upsert import UpsertTable
from reeltrack.streaming.inbox import read_inbox_stream, run_stream
from reeltrack.warehouse.fact import StoredFact
from reeltrack.warehouse.listings import (
    LISTING_COLUMNS,
    load_date_in,
    count_rows_per_day,
    cast_snapshots,
)

LISTINGS_SEEN_SCHEMA = struct(
    load_date=DATE, content_id=STRING, popularity=POPULARITY, rows_seen=LONG
)
_LISTING_KEY = ("load_date", "content_id")
DAILY_STATS_SCHEMA = struct(
    load_date=DATE,
    rows_seen=LONG,
    listed_titles=LONG,
    total_popularity=POPULARITY_TOTAL,
    max_popularity=POPULARITY,
    min_popularity=POPULARITY,
)
TENURE_SCHEMA = struct(
    content_id=STRING,
    first_day=DATE,
    last_day=DATE,
    days_listed=INT,
    streaks=INT,
    longest_streak=INT,
    peak_popularity=POPULARITY,
    peak_day=DATE,
)


def _aggregate_listings(rows: DataFrame) -> DataFrame:
    return rows.groupBy("load_date", "content_id").agg(
        F.max("popularity").alias("popularity"), F.sum("rows_seen").alias("rows_seen")
    )


def _upsert_listings(
    listings: UpsertTable, snapshots: DataFrame, batch_id: int
) -> list[dt.date]:
    """Upsert a micro-batch into the listings table and return the batch's load dates.

    There is no watermark, so keeping listings in streaming state would make it grow unbounded. With a table, each
    batch reads only its own dates and writes only its own listings.
    """
    incoming = cast_snapshots(snapshots).withColumn("rows_seen", F.lit(1))
    listings.merge(
        incoming,
        lambda existing, changes: _aggregate_listings(existing.unionByName(changes)),
        batch_id,
    )
    return list(count_rows_per_day(snapshots))


def stream_fact_popularity(
    spark: SparkSession,
    inbox: str,
    gold_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the popularity fact table. Each batch restates its own dates and the consecutive dates after them."""
    gold_dir = gold_dir or new_output_path(spark, "gold")
    fact = StoredFact(spark, gold_dir)
    listings = UpsertTable(
        spark,
        files.join_path(gold_dir, "streamed_listings"),
        LISTINGS_SEEN_SCHEMA,
        *_LISTING_KEY
    )
    known_days = set(
        listings.read().agg(F.collect_set("load_date")).first()[0]
        if listings.exists()
        else ()
    )

    def process_batch(snapshots: DataFrame, batch_id: int) -> None:
        # Stopping while Spark swaps a partition directory can lose that partition, so rebuild any missing dates.
        days = {
            *_upsert_listings(listings, snapshots, batch_id),
            *known_days.difference(fact.days()),
        }
        if days:
            ranked = fact.reranked_with(
                listings.read(load_date_in(days)).select(*LISTING_COLUMNS), days
            )
            fact.replace(fact.restated_with(ranked, days))

    run_stream(
        read_inbox_stream(spark, inbox, "stg_popularity", files_per_batch),
        listings,
        process_batch,
        every,
    )
    return fact.read()


def stream_daily_list_stats(
    spark: SparkSession,
    inbox: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain running totals for each day's list. IDs are deduplicated per day, keeping the highest popularity."""
    output_dir = output_dir or new_output_path(spark, "stats")
    listings = UpsertTable(
        spark,
        files.join_path(output_dir, "daily_list_titles"),
        LISTINGS_SEEN_SCHEMA,
        *_LISTING_KEY
    )
    stats = UpsertTable(
        spark,
        files.join_path(output_dir, "daily_list_stats"),
        DAILY_STATS_SCHEMA,
        "load_date",
    )

    def process_batch(snapshots: DataFrame, batch_id: int) -> None:
        by_day = listings.read(
            load_date_in(_upsert_listings(listings, snapshots, batch_id))
        ).groupBy("load_date")
        stats.merge(
            by_day.agg(
                F.sum("rows_seen").alias("rows_seen"),
                F.count("*").alias("listed_titles"),
                total_popularity().alias("total_popularity"),
                F.max("popularity").alias("max_popularity"),
                F.min("popularity").alias("min_popularity"),
            )
        )

    run_stream(
        read_inbox_stream(spark, inbox, "stg_popularity", files_per_batch),
        listings,
        process_batch,
        every,
    )
    return stats.read()


def tenure(snapshots: DataFrame) -> DataFrame:
    """Compute days listed, streaks and peak popularity per title. Streaming state is each title's peak and date set."""
    epoch_day = F.unix_date("load_date")
    peak = F.when(
        F.isnotnull("popularity"),
        F.struct("popularity", (-epoch_day).alias("earliness"), "load_date"),
    )
    titles = (
        cast_snapshots(snapshots)
        .groupBy("content_id")
        .agg(
            F.sort_array(F.collect_set(epoch_day)).alias("days"),
            F.max(peak).alias("peak"),
        )
    )
    days = F.col("days")
    streak_starts = F.filter(
        days, lambda day, index: ~F.get(days, index - 1).eqNullSafe(day - 1)
    )
    streak_ends = F.filter(
        days, lambda day, index: ~F.get(days, index + 1).eqNullSafe(day + 1)
    )
    return titles.withColumn(
        "stays",
        F.zip_with(streak_starts, streak_ends, lambda start, end: end - start + 1),
    ).select(
        "content_id",
        F.date_from_unix_date(F.array_min(days)).alias("first_day"),
        F.date_from_unix_date(F.array_max(days)).alias("last_day"),
        F.size(days).alias("days_listed"),
        F.size("stays").alias("streaks"),
        F.array_max("stays").alias("longest_streak"),
        F.col("peak.popularity").alias("peak_popularity"),
        F.col("peak.load_date").alias("peak_day"),
    )


def stream_title_tenure(
    spark: SparkSession,
    inbox: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the title tenure table. A late-arriving row that fills a date gap merges two streaks."""
    output_dir = output_dir or new_output_path(spark, "tenure")
    table = UpsertTable(
        spark, files.join_path(output_dir, "title_tenure"), TENURE_SCHEMA, "content_id"
    )
    updates = tenure(read_inbox_stream(spark, inbox, "stg_popularity", files_per_batch))
    run_stream(updates, table, lambda batch_df, _: table.merge(batch_df), every)
    return table.read()
