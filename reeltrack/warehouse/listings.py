"""Daily listings, each recording a title's popularity and rank on one day.

A title has at most one listing per calendar day. This bounds the size of every per-title window partition,
regardless of how many snapshot rows the title has.
"""

import datetime as dt
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from reeltrack import schemas
from reeltrack.functions.dates import leading_date
from reeltrack.operators.ranking import with_row_number, can_use_window
from reeltrack.sources.tables import create_small_dataframe

ONE_DAY = dt.timedelta(days=1)
LISTING_COLUMNS = ("load_date", "content_id", "popularity")


def cast_snapshots(
    snapshots: DataFrame, days: Iterable[dt.date] | None = None
) -> DataFrame:
    """Filter snapshots to ``days`` (default: any valid date) and cast them. Out-of-range popularity becomes null."""
    timestamp = F.col("load_date")
    date_filter = (
        leading_date(timestamp).isNotNull()
        if days is None
        else _timestamp_in_days(sorted(map(str, days)))
    )
    return snapshots.filter(date_filter).select(
        F.substring(timestamp, 1, 10).try_cast("date").alias("load_date"),
        F.col("id").alias("content_id"),
        F.col("popularity").try_cast(schemas.POPULARITY).alias("popularity"),
    )


def deduplicate_listings(df: DataFrame) -> DataFrame:
    """Return one row per day and title, keeping the maximum popularity."""
    return df.groupBy("load_date", "content_id").agg(
        F.max("popularity").alias("popularity")
    )


def extract_listings(
    snapshots: DataFrame, days: Iterable[dt.date] | None = None
) -> DataFrame:
    """Extract deduplicated listings for ``days`` (default: all) from raw snapshot rows."""
    return deduplicate_listings(cast_snapshots(snapshots, days))


def _timestamp_in_days(days: list[str]) -> Column:
    """Match raw timestamps on the sorted ``days``. The redundant range check enables Parquet row group skipping."""
    if not days:
        return F.lit(False)
    timestamp = F.col("load_date")
    in_range = (timestamp >= days[0]) & (
        (timestamp < days[-1]) | timestamp.startswith(days[-1])
    )
    return in_range & F.expr(
        f"substring(load_date, 1, 10) IN ({', '.join(map(repr, days))})"
    )


def load_date_in(days: Iterable[dt.date]) -> Column:
    """Return a predicate that checks whether a date-typed ``load_date`` is in ``days``."""
    literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return F.expr(f"load_date IN ({literals})") if literals else F.lit(False)


def count_rows_per_day(snapshots: DataFrame) -> dict[dt.date, int]:
    """Count snapshot rows per day, in date order. Only one entry per day is collected, regardless of data volume."""
    counts = snapshots.groupBy(F.substring("load_date", 1, 10).alias("stamp")).count()
    day = leading_date(F.col("stamp"))
    return dict(
        sorted(
            counts.agg(
                F.collect_list(F.when(day.isNotNull(), F.struct(day, "count")))
            ).first()[0]
        )
    )


def get_run_end_dates(days: Iterable[dt.date]) -> dict[dt.date, dt.date]:
    """Map each day to the last day in its run of consecutive days."""
    ends = {}
    next_day = None
    for day in sorted(set(days), reverse=True):
        ends[day] = ends[next_day] if next_day and next_day - day == ONE_DAY else day
        next_day = day
    return ends


def with_run_end(df: DataFrame, days: Iterable[dt.date]) -> DataFrame:
    """Keep the rows dated on ``days`` and add ``run_end``. The broadcast lookup table has one row per day."""
    schema = schemas.struct(load_date=schemas.DATE, run_end=schemas.DATE)
    return df.join(
        F.broadcast(
            create_small_dataframe(
                df.sparkSession, get_run_end_dates(days).items(), schema
            )
        ),
        "load_date",
    )


def rank_listings(
    listings: DataFrame, daily_counts: Collection[int] | None = None
) -> DataFrame:
    """Add ``rank`` within each day by descending popularity, with nulls last and ties broken by ``content_id``.

    Each day is distributed across tasks, unless the upper bounds in ``daily_counts`` show that a window is enough.
    """
    order = [F.desc_nulls_last("popularity"), "content_id"]
    if daily_counts is not None and can_use_window(listings, daily_counts):
        return listings.withColumn(
            "rank", F.row_number().over(Window.partitionBy("load_date").orderBy(*order))
        )
    return with_row_number(listings, ["load_date"], order, "rank", few_groups=True)


def title_date_window() -> WindowSpec:
    """Return a window partitioned by title and ordered by epoch day, so range frames count calendar days."""
    return Window.partitionBy("content_id").orderBy(F.unix_date("load_date"))


def previous_day_value(column: str) -> Column:
    """Return the title's ``column`` value on the previous calendar day, or null if it has no row for that day."""
    window = title_date_window()
    return F.when(
        F.lag("load_date").over(window) == F.date_sub("load_date", 1),
        F.lag(column).over(window),
    )


def next_day_value(column: str) -> Column:
    """Return the title's ``column`` value on the next calendar day, or null if it has no row for that day."""
    window = title_date_window()
    return F.when(
        F.lead("load_date").over(window) == F.date_add("load_date", 1),
        F.lead(column).over(window),
    )


def with_rank_change(ranked_df: DataFrame) -> DataFrame:
    """Add the day-over-day ``rank_change`` and the ``is_new_joiner`` flag.

    A title with no rank on the previous calendar day is a new joiner with a rank change of 0.
    """
    rank_change_df = ranked_df.withColumn(
        "rank_change", F.col("rank") - previous_day_value("rank")
    )
    return rank_change_df.withColumns(
        {
            "is_new_joiner": F.isnull("rank_change"),
            "rank_change": F.coalesce("rank_change", F.lit(0)),
        }
    )
