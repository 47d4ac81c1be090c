"""Approximate counts and quantiles from fixed-size sketches, for queries whose exact result needs a large shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from reeltrack import schemas
from reeltrack.functions.dates import leading_date
from reeltrack.model.columns import join_title_columns
from reeltrack.operators.joins import union_all
from reeltrack.operators.totals import with_blank_row
from reeltrack.sources import files
from reeltrack.sources.scratch import new_output_path
from reeltrack.sources.tables import read_table
from reeltrack.sources.upsert import UpsertTable
from reeltrack.warehouse.star import open_star

# 2**14 HyperLogLog (HLL) registers give a standard error of 0.8% in at most 16 KB.
_REGISTER_BITS = 14
# The relative rank error of a daily quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Number of tasks that merge the frequent-item sketches produced by the scan tasks.
_MERGING_TASKS = 64

# ``runs`` maps the start time of each of the day's runs to its row count.
DAY_SUMMARY_SCHEMA = schemas.struct(
    load_date=schemas.DATE,
    runs=MapType(schemas.STRING, schemas.LONG),
    titles=schemas.BINARY,
)
_REACH_WINDOWS = (7, 28)
_MAX_DAYS_IN_MONTH = 31


def _distinct_sketch(column: str) -> Column:
    """Build an HLL sketch of the non-null values, hashing them first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _REGISTER_BITS
    )


def approx_people_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct people per genre. The row with a null genre covers all titles.

    People are pre-aggregated into one sketch per title, so even a very large cast enters the join as one small row.
    """
    star = open_star(spark, folder)
    people_sketches = (
        star.links("bridge_content_person")
        .groupBy("content_id")
        .agg(_distinct_sketch("person_id").alias("people"))
    )
    genres = (
        star.links("bridge_content_genre")
        .groupBy("content_id")
        .agg(F.collect_set("genre_name").alias("genres"))
    )
    genres_and_total = F.array_append(
        F.coalesce("genres", F.array()), F.lit(None).cast("string")
    )
    return (
        join_title_columns(star.titles(), people_sketches, genres)
        .select("content_id", "people", F.explode(genres_and_total).alias("genre_name"))
        .transform(with_blank_row)
        .groupBy("genre_name")
        .agg(
            F.count("content_id").alias("title_count"),
            F.hll_sketch_estimate(
                F.hll_union_agg("people", allowDifferentLgConfigK=True)
            ).alias("approx_people"),
        )
    )


def approx_popularity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the daily median and upper percentiles of popularity, for gauge scales and rank bands."""
    quantiles = F.percentile_approx(
        "popularity", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    listings = open_star(spark, folder).listings().filter(F.isnotnull("popularity"))
    return listings.groupBy("load_date").agg(
        F.count("*").alias("listed_titles"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )


def approx_rolling_reach(
    spark: SparkSession, folder: str, summary_dir: str | None = None
) -> DataFrame:
    """For each day, estimate the number of distinct titles listed in the last 7 days, the last 28 days and to date.

    Daily summaries of the snapshots in ``folder`` are upserted into ``summary_dir``. All windows are computed from
    the summaries, so a daily run only needs to read its own snapshot. Multiple runs on the same day accumulate,
    and reprocessing a run is idempotent.
    """
    path = files.join_path(
        summary_dir or new_output_path(spark, "summaries"), "daily_reach"
    )
    summary_table = UpsertTable(spark, path, DAY_SUMMARY_SCHEMA, "load_date")
    grouped_by_run = read_table(spark, folder, "stg_popularity").groupBy(
        F.col("load_date").alias("start")
    )
    daily_summaries = (
        grouped_by_run.agg(
            F.count("*").alias("rows"), _distinct_sketch("id").alias("titles")
        )
        .groupBy(leading_date(F.col("start")).alias("load_date"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("start", "rows"))),
            F.hll_union_agg("titles"),
        )
    )
    summary_table.merge(
        daily_summaries.filter(F.isnotnull("load_date")).toDF(
            *DAY_SUMMARY_SCHEMA.names
        ),
        _merge_summaries,
    )
    row_count = F.aggregate(
        F.map_values("runs"), F.lit(0).cast("long"), lambda acc, count: acc + count
    )
    return _compute_rolling_reach(
        summary_table.read().select("load_date", row_count.alias("row_count"), "titles")
    )


def _merge_summaries(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    joined = arrived.join(
        stored.toDF("load_date", "old_runs", "old_titles"), "load_date", "left"
    )
    merged_runs = F.map_zip_with(
        "runs", F.coalesce("old_runs", "runs"), lambda _, new, old: F.greatest(new, old)
    )
    return joined.withColumns(
        {
            "runs": merged_runs,
            "titles": F.hll_union("titles", F.coalesce("old_titles", "titles")),
        }
    )


def _compute_rolling_reach(summaries: DataFrame) -> DataFrame:
    """Estimate each day's reach by merging the sketches of the trailing 31 days and one sketch per completed month."""
    latest_date = F.lit(summaries.agg(F.max("load_date")).first()[0]).cast("date")
    age, sketch = F.col("age"), F.col("titles")
    trailing_days = summaries.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(_MAX_DAYS_IN_MONTH - 1)))
    )
    trailing_days = trailing_days.withColumn("load_date", F.date_add("load_date", age))
    monthly_sketches = summaries.groupBy(
        F.last_day("load_date").alias("month_end")
    ).agg(F.hll_union_agg(sketch).alias("titles"))
    dates_from_month_end = F.explode(F.sequence("month_end", latest_date)).alias(
        "load_date"
    )
    completed_months = monthly_sketches.filter(F.col("month_end") < latest_date).select(
        dates_from_month_end, sketch
    )
    windows = {
        f"reach_{window_days}": F.when(age < window_days, sketch)
        for window_days in _REACH_WINDOWS
    } | {"reach_all": sketch}
    return (
        union_all([trailing_days, completed_months])
        .groupBy("load_date")
        .agg(
            F.max(F.when(age == 0, F.col("row_count"))).alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(sketches)).alias(name)
                for name, sketches in windows.items()
            ),
        )
        .filter(F.isnotnull("row_count"))
    )


def approx_top_people(
    spark: SparkSession, folder: str, share: float = 0.0005, error: float = 0.0001
) -> DataFrame:
    """Return the people who appear in at least ``share`` of all staged credit rows, with estimated counts.

    Counts are accurate to within ``error`` times the row count, and anyone whose true share is below
    ``share - error`` is excluded. Only frequent-item sketches are shuffled, not individual rows.
    """
    # A sketch of capacity n has an error below 3.5 / n of the row count; this keeps it under half the allowed error.
    capacity = F.lit(int(8 / error))
    credits = read_table(spark, folder, "content_person").filter(
        F.isnotnull("person_id")
    )
    partial_sketches = (
        credits.select(
            "person_id",
            F.pmod(F.spark_partition_id(), F.lit(_MERGING_TASKS)).alias("merger"),
        )
        .groupBy("merger")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("person_id"), capacity
            ).alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    # Combining zero sketches raises an error, so group by a constant, which yields no rows for empty input.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), capacity).alias(
            "sketch"
        ),
        F.sum("rows").alias("total_credits"),
    )
    # Upper bound on the number of people who can each have the minimum reportable share.
    top_k = F.lit(int(1 / (share - error)) + 1)
    estimated_counts = merged_sketch.select(
        F.inline(
            F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
        ).alias("person_id", "approx_credits"),
        "total_credits",
    )
    return estimated_counts.filter(
        F.col("approx_credits") >= F.col("total_credits") * (share - error / 2)
    )
