"""Data quality checks for the landing, staging and gold layers. Review these before relying on a day's metrics."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrack import schemas
from reeltrack.functions.dates import leading_date
from reeltrack.functions.payloads import OBJECT, json_shape
from reeltrack.ingest import batches
from reeltrack.ingest.responses import BODY_SCHEMAS, LIST_ENDPOINTS, NOT_FOUND, OK
from reeltrack.operators.joins import union_all
from reeltrack.sources.scratch import checkpoint
from reeltrack.sources.tables import read_table, create_small_dataframe
from reeltrack.warehouse.bridges import BRIDGES
from reeltrack.warehouse.dimensions import DIMENSIONS, resolve_key_column
from reeltrack.warehouse.fact import build_fact_rows
from reeltrack.warehouse.listings import deduplicate_listings, rank_listings
from reeltrack.warehouse.star import Star, StoredStar, open_star

# Maps each table that references titles to (title foreign key, its own key columns).
_CHILD_TABLES = {
    "stg_popularity": ("id", ["id"]),
    "content_person": ("content_id", ["person_id"]),
    "content_genre": ("content_id", ["genre_name"]),
    "content_interest": ("content_id", ["interest_name"]),
    "content_production": ("content_id", ["company_id"]),
    "content_network": ("content_id", ["network_id"]),
    "content_season": ("content_id", ["season_number"]),
    "content_episode": ("content_id", ["season_number", "episode_number"]),
}


def fetch_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the requests per endpoint that succeeded, succeeded after a retry, were not found or were abandoned."""
    status = F.col("status")
    requests = (
        read_table(spark, folder, "api_responses")
        .groupBy("endpoint", "request_key")
        .agg(
            F.count("*").alias("attempts"),
            F.min("response_id").alias("first_attempt"),
            F.min(F.when(status == OK, F.col("response_id"))).alias("answer"),
            F.bool_or(status.eqNullSafe(NOT_FOUND)).alias("missing"),
        )
    )
    is_failed = F.isnull("answer")
    return requests.groupBy("endpoint").agg(
        F.sum("attempts").alias("attempts"),
        F.count("*").alias("requests"),
        F.count("answer").alias("answered"),
        F.count_if(F.col("answer") > F.col("first_attempt")).alias("retried"),
        F.count_if(is_failed & F.col("missing")).alias("not_found"),
        F.count_if(is_failed & ~F.col("missing")).alias("gave_up"),
        F.max("attempts").alias("max_attempts"),
    )


def payload_field_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the successful responses per endpoint that contain each top-level field, and flag fields enrichment reads.

    This detects schema drift. Schemas are explicit, so a field renamed upstream would silently become null. Here it
    appears as one field that is read but absent and another that is present but not read.
    """
    expected_fields = [
        (endpoint, field, True)
        for endpoint, body_schema in BODY_SCHEMAS.items()
        if endpoint not in LIST_ENDPOINTS
        for field in body_schema.names
    ]
    schema = schemas.struct(
        endpoint=schemas.STRING, field=schemas.STRING, is_read=schemas.BOOLEAN
    )
    ok_responses = read_table(spark, folder, "api_responses").filter(
        F.col("status") == OK
    )
    json_keys = F.when(
        json_shape(F.col("body")) == OBJECT,
        F.array_distinct(F.json_object_keys("body")),
    )
    observed_fields = ok_responses.select(
        "endpoint", F.explode(json_keys).alias("field"), F.lit(False).alias("is_read")
    )
    return (
        observed_fields.unionByName(
            create_small_dataframe(spark, expected_fields, schema)
        )
        .groupBy("endpoint", "field")
        .agg(
            F.count_if(~F.col("is_read")).alias("bodies"),
            F.bool_or("is_read").alias("is_read"),
        )
    )


def json_batch_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the converter's response (status, reason and record count) for each JSON batch without converting it."""
    validated = batches.validate(read_table(spark, folder, "record_batches"))
    return batches.build_batch_responses(
        checkpoint(batches.get_batch_outcomes(validated))
    )


def snapshot_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing snapshots, reruns, duplicate IDs and invalid values per day. Undated rows have a null day."""
    snapshots = read_table(spark, folder, "stg_popularity")
    snapshot_day = leading_date(F.col("load_date")).alias("snapshot_day")
    popularity = F.col("popularity")
    counts_per_id = snapshots.groupBy(snapshot_day, "id").agg(
        F.count("*").alias("row_count"),
        F.lit(1).alias("id_count"),
        (F.count("*") > 1).cast("int").alias("repeated_ids"),
        F.count_if(popularity.isNull()).alias("null_popularity"),
        (F.count(popularity) - F.count(popularity.try_cast(schemas.POPULARITY))).alias(
            "unfit_popularity"
        ),
    )
    runs = (
        snapshots.select("load_date")
        .distinct()
        .select(snapshot_day, F.lit(1).alias("run_count"))
    )
    count_columns = (
        "row_count",
        "run_count",
        "id_count",
        "repeated_ids",
        "null_popularity",
        "unfit_popularity",
    )
    sum_exprs = (F.sum(name).alias(name) for name in count_columns)
    daily_stats = checkpoint(
        union_all([counts_per_id, runs]).groupBy("snapshot_day").agg(*sum_exprs)
    )
    date_range = daily_stats.agg(
        F.sequence(F.min("snapshot_day"), F.max("snapshot_day")).alias("span")
    )
    calendar = date_range.select(F.explode("span").alias("snapshot_day"))
    return (
        daily_stats.join(calendar, "snapshot_day", "full")
        .fillna(0)
        .withColumn("is_missed", F.col("row_count") == 0)
    )


def orphan_report(
    spark: SparkSession, folder: str, raw_dir: str | None = None
) -> DataFrame:
    """Count each table's orphan rows (unknown title) and null-key rows, which the star schema drops or hides.

    ``raw_dir`` is the snapshot directory, if the snapshots are stored separately from the staging tables.
    """

    def read_child_rows(name: str) -> DataFrame:
        df = read_table(
            spark, raw_dir if raw_dir and name in schemas.RAW else folder, name
        )
        foreign_key, key_columns = _CHILD_TABLES[name]
        has_null_key = F.greatest(
            F.lit(False),
            *(F.isnull(resolve_key_column(key, df)) for key in key_columns),
        )
        return df.select(F.lit(name), foreign_key, has_null_key).toDF(
            "table_name", "content_id", "null_key"
        )

    child_rows = union_all(map(read_child_rows, _CHILD_TABLES))
    counts_per_title = child_rows.groupBy("table_name", "content_id").agg(
        F.count("*").alias("rows"), F.count_if("null_key").alias("null_keys")
    )
    known_titles = (
        read_table(spark, folder, "content_detail")
        .select("content_id")
        .distinct()
        .withColumn("known", F.lit(True))
    )
    all_tables = create_small_dataframe(
        spark,
        [(name,) for name in _CHILD_TABLES],
        schemas.struct(table_name=schemas.STRING),
    )
    orphan_row_count = F.when(F.isnull("known"), F.col("rows"))
    return (
        union_all(
            [counts_per_title.join(known_titles, "content_id", "left"), all_tables]
        )
        .groupBy("table_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(orphan_row_count).alias("orphan_rows"),
            F.count(orphan_row_count).alias("orphan_titles"),
            F.sum("null_keys").alias("null_key_rows"),
        )
        .fillna(0)
    )


def season_episode_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find seasons whose announced and loaded episode counts differ, and episodes with no matching season."""
    season_keys = ["content_id", "season_number"]
    seasons, episodes = (
        read_table(spark, folder, name)
        .filter(F.isnotnull("season_number"))
        .groupBy(*season_keys)
        for name in ("content_season", "content_episode")
    )
    episode_counts = (
        seasons.agg(
            F.max("episode_count").alias("announced"), F.lit(True).alias("has_season")
        )
        .join(
            episodes.agg(F.count_distinct("episode_number").alias("loaded")),
            season_keys,
            "full",
        )
        .fillna(0, "loaded")
    )
    announced = F.col("announced")
    loaded = F.col("loaded")
    problem = (
        F.when(F.isnull("has_season"), "no_season")
        .when((loaded == 0) & ~announced.eqNullSafe(0), "no_episodes")
        .when(announced.isNull(), "count_unknown")
        .when(loaded < announced, "too_few")
        .when(loaded > announced, "too_many")
    )
    return episode_counts.select(
        *season_keys, announced, loaded, problem.alias("problem")
    ).filter(F.isnotnull("problem"))


def titles_to_refresh(
    spark: SparkSession, folder: str, max_age_days: int = 30
) -> DataFrame:
    """Return today's titles whose record is missing, lacks second-source data or is older than ``max_age_days``.

    Prioritise these titles when the source API quota is too low to refresh the full list.
    """
    star = open_star(spark, folder)
    listings = star.listings(star.today).join(
        star.titles("status", "updated_at"), "content_id", "left"
    )
    age_days = F.datediff("load_date", F.to_date("updated_at"))
    reason = (
        F.when(age_days.isNull(), "missing")
        .when(F.isnull("status"), "incomplete")
        .when(age_days > max_age_days, "stale")
    )
    refresh_candidates = listings.filter(reason.isNotNull())
    return refresh_candidates.select(
        "content_id", "popularity", age_days.alias("age_days"), reason.alias("reason")
    )


def gold_integrity_report(spark: SparkSession, gold_dir: str) -> DataFrame:
    """Count the rows that violate each integrity constraint of the stored gold layer. A valid layer returns all zeros.

    Individual tables and days can be rebuilt manually; this detects inconsistencies left by such partial rebuilds.
    """
    checks = list(_gold_integrity_checks(StoredStar(spark, gold_dir)))
    check_schema = schemas.struct(table_name=schemas.STRING, problem=schemas.STRING)
    all_checks = create_small_dataframe(
        spark, [check[:2] for check in checks], check_schema
    )
    violations = [
        df.select(F.lit(table), F.lit(problem), "count")
        for table, problem, df in checks
    ]
    combined = union_all(
        [all_checks, *(df.toDF(*check_schema.names, "count") for df in violations)]
    )
    return combined.groupBy(*check_schema.names).agg(
        F.zeroifnull(F.sum("count")).alias("row_count")
    )


def _gold_integrity_checks(star: Star) -> Iterator[tuple[str, str, DataFrame]]:
    """Yield (table name, problem, violations) per check. Violating rows are grouped, with a ``count`` per group."""
    for name in DIMENSIONS:
        keys = star.dimension(name)
        yield name, "repeated_key", keys.groupBy(*keys.columns).count().filter(
            F.col("count") > 1
        )
    dimension_by_source = {
        dimension.source: name for name, dimension in DIMENSIONS.items()
    }
    for name, bridge in BRIDGES.items():
        for dimension_name in ("dim_content", dimension_by_source[bridge.source]):
            keys = star.dimension(dimension_name)
            foreign_key_counts = star.table(name).groupBy(*keys.columns).count()
            yield name, f"not_in_{dimension_name}", foreign_key_counts.join(
                keys, keys.columns, "anti"
            )
    expected = build_fact_rows(
        rank_listings(deduplicate_listings(star.listings())), star.days
    ).withColumn("count", F.lit(-1))
    actual = star.table(schemas.FACT_TABLE).withColumn("count", F.lit(1))
    count_diff = (
        actual.unionByName(expected)
        .groupBy(*schemas.FACT.names)
        .agg(F.sum("count").alias("count"))
    )
    yield schemas.FACT_TABLE, "wrong_row", count_diff.filter(F.col("count") > 0)
    yield schemas.FACT_TABLE, "missing_row", count_diff.filter(
        F.col("count") < 0
    ).withColumn("count", -F.col("count"))
