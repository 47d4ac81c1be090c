"""Title version history (SCD Type 2) and as-of joins against it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltrack.operators.dedup import deduplicate_by_key
from reeltrack.operators.joins import union_all
from reeltrack.operators.ranking import has_only_small_groups, with_offset_value

TRACKED_COLUMNS = ("status", "average_rating", "budget", "revenue")


def build_title_versions(
    details: DataFrame, tracked_columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Build one row per period in which a title's ``tracked_columns`` were unchanged. ``valid_to`` is exclusive."""
    has_small_groups = has_only_small_groups(details, "content_id")

    def with_adjacent_value(df: DataFrame, column: str, offset: int) -> DataFrame:
        return with_offset_value(
            df, "content_id", "valid_from", column, offset, has_small_groups
        )

    observations = deduplicate_by_key(details, ["content_id", "updated_at"]).select(
        "content_id",
        F.col("updated_at").alias("valid_from"),
        F.struct(*tracked_columns).alias("state"),
    )
    changes = with_adjacent_value(observations, "state", -1).filter(
        ~F.col("state").eqNullSafe(F.col("neighbour"))
    )
    return with_adjacent_value(
        changes.select(*observations.columns), "valid_from", 1
    ).select(
        "content_id",
        F.col("number").alias("version_no"),
        "state.*",
        "valid_from",
        F.col("neighbour").alias("valid_to"),
        F.isnull("neighbour").alias("is_current"),
    )


def join_version_as_of_date(fact_df: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each fact row to its title's latest version starting on or before ``load_date``, adding ``version_state``.

    Only the last version of each day can match, so the window has at most two rows per title and calendar day.
    """
    latest_version = F.max(F.struct("version_no", *TRACKED_COLUMNS)).alias("version")
    daily_df = versions.groupBy(
        "content_id", F.to_date("valid_from").alias("load_date")
    ).agg(latest_version)
    title_window = Window.partitionBy("content_id")
    as_of = F.last("version", ignorenulls=True).over(title_window.orderBy("load_date"))
    state = F.when(as_of.isNotNull(), "found").when(
        F.count("version").over(title_window) > 0, "not_yet_known"
    )
    timeline = union_all([fact_df, daily_df]).withColumns(
        {"version_state": state.otherwise("unknown"), "known": as_of}
    )
    return timeline.filter(F.isnull("version")).select(
        *fact_df.columns, "version_state", "known.*"
    )
