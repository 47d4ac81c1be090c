"""Build the daily title list and its popularity snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrack.functions.payloads import ARRAY, OBJECT
from reeltrack.functions.text import has_text
from reeltrack.ingest.responses import LIST_ENDPOINTS, answers
from reeltrack.operators.joins import skew_join, union_all


def extract_list_entries(responses: DataFrame) -> DataFrame:
    """Return the ``id`` and ``type`` of every entry in the film and series lists, including duplicates."""
    pages = union_all(
        answers(responses, endpoint) for endpoint in LIST_ENDPOINTS
    ).filter(F.col("shape") == ARRAY)
    return pages.select(F.inline(F.array_compact("payload")))


def map_external_ids(responses: DataFrame) -> DataFrame:
    """Return the list entries with their ``ext_id`` in the second source, which is null if unmapped."""
    id_mapping = (
        answers(responses, "id_map")
        .filter(F.col("shape") == OBJECT)
        .select(
            F.col("request_key").alias("id"), F.col("payload.extId").alias("ext_id")
        )
    )
    return skew_join(extract_list_entries(responses), id_mapping, "id", "left")


def build_popularity_snapshot(
    ids: DataFrame, responses: DataFrame, run_start: str
) -> DataFrame:
    """Add popularity and the run's start time to each id row, dropping titles missing from the second source."""
    popularity = (
        answers(responses, "detail", {"popularity"})
        .filter(F.col("shape") == OBJECT)
        .select(F.col("request_key").alias("ext_id"), "payload.popularity")
    )
    snapshot = skew_join(ids.filter(has_text(F.col("id"))), popularity, "ext_id")
    return snapshot.select(
        "id", "type", "ext_id", "popularity", F.lit(run_start).alias("load_date")
    )
