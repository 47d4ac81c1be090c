"""Convert JSON record batches for Parquet storage: validate, flatten and overwrite by output key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reeltrack import schemas
from reeltrack.functions.payloads import parse_json_array
from reeltrack.functions.text import has_text
from reeltrack.operators.joins import skew_join
from reeltrack.sources import files

RECORD_SCHEMA = schemas.RAW["stg_popularity"]
CONVERTED_SCHEMA = StructType(
    schemas.struct(
        output_key=schemas.STRING, batch_id=schemas.LONG, record_no=schemas.INT
    ).fields
    + RECORD_SCHEMA.fields
)

ACCEPTED = "ok"
# Status code returned to the batch's sender for each validation outcome.
STATUS_CODES = {
    ACCEPTED: 200,
    "output_key_required": 400,
    "no_records": 400,
    "malformed_json": 500,
}


def with_file_records(batches: DataFrame, json_dir: str) -> DataFrame:
    """Load ``records`` from the matching file in ``json_dir`` for each batch that has an ``input_key``.

    A missing file is treated as an empty string, so only that batch is rejected as malformed.
    """
    spark = batches.sparkSession
    prefix = files.join_path(files.qualify_path(spark, json_dir), "")
    json_files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(json_dir))
    )
    contents = json_files.select(
        F.substr("path", F.lit(len(prefix) + 1)).alias("input_key"),
        F.col("content").cast("string").alias("file_text"),
    )
    records = F.when(
        has_text(F.col("input_key")), F.coalesce("file_text", F.lit(""))
    ).otherwise(F.col("records"))
    return (
        skew_join(batches, contents, "input_key", "left")
        .withColumn("records", records)
        .select(*batches.columns)
    )


def _flatten_records(text: Column) -> Column:
    """Parse a JSON array's objects in order, flattening one level of nesting; null if not a valid array."""

    def to_array(element: Column) -> Column:
        return F.when(element.startswith("["), parse_json_array(element)).otherwise(
            F.array(element)
        )

    objects = F.filter(
        F.flatten(F.transform(parse_json_array(text), to_array)),
        lambda item: item.startswith("{"),
    )
    return F.transform(objects, lambda item: F.from_json(item, RECORD_SCHEMA))


def validate(batches: DataFrame) -> DataFrame:
    """Parse each batch's ``records`` and add the ``reason`` it is accepted or rejected."""
    records = _flatten_records(F.coalesce("records", F.lit("[]")))
    parsed = batches.select("batch_id", "output_key", records.alias("records"))
    reason = (
        F.when(~has_text(F.col("output_key")), "output_key_required")
        .when(F.isnull("records"), "malformed_json")
        .when(F.size("records") == 0, "no_records")
        .otherwise(ACCEPTED)
    )
    return parsed.withColumn("reason", reason)


def get_batch_outcomes(validated: DataFrame) -> DataFrame:
    """Return each batch's validation outcome, with a record count for accepted batches."""
    record_count = F.when(F.col("reason") == ACCEPTED, F.size("records"))
    return validated.select(
        "batch_id", "output_key", "reason", record_count.alias("record_count")
    )


def build_batch_responses(batch_outcomes: DataFrame) -> DataFrame:
    """Build the response for each batch, flagging those superseded by a later batch."""
    is_accepted = F.col("reason") == ACCEPTED
    latest_batches = (
        batch_outcomes.filter(is_accepted)
        .groupBy("output_key")
        .agg(F.max("batch_id").alias("newest"))
    )
    status_codes = F.create_map(
        *(F.lit(item) for pair in STATUS_CODES.items() for item in pair)
    )
    return skew_join(batch_outcomes, latest_batches, "output_key", "left").select(
        "batch_id",
        status_codes[F.col("reason")].alias("status_code"),
        "reason",
        "record_count",
        (is_accepted & (F.col("batch_id") < F.col("newest"))).alias("replaced"),
    )


def get_latest_accepted_records(validated: DataFrame) -> DataFrame:
    """Explode the latest accepted batch for each output key into numbered records."""
    latest_batches = (
        validated.filter(F.col("reason") == ACCEPTED)
        .groupBy("output_key")
        .agg(
            F.max("batch_id").alias("batch_id"),
            F.max_by("records", "batch_id").alias("records"),
        )
    )
    exploded = latest_batches.select(
        "output_key", "batch_id", F.posexplode("records").alias("index", "record")
    )
    return exploded.select(
        "output_key", "batch_id", (F.col("index") + 1).alias("record_no"), "record.*"
    )


def unless_superseded(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Drop records whose output key already has a later batch in ``stored``."""
    latest_stored = stored.groupBy("output_key").agg(F.max("batch_id").alias("held"))
    joined = skew_join(records, latest_stored, "output_key", "left")
    return joined.filter(F.col("batch_id") >= F.coalesce("held", "batch_id")).drop(
        "held"
    )
