"""Shared job helpers for parsing the run start time and building result summaries."""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrack import schemas
from reeltrack.operators.joins import union_all
from reeltrack.sources.tables import create_small_dataframe

# Fixed timestamp that makes trial runs reproducible. Scheduled runs pass their own start time.
TRIAL_RUN_START = "2024-03-01T06:00:00.000Z"


def get_run_date(run_start: str) -> dt.date:
    """Return the run's fact partition date: the date part of ``run_start``, without timezone conversion."""
    return dt.date.fromisoformat(run_start[:10])


def run_time(run_start: str) -> dt.datetime:
    """Parse an ISO timestamp into a naive UTC datetime, as stored in the tables."""
    timestamp = dt.datetime.fromisoformat(run_start)
    return (
        timestamp.astimezone(dt.UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def union_by_kind(tables_by_kind: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    """Union tables with compatible schemas, renaming their columns by position and prepending a ``kind`` column."""
    return union_all(
        df.toDF(*columns).select(F.lit(kind).alias("kind"), "*")
        for kind, df in tables_by_kind.items()
    )


def count_table_rows(
    spark: SparkSession, tables: Mapping[str, DataFrame], *aggregates: Column
) -> DataFrame:
    """Return ``table_name``, ``row_count`` and any extra ``aggregates`` for each table, including empty tables."""
    table_names = create_small_dataframe(
        spark, [(name,) for name in tables], schemas.struct(table_name=schemas.STRING)
    )
    tagged_tables = [
        table.select(
            F.lit(name).alias("table_name"),
            F.lit(1).alias("_row"),
            *(table.columns if aggregates else [])
        )
        for name, table in tables.items()
    ]
    return (
        union_all([table_names, *tagged_tables])
        .groupBy("table_name")
        .agg(F.count("_row").alias("row_count"), *aggregates)
    )
