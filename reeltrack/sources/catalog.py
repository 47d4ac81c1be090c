"""Register stored tables in the session catalog so that reports can query them with SQL."""

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reeltrack.sources import files

# Table property that records the directory a table was registered for.
_FOLDER_PROPERTY = "reeltrack.folder"


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table(spark: SparkSession, database: str, name: str) -> DataFrame:
    return spark.table(_quote_identifier(database, name))


def create_database(spark: SparkSession, database: str | None, folder: str) -> str:
    """Create the database if needed and return its name. The default name hashes the path to keep lakes separate."""
    location = files.qualify_path(spark, folder)
    database = database or f"reeltrack_{zlib.crc32(location.encode()):08x}"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {_quote_literal(location)}"
    )
    return database


def _get_registered_folder(spark: SparkSession, identifier: str) -> str | None:
    """Return a table's registered directory, None if the table is missing, or "" if reeltrack didn't create it."""
    if not spark.catalog.tableExists(identifier):
        return None
    return dict(spark.sql(f"SHOW TBLPROPERTIES {identifier}").collect()).get(
        _FOLDER_PROPERTY, ""
    )


def _is_registered(spark: SparkSession, identifier: str, location: str) -> bool:
    registered_location = _get_registered_folder(spark, identifier)
    if registered_location not in (None, location):
        raise ValueError(f"{identifier} already names other data than {location}")
    return registered_location is not None


def find_databases_with_table(spark: SparkSession, name: str, path: str) -> list[str]:
    """Return the databases in which table ``name`` is registered for ``path``."""
    location = files.qualify_path(spark, path)
    databases = (database.name for database in spark.catalog.listDatabases())
    return [
        database
        for database in databases
        if _get_registered_folder(spark, _quote_identifier(database, name)) == location
    ]


def register_view(
    spark: SparkSession, database: str, name: str, path: str, query: str
) -> None:
    """Register ``query`` as the view for ``path``, replacing any table registered for it under the same name."""
    identifier = _quote_identifier(database, name)
    location = files.qualify_path(spark, path)
    if (
        _is_registered(spark, identifier, location)
        and spark.catalog.getTable(identifier).tableType == "EXTERNAL"
    ):
        spark.sql(f"DROP TABLE {identifier}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {identifier} TBLPROPERTIES ('{_FOLDER_PROPERTY}' = {_quote_literal(location)}) AS {query}"
    )


def register_table(
    spark: SparkSession,
    database: str,
    name: str,
    path: str,
    schema: StructType,
    partition_column: str | None = None,
) -> None:
    """Register a Parquet directory as an external table, or refresh its existing registration.

    New files, partitions and columns become visible. If the name already refers to other data, raises ValueError and
    leaves that table unchanged.
    """
    identifier = _quote_identifier(database, name)
    location = files.qualify_path(spark, path)
    if _is_registered(spark, identifier, location):
        spark.catalog.refreshTable(identifier)
        if set(spark.table(identifier).columns) != set(schema.names):
            # The table is external, so this drops only the catalog entry and keeps the data files.
            spark.sql(f"DROP TABLE {identifier}")
    files.make_folder(spark, path)
    partition_clause = (
        f"PARTITIONED BY ({_quote_identifier(partition_column)})"
        if partition_column
        else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {identifier} ({schema.toDDL()}) USING parquet {partition_clause} "
        f"LOCATION {_quote_literal(location)} TBLPROPERTIES ('{_FOLDER_PROPERTY}' = {_quote_literal(location)})"
    )
    if partition_column:
        spark.sql(f"REPAIR TABLE {identifier} SYNC PARTITIONS")
