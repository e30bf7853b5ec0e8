"""Catalog tables: register a folder as a table and read it back by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_table(spark: SparkSession, database: str, table: str, path: str, fmt: str = "parquet") -> None:
    """Create ``database`` if needed and an external table over ``path``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    if not spark.catalog.tableExists(f"`{database}`.`{table}`"):
        spark.sql(f"CREATE TABLE `{database}`.`{table}` USING {fmt} OPTIONS (path '{path}')")


def scan_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read ``table`` from ``database`` with its declared schema.

    The database is made current while the table is resolved by its bare
    name, then the session's previous current database is restored. A
    missing database or table fails with a message naming both.
    """
    if not spark.catalog.databaseExists(database):
        raise LookupError(f"database {database!r} does not exist")
    if not spark.catalog.tableExists(f"`{database}`.`{table}`"):
        raise LookupError(f"table {table!r} does not exist in database {database!r}")
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return spark.table(f"`{table}`")
    finally:
        spark.catalog.setCurrentDatabase(previous)
