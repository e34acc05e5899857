"""Catalog tables over folders of files.

Tables are registered with an explicit ``LOCATION``, so dropping one never
deletes its files, and re-creating one never rewrites them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def quote_name(name: str) -> str:
    """Backquote each part of a possibly qualified table name."""
    return ".".join(f"`{part}`" for part in name.split("."))


def ddl_columns(schema: T.StructType) -> str:
    """Column list for CREATE TABLE from a StructType."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def as_schema(schema: T.StructType | str) -> T.StructType:
    if isinstance(schema, T.StructType):
        return schema
    return T._parse_datatype_string(schema)


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create a database if absent, optionally with its own folder."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table if it exists; files under a LOCATION stay in place."""
    spark.sql(f"DROP TABLE IF EXISTS {quote_name(name)}")


def create_table_at(
    spark: SparkSession,
    name: str,
    schema: T.StructType | str,
    location: str | None,
    if_not_exists: bool = False,
    fmt: str = "parquet",
) -> None:
    """Register a typed table over a folder, leaving the data where it is.

    Without a location the table is managed, under the warehouse folder.
    """
    clause = "IF NOT EXISTS " if if_not_exists else ""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE {clause}{quote_name(name)} ({ddl_columns(as_schema(schema))}) "
        f"USING {fmt}{where}"
    )


def schema_matches(actual: T.StructType, declared: T.StructType | str) -> bool:
    """True when column names (case-insensitive), order and types all agree.

    Nullability is ignored: Parquet files record every column as nullable.
    """
    declared = as_schema(declared)
    if len(actual.fields) != len(declared.fields):
        return False
    return all(
        a.name.lower() == d.name.lower() and a.dataType == d.dataType
        for a, d in zip(actual.fields, declared.fields)
    )


def publish_folder(
    spark: SparkSession, name: str, schema: T.StructType | str, location: str
) -> bool:
    """Re-create table ``name`` over ``location`` if the files carry ``schema``.

    Any existing table of that name is dropped first (its files are kept).
    A folder whose columns differ from the declared ones is refused and left
    unregistered, because a declared column that the files lack would
    otherwise silently read as NULL. Returns whether the table was registered.
    """
    drop_table(spark, name)
    actual = spark.read.parquet(location).schema
    if not schema_matches(actual, schema):
        return False
    create_table_at(spark, name, schema, location)
    return True


def append_to_table(df: DataFrame, name: str) -> DataFrame:
    """Append rows to an existing Parquet table, matching columns by position.

    Returns the rows as written, from the files that were not there before.
    Loads of one table should not run at the same time.
    """
    spark = df.sparkSession
    before = set(spark.table(name).inputFiles())
    df.write.insertInto(name, overwrite=False)
    table = spark.table(name)
    added = [path for path in table.inputFiles() if path not in before]
    return spark.read.schema(table.schema).parquet(*added) if added else table.limit(0)
