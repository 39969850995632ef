"""Parquet tables registered in the session catalog. Only ``publish_table`` can replace an existing table."""

from pyspark.sql import DataFrame, SparkSession

from pagereel.sinks.versioned import VersionedTable
from pagereel.storage import AnyPath, Location


def create_database(spark: SparkSession, folder: Location) -> str:
    """Create a database located at ``folder`` and named after it, and return its name."""
    database = folder.name.replace("-", "_")
    spark.sql(
        "CREATE DATABASE IDENTIFIER(:name) LOCATION :folder",
        {"name": database, "folder": str(folder)},
    )
    return database


def get_versioned_table(spark: SparkSession, name: str) -> VersionedTable:
    """Return the versioned table written by ``publish_table``. It is stored in the database folder and needs no metastore."""
    database, _, table = name.rpartition(".")
    folder = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    return VersionedTable(spark, Location(folder) / f"{table.lower()}.versions")


def publish_table(df: DataFrame, name: str) -> DataFrame:
    """Atomically create or replace the named table and read it back from the catalog.

    Data is written to a new folder, then a single catalog update points the table at it. An interrupted job
    therefore leaves either the old data or the new data. An existing table must have the same columns and types.
    """
    spark = df.sparkSession
    table_exists = spark.catalog.tableExists(name)
    if table_exists and spark.table(name).dtypes != df.dtypes:
        raise FileExistsError(f"The table {name} exists with other columns.")
    versioned_table = get_versioned_table(spark, name)
    versioned_table.replace(df)
    (folder,) = versioned_table.folders()
    if not table_exists:
        return spark.catalog.createTable(name, folder, "parquet", df.schema)
    spark.sql(
        "ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder",
        {"name": name, "folder": folder},
    )
    return spark.table(name)


def create_table_at(df: DataFrame, name: str, folder: AnyPath) -> DataFrame:
    """Save ``df`` as an external table in a new folder and read it back from the catalog."""
    df.write.saveAsTable(name, format="parquet", path=str(Location(folder)))
    return df.sparkSession.table(name)


def create_table_from_query(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Create a table from a SQL query (CTAS) and read it back from the catalog."""
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) USING parquet AS {query}", {"name": name}
    )
    return spark.table(name)


def create_empty_table(spark: SparkSession, name: str, schema_ddl: str) -> None:
    """Create an empty table from a DDL schema string."""
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({schema_ddl}) USING parquet", {"name": name}
    )


def append_to_table(df: DataFrame, name: str) -> DataFrame:
    """Append ``df`` to an existing table, matching columns by name, and read it back from the catalog."""
    spark = df.sparkSession
    df.select(spark.table(name).columns).write.insertInto(name)
    return spark.table(name)
