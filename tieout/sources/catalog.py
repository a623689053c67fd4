"""Register Parquet folders as catalog tables for SQL clients and dashboards."""

from pyspark.sql import SparkSession

from tieout.sources import filesystem
from tieout.sources.schemas import TableSchema


def set_table_location(
    spark: SparkSession, database: str, schema: TableSchema, folder: str
) -> None:
    """Point the catalog table ``schema.name`` at ``folder``, creating the table and database if needed.

    The switch is a single catalog update, so readers see either the old rows or the new ones.
    """
    folder = filesystem.qualify_path(spark, folder)
    table_name = f"`{database}`.`{schema.name}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    if spark.catalog.tableExists(table_name):
        spark.sql(f"ALTER TABLE {table_name} SET LOCATION {{folder}}", folder=folder)
    else:
        spark.catalog.createTable(table_name, folder, "parquet", schema.struct)
