"""Readers for the Parquet inputs in a data folder.

A data folder contains raw records (``flat_sales``), typed deliveries (``staged_batches``), CSV file
contents (``sale_files``) and a warehouse extract (``wh_*``), each as ``<name>.parquet``. A job
requires only the inputs it reads.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.records import DELIVERY_SCHEMA, RAW_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Return the path to an input table's Parquet file or folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_flat_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw sale records as 50 string columns."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(data_dir, "flat_sales"))


def deliveries_path(data_dir: str) -> str:
    """Return the path to the staged delivery batches in a data folder."""
    return table_path(data_dir, "staged_batches")


def read_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Read typed sale records, each with its delivery's ``batch_no`` and its arrival time."""
    return spark.read.schema(DELIVERY_SCHEMA).parquet(source)


def read_staged_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged delivery batches from a data folder."""
    return read_deliveries(spark, deliveries_path(data_dir))


def read_sale_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table that stores each CSV file's name and full content as one row."""
    schema = "file_name string, content string"
    return spark.read.schema(schema).parquet(table_path(data_dir, "sale_files"))
