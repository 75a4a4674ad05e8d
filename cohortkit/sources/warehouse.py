"""Reading warehouse tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.schemas import table_schema


def table_path(data_dir: str, name: str) -> str:
    """Location of one table's Parquet data under a warehouse folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one warehouse table as Parquet with its declared schema.

    The schema is declared rather than taken from the files so that every job sees the same types; column
    pruning and filter pushdown reach the Parquet scan as usual.
    """
    return spark.read.schema(table_schema(name)).parquet(table_path(data_dir, name))


class Warehouse:
    """The warehouse tables under one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)
