"""Readers for text tables, each stored as a Parquet file or directory named after the table."""

from pyspark.sql import DataFrame, SparkSession

from curbline.session import repartition_small_scan


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the named table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning if it has too few files to use all cores."""
    return repartition_small_scan(read_table(spark, data_dir, "documents"))
