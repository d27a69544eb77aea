"""Reading the landed tables of one folder.

Each table is a Parquet dataset named ``<folder>/<name>.parquet``. Reads are
lazy; column pruning and filters reach the scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
