"""Reading the fleet's Parquet tables by name from a folder."""
from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("log_lines", "flight_files", "aircraft", "sites", "airframe_points")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the fleet store; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(root, name))
