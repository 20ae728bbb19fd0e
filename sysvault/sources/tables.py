"""Parquet tables of a folder, read with their stored schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_TABLES = [
    "log_lines", "log_files", "import_ledger", "msg_fact", "msg_daily",
    "dim_host", "dim_app", "dim_facility", "dim_severity", "dim_payload_type",
]

DIMENSIONS = ["host", "app", "facility", "severity", "payload_type"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """`<folder>/<name>.parquet` as a DataFrame."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor for the tables of one folder: `Tables(spark, d).msg_fact`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def dim(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, f"dim_{name}")

    def dims(self) -> dict[str, DataFrame]:
        return {d: self.dim(d) for d in DIMENSIONS}
