"""A fact folder partitioned by UTC day, with idempotent batch appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FACT_SCHEMA = (
    "id bigint, id_file bigint, id_facility int, id_severity int, created_on timestamp_ntz, "
    "id_host int, id_payload_type int, id_app int, pid int, msg_id int, msg string, day date, batch string"
)


def write_partitioned(facts: DataFrame, path: str, batch: str) -> None:
    """Append facts as `batch` under path/day=D/batch=B; writing the same batch again replaces it.

    Dynamic partition overwrite touches only the (day, batch) folders in the
    data, so a rerun after a stop adds no row twice and other batches stay.
    Every different append needs a batch name of its own.
    """
    out = facts.withColumn("day", F.to_date("created_on")).withColumn("batch", F.lit(batch))
    (
        out.hint("rebalance", "day")
        .sortWithinPartitions("day", "id_host", "created_on")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day", "batch")
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """The fact rows of a partitioned folder; day comes from the folder names."""
    return spark.read.schema(FACT_SCHEMA).parquet(path).drop("batch")
