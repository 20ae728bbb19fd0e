"""Bulk export of the message view into a table of an external SQL database."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def export_jdbc(
    rows: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
    key: str = "id", num_partitions: int = 8, batchsize: int = 10000, new_table: bool = False,
) -> DataFrame:
    """Append rows the target lacks (by key) in parallel batches; return what the target holds.

    Rows already exported are skipped, so repeating an export duplicates nothing. new_table says
    that the target does not exist yet; otherwise a failure to read its keys is raised.
    The target's keys are read back over JDBC; the insert runs from
    num_partitions tasks, each sending batches of `batchsize` rows.
    """
    spark = rows.sparkSession
    props = dict(properties or {})
    todo = rows
    if not new_table:
        existing = spark.read.jdbc(url, f"(SELECT {key} FROM {table}) keys", properties=props)
        todo = rows.join(existing, key, "left_anti")
    (
        todo.repartition(num_partitions)
        .write.mode("append")
        .option("batchsize", batchsize)
        .option("numPartitions", num_partitions)
        .jdbc(url, table, properties=props)
    )
    return spark.read.jdbc(url, table, properties=props)


def export_view(view: DataFrame) -> DataFrame:
    """The exported column set: id, created_on, day, names and message fields."""
    return view.select(
        "id", "created_on", F.col("day"), "facility", "severity", "host", "app", "pid", "msg_id", "msg", "payload_type"
    )
