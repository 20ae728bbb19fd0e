"""Name dictionaries (host, app, facility, severity, payload type) and the views over them.

Dictionaries are (id int, name string), names unique and case-sensitive.
Joins against them are left to Spark's size-checked broadcast
(spark.sql.autoBroadcastJoinThreshold, and AQE at run time): facility,
severity and payload type hold a fixed handful of names, host and app grow
only with the number of devices and programs, so they broadcast in practice
while a shuffle join remains if one ever outgrows the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import DIMENSIONS
from .numbering import number_rows

VIEW_COLUMNS = ["created_on", "facility", "severity", "host", "app", "pid", "msg_id", "msg", "payload_type"]


def unseen_names(dim: DataFrame, names: DataFrame, column: str = "name") -> DataFrame:
    """Each non-NULL name that the dictionary lacks, once, with a new id."""
    new = (
        names.select(F.col(column).alias("name"))
        .where(F.col("name").isNotNull())
        .distinct()
        .join(dim.select("name"), "name", "left_anti")
    )
    base = F.coalesce(dim.agg(F.max("id")).scalar(), F.lit(0))
    return number_rows(new, ["name"], base).select(F.col("id").cast("int"), "name")


def upsert_dimension(dim: DataFrame, names: DataFrame, column: str = "name") -> DataFrame:
    """The dictionary plus each unseen non-NULL name once; existing ids never change."""
    return dim.select("id", "name").unionByName(unseen_names(dim, names, column))


def upsert_dimensions(dims: dict[str, DataFrame], rows: DataFrame) -> dict[str, DataFrame]:
    """All five dictionaries extended with the names of rows (a NULL app supplies none)."""
    return {d: upsert_dimension(dims[d], rows, d) for d in DIMENSIONS}


def _ids(dim: DataFrame, name: str) -> DataFrame:
    return dim.select(F.col("id").alias(f"id_{name}"), F.col("name").alias(name))


def encode_messages(rows: DataFrame, dims: dict[str, DataFrame], files: DataFrame) -> DataFrame:
    """Names replaced by dictionary ids and the file by its ledger id.

    rows has the staging columns; files has (file_path, id_file). Five inner
    joins and a left join for app, so id_app is NULL exactly when app is.
    """
    out = rows.join(files.select("file_path", "id_file"), "file_path")
    for d in ["facility", "severity", "host", "payload_type"]:
        out = out.join(_ids(dims[d], d), d)
    out = out.join(_ids(dims["app"], "app"), "app", "left")
    return out


def message_view(facts: DataFrame, dims: dict[str, DataFrame], keep_id: bool = False) -> DataFrame:
    """Fact rows with names restored; rows whose facility, severity, host or payload type id is unknown are absent."""
    out = facts
    for d in ["facility", "severity", "host", "payload_type"]:
        out = out.join(_ids(dims[d], d), f"id_{d}")
    out = out.join(_ids(dims["app"], "app"), "id_app", "left")
    cols = (["id"] if keep_id else []) + VIEW_COLUMNS
    return out.select(*cols, *[c for c in ["day"] if keep_id and "day" in facts.columns])


def stats_view(counts: DataFrame, host: DataFrame, app: DataFrame) -> DataFrame:
    """Daily counts with host and app names; rows with an unknown host are absent."""
    return (
        counts.join(_ids(host, "host"), "id_host")
        .join(_ids(app, "app"), "id_app", "left")
        .select("id", "host", "app", "date", "msg_count")
    )


def check_references(facts: DataFrame, dims: dict[str, DataFrame], ledger: DataFrame) -> DataFrame:
    """Orphan counts for the fact table's six references, in one pass over the facts."""
    targets = [("id_file", ledger.select(F.col("id").alias("id_file")))] + [
        (f"id_{d}", dims[d].select(F.col("id").cast(facts.schema[f"id_{d}"].dataType).alias(f"id_{d}")))
        for d in ["facility", "severity", "host", "payload_type", "app"]
    ]
    out = facts.select(*[c for c, _ in targets])
    for col, t in targets:
        out = out.join(t.distinct().withColumn(f"_ok_{col}", F.lit(True)), col, "left")
    aggs = []
    for col, _ in targets:
        aggs += [
            F.count(F.col(col)).alias(f"rows_{col}"),
            F.count_if(F.col(col).isNotNull() & F.col(f"_ok_{col}").isNull()).alias(f"orph_{col}"),
        ]
    wide = out.agg(*aggs)
    stack = ", ".join(f"'{c}', rows_{c}, orph_{c}" for c, _ in targets)
    return wide.selectExpr(f"stack({len(targets)}, {stack}) as (reference, rows, orphans)")
