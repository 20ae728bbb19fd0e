"""Shards of equal bytes by k-d tree partitioning over document metadata.

The tree starts with all documents. Each node is split at the byte-weighted
median of its widest metadata dimension (id, text length, source, language),
until the leaves reach the target size; the leaves are the shards. Documents of
one source, language or length so tend to share a shard.

A median is found without sorting. Histograms of bytes over a node's value range
narrow it down digit by digit, for all nodes of a level at once. Equal values are
told apart by an id hash, so a source with a third of all rows splits as evenly
as any other. The driver holds one histogram per node of a level.

Defined results: a null text has no bytes and counts 1, like an empty one. Null
metadata sorts first. A source or language counts by its place among the sorted distinct values. Extra dimensions that are missing from the table are left out.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

DIGIT = 10
VALUE_BITS, TIE_BITS = 30, 30


def _ranks(rows: DataFrame, column: str) -> DataFrame:
    """(column, rank) of its distinct values in sorted order, from 1; no task holds all of them."""
    ordered = rows.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column)
    ordered = materialize(ordered.withColumn("range", F.spark_partition_id()), "labels")
    counts = ordered.groupBy("range").agg(F.count("*").alias("n"))  # one row per range
    starts = counts.select("range", (F.sum("n").over(Window.orderBy("range")) - F.col("n")).alias("start"))
    place = F.row_number().over(Window.partitionBy("range").orderBy(column))
    return ordered.withColumn("place", place).join(starts, "range").select(column, (F.col("start") + F.col("place")).cast("double").alias("rank"))


def kd_shards(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", labels: tuple[str, ...] = ("source", "lang"),
    target_bytes: int | None = None, shards: int | None = None, rows_per_task: int = 100_000,
) -> DataFrame:
    """doc_id, size, text_crc32, shard, slot for every row of docs.

    Give target_bytes (leaves hold that much at most) or a number of shards, a
    power of two. slot numbers a shard's rows from 0 without gaps.
    """
    spark = docs.sparkSession
    text = F.col(text_col).cast("binary")
    present = [c for c in labels if c in docs.columns]
    ranked = docs.select(F.col(id_col).alias("_id"), text.alias("_text"), *(F.col(c).cast("string").alias(f"_label{i}") for i, c in enumerate(present, 2)))
    for i in range(2, 2 + len(present)):
        ranked = ranked.join(_ranks(ranked, f"_label{i}").withColumnRenamed("rank", f"_rank{i}"), f"_label{i}", "left")
    text = F.col("_text")
    rows = materialize(
        ranked.select(
            F.col("_id").cast("long").alias("doc_id"),
            (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
            F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"),
            F.coalesce(F.col("_id").cast("double"), F.lit(0.0)).alias("v0"),
            F.log(F.coalesce(F.octet_length(text), F.lit(0)) + 1.0).alias("v1"),
            *(F.coalesce(f"_rank{i}", F.lit(0.0)).alias(f"v{i}") for i in range(2, 2 + len(present))),
            F.pmod(F.xxhash64(F.col("_id").cast("long"), F.lit(1)), F.lit(1 << TIE_BITS)).alias("tie"),
        ),
        "sizes",
    )
    values = [f"v{i}" for i in range(2 + len(present))]
    whole = rows.agg(F.sum("size").alias("size"), F.count("*").alias("n"), *(f(v).alias(f"{f.__name__}_{v}") for v in values for f in (F.min, F.max))).first()
    if shards is None:
        shards = 1 << max(0, math.ceil(math.log2(max(1, (whole["size"] or 0) / (target_bytes or 1 << 30)))))
    if shards & (shards - 1):
        raise ValueError("shards must be a power of two")

    # Every dimension is scaled to the same range, so that widths compare.
    scale = {v: (whole[f"min_{v}"] or 0.0, (whole[f"max_{v}"] or 0.0) - (whole[f"min_{v}"] or 0.0) or 1.0) for v in values}
    top = (1 << VALUE_BITS) - 1
    nodes = rows.select(
        "doc_id", "size", "text_crc32", "tie", F.lit(0).alias("node"),
        *(F.floor((F.col(v) - lo) / width * top).cast("long").alias(v) for v, (lo, width) in scale.items()),
    )
    for _ in range(int(math.log2(shards))):
        splits = _medians(nodes, values, rows_per_task)
        frame = F.broadcast(spark.createDataFrame(splits, "node int, dim int, cut long"))
        right = (_key(values) >= F.col("cut")).cast("int")
        nodes = materialize(
            nodes.join(frame, "node", "left").select(
                "doc_id", "size", "text_crc32", "tie", *values, (2 * F.col("node") + F.coalesce(right, F.lit(0))).alias("node")
            ),
            "nodes",
        )
    # Rows are numbered in parts of bounded size, each part after the rows of those before it.
    parts = max(1, (whole["n"] or 0) // rows_per_task)
    placed = nodes.select("doc_id", "size", "text_crc32", F.col("node").alias("shard"), (F.col("tie") % parts).alias("part"))
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    ahead = F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")
    starts = counts.select("shard", "part", ahead.alias("start"))
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")) - 1
    return placed.join(starts, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + number).cast("long").alias("slot")
    )


def _key(values: list[str]) -> Column:
    """A row's place along its node's split dimension: the value, then the id hash."""
    chosen = F.element_at(F.array(*values), F.col("dim") + 1)
    return F.shiftleft(chosen, TIE_BITS) + F.col("tie")


def _medians(nodes: DataFrame, values: list[str], rows_per_task: int) -> list[tuple[int, int, int]]:
    """(node, dimension, cut) for each node: rows whose key is below the cut hold half its bytes."""
    spark = nodes.sparkSession
    spread = nodes.groupBy("node").agg(F.sum("size").alias("size"), *((F.max(v) - F.min(v)).alias(v) for v in values)).collect()
    state = {r["node"]: {"dim": max(range(len(values)), key=lambda i: r[values[i]]), "half": r["size"] / 2, "size": r["size"], "low": 0, "done": False} for r in spread}
    bits = VALUE_BITS + TIE_BITS
    for shift in range(bits - DIGIT, -1, -DIGIT):
        active = {k: s for k, s in state.items() if not s["done"]}
        if not active:
            break
        frame = F.broadcast(spark.createDataFrame([(k, s["dim"], s["low"]) for k, s in active.items()], "node int, dim int, low long"))
        keyed = nodes.join(frame, "node").withColumn("key", _key(values))
        inside = F.shiftrightunsigned("key", shift + DIGIT) == F.shiftrightunsigned("low", shift + DIGIT)
        digits = keyed.where(inside).groupBy("node", F.shiftrightunsigned("key", shift).alias("digit")).agg(F.sum("size").alias("size"), F.count("*").alias("n"))
        histogram: dict[int, list] = {}
        for r in digits.collect():
            histogram.setdefault(r["node"], []).append((r["digit"], r["size"], r["n"]))
        for k, s in active.items():
            for digit, size, n in sorted(histogram.get(k, [])):
                if size >= s["half"]:
                    s["low"] = digit << shift
                    if n == 1 or size <= s["size"] * 1e-5 or shift == 0:
                        s["low"] += (1 << shift) if size - s["half"] < s["half"] else 0
                        s["done"] = True
                    break
                s["half"] -= size
            else:
                s["done"] = True
    return [(k, s["dim"], s["low"]) for k, s in state.items()]
