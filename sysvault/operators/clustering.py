"""Template mining: cluster number-masked messages that differ only in variable words.

Messages are masked (digit runs, hex ids, IPv4 addresses) and deduplicated
into masked texts per host with counts first, so the heavy part shrinks from rows to
distinct texts. A masked text's key is its word count plus its first two
words; per key and word position, a position whose words vary across more
than `max_values` distinct words becomes the wildcard <*>. The cluster
template is the key's words with those positions wildcarded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mask(msg: Column) -> Column:
    """Hide numbers, hex identifiers and IPv4 addresses."""
    m = F.regexp_replace(msg, r"\b\d{1,3}(?:\.\d{1,3}){3}(?::\d+)?\b", "<ip>")
    m = F.regexp_replace(m, r"\b(?:0x)?[0-9a-fA-F]*[0-9][0-9a-fA-F]*[a-fA-F][0-9a-fA-F]*\b|\b[0-9a-fA-F]*[a-fA-F][0-9a-fA-F]*[0-9][0-9a-fA-F]*\b", "<hex>")
    return F.regexp_replace(m, "[0-9]+", "#")


def template_clusters(facts: DataFrame, max_values: int = 3) -> DataFrame:
    """One row per cluster: template, messages, variants (distinct masked texts), hosts, example."""
    texts = facts.groupBy(mask(F.col("msg")).alias("masked"), "id_host").agg(
        F.count(F.lit(1)).alias("n"), F.min("msg").alias("example")
    )
    words = texts.withColumn("w", F.split(F.trim(F.col("masked")), r"\s+"))
    keyed = words.withColumn(
        "key", F.concat_ws("\u0001", F.size("w").cast("string"), F.coalesce(F.get("w", 0), F.lit("")),
                           F.coalesce(F.get("w", 1), F.lit("")))
    )
    pos = keyed.select("key", F.posexplode("w").alias("p", "word"))
    varying = (
        pos.groupBy("key", "p")
        .agg(F.approx_count_distinct("word").alias("values"), F.min("word").alias("word"))
        .withColumn("word", F.when(F.col("values") > max_values, F.lit("<*>")).otherwise(F.col("word")))
    )
    templates = varying.groupBy("key").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("p", "word"))), lambda x: x["word"]), " ").alias("template")
    )
    stats = keyed.groupBy("key").agg(
        F.sum("n").alias("messages"),
        F.count_distinct("masked").alias("variants"),
        F.count_distinct("id_host").alias("hosts"),
        F.min("example").alias("example"),
    )
    return templates.join(stats, "key").select(
        F.sha1("key").substr(1, 12).alias("cluster_id"), "template", "messages", "variants", "hosts", "example"
    )
