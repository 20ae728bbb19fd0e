"""New ids for many rows at once, without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUPS = 512


def number_rows(rows: DataFrame, keys: list[str], after: Column, name: str = "id") -> DataFrame:
    """Add gapless ids above `after`; keys tell the rows apart.

    Rows are dealt into GROUPS groups by a hash of their keys and numbered within
    each. A running sum over the groups' sizes, GROUPS rows at most, gives each
    group its first id. The same rows always get the same ids.
    """
    dealt = rows.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(GROUPS)))
    before = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("_group").agg(F.count("*").alias("_n")).select(
        "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")
    )
    place = F.row_number().over(Window.partitionBy("_group").orderBy(*keys))
    numbered = dealt.withColumn("_place", place).join(F.broadcast(starts), "_group")
    return numbered.withColumn(name, after + F.col("_start") + F.col("_place")).drop("_group", "_start", "_place")
