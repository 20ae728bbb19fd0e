"""Messages that are stored more than once because one batch loaded their file's content repeatedly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EUCLID_STEPS = 92  # Euclid's algorithm ends within so many steps for any two 64-bit numbers


def common_divisor(numbers: Column) -> Column:
    """The greatest common divisor of an array of positive whole numbers."""

    def step(pair: Column, _: Column) -> Column:
        a, b = pair["a"], pair["b"]
        return F.when(b == 0, pair).otherwise(F.struct(b.alias("a"), F.try_mod(a, b).alias("b")))

    def both(a: Column, b: Column) -> Column:
        steps = F.sequence(F.lit(1), F.lit(EUCLID_STEPS))
        return F.aggregate(steps, F.struct(a.alias("a"), b.alias("b")), step, lambda pair: pair["a"])

    return F.aggregate(numbers, F.lit(0).cast("bigint"), both)


def times_loaded(counts: DataFrame) -> DataFrame:
    """(id_file, loads, contents) from the row count k of each content of a file.

    Loading a file n times multiplies each of its counts by n, so loads is their greatest common
    divisor. Equal counts are merged first; a file of N rows has at most sqrt(2 N) different ones.
    """
    each = counts.groupBy("id_file", "k").agg(F.count("*").alias("_contents"))
    files = each.groupBy("id_file").agg(F.collect_list("k").alias("_ks"), F.sum("_contents").alias("contents"))
    return files.select("id_file", common_divisor(F.col("_ks")).alias("loads"), "contents")


def surplus_rows(facts: DataFrame) -> DataFrame:
    """The rows (id, id_file, day, created_on, id_host, id_app, loads) that repeated loads of a file added.

    A row's content is all its columns except id; nulls equal nulls. Of a file loaded n times, the
    k / n rows with the smallest ids stay of k equal ones, so lines that the file repeats stay repeated.
    A file with one content only is left alone: it may be one line that was logged several times.

    Most files were loaded once, and the counts of 64-bit hashes of the contents already show that:
    contents that share a hash can only add divisors, never hide one. Whole rows are compared in the other files only.
    """
    content = [c for c in facts.columns if c != "id"]
    hashed = facts.select("id_file", F.xxhash64(*content).alias("_hash")).groupBy("id_file", "_hash").agg(F.count("*").alias("k"))
    suspects = times_loaded(hashed).where("loads > 1").select("id_file")
    rows = facts.join(suspects, "id_file", "left_semi")
    files = times_loaded(rows.groupBy(*content).agg(F.count("*").alias("k"))).where("loads > 1 and contents > 1")
    same = Window.partitionBy(*content)
    placed = rows.withColumn("_place", F.row_number().over(same.orderBy("id"))).withColumn("_k", F.count("*").over(same))
    surplus = placed.join(files, "id_file").where(F.col("_place") * F.col("loads") > F.col("_k"))
    return surplus.select("id", "id_file", "day", "created_on", "id_host", "id_app", "loads")
