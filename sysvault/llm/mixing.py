"""Mix sources to target weights with hash thresholds.

Every source gets a word budget from its weight. Whole repeats of a source are
taken as often as they fit; the rest is filled with the documents whose id hash
lies below the source's threshold. The thresholds come from histograms of words
by source and hash bucket: the bucket in which a budget ends is cut into finer
buckets until it holds one document. Nothing is sorted, and a larger budget
always takes a superset of a smaller one, so reruns and extensions agree.

Defined results: a null or blank text has size 0 and adds nothing, a null source
is a source of its own, after all others. Rows that repeat an id hash alike and
are taken or left together.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

DIGIT = 12  # bits of the hash that one histogram resolves
BITS = 60


def count_words(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")), F.lit(0)).cast("long")


def budgets(sizes: list[int], weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> list[Fraction]:
    """Each source's budget: all words shared by the repeating weights, none above `most` times its size.

    What a capped source leaves is shared again by weight among the others.
    """
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    target = [Fraction(0)] * len(sizes)
    free, left = set(range(len(sizes))), Fraction(sum(sizes))
    while free:
        unit = left / sum(weight[i] for i in free)
        over = {i for i in free if unit * weight[i] > most * sizes[i]}
        for i in over or free:
            target[i] = Fraction(most * sizes[i]) if over else unit * weight[i]
        left -= sum(target[i] for i in over)
        free = free - over if over else set()
    return target


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: tuple[int, ...] = (1, 2, 3), most: int = 3
) -> DataFrame:
    """doc_id, size, source_size, target, taken for every row of docs.

    taken is the number of words the mix takes from the document: its size times
    its number of repeats. The driver holds one row per source.
    """
    spark = docs.sparkSession
    rows = materialize(
        docs.select(
            F.col(id_col).cast("long").alias("doc_id"),
            F.col(source_col).cast("string").alias("source"),
            count_words(F.col(text_col)).alias("size"),
            F.shiftrightunsigned(F.xxhash64(F.col(id_col).cast("long")), 64 - BITS).alias("hash"),
        ),
        "sizes",
    )
    totals = sorted(rows.groupBy("source").agg(F.sum("size").alias("size")).collect(), key=lambda r: (r["source"] is None, r["source"] or ""))
    plan = []
    for r, target in zip(totals, budgets([r["size"] for r in totals], weights, most)):
        repeats = int(target // r["size"]) if r["size"] else 0
        plan.append({"source": r["source"], "source_size": r["size"], "target": float(target), "repeats": repeats, "rest": float(target - repeats * r["size"]), "low": 0, "done": False})

    def table(entries: list[dict]) -> DataFrame:
        kinds = "source string, source_size long, target double, repeats int, rest double, low long, done boolean"
        frame = spark.createDataFrame([tuple(e.values()) for e in entries], kinds).withColumnRenamed("source", "of")
        return F.broadcast(frame) if len(entries) <= 100_000 else frame

    for shift in range(BITS - DIGIT, -1, -DIGIT):
        active = [e for e in plan if not e["done"]]
        if not active:
            break
        bucket = F.shiftrightunsigned("hash", shift)
        inside = F.shiftrightunsigned("hash", shift + DIGIT) == F.shiftrightunsigned("low", shift + DIGIT)
        counted = (
            rows.join(table(active), F.col("source").eqNullSafe(F.col("of")))
            .where(inside if shift + DIGIT < BITS else F.lit(True))
            .groupBy("of", "rest", bucket.alias("bucket"))
            .agg(F.sum("size").alias("words"), F.count("*").alias("docs"))
        )
        upto = F.sum("words").over(Window.partitionBy("of").orderBy("bucket"))
        ends = counted.withColumn("upto", upto).where((F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col("words") < F.col("rest")))
        found = {r["of"]: r for r in ends.collect()}
        for e in active:
            r = found.get(e["source"])
            if r is None:  # nothing left to take
                e["done"] = True
                continue
            before = r["upto"] - r["words"]
            e["low"] = r["bucket"] << shift
            e["rest"] -= before
            if r["docs"] == 1 or shift == 0:  # one document: take it if that comes nearer to the budget
                e["low"] += (1 << shift) if r["words"] - e["rest"] < e["rest"] else 0
                e["done"] = True
    return rows.join(table(plan), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * (F.col("repeats") + (F.col("hash") < F.col("low")).cast("int"))).alias("taken"),
    )
