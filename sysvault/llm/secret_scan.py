"""Secret scan with multipart credential linking, in native DataFrame functions.

Some secrets show by themselves: a named assignment of a long value, an access
key id, a long hexadecimal string. Others are weak alone: an account name, a short
password, a host. These are reported only where complementary parts stand together.
Weak parts of a text are put in order, each looks up the nearest identifier and the
nearest secret before and after it, and it counts when both lie within its scope.
That is an interval join by windows, so a text full of assignments makes no pairs.

Positions count code points and ends are exclusive. Defined results: null and empty
texts hold nothing; rows that repeat an id are scanned one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
BASE = ("assign", "access", "hex")
#: Names of secret keys, unless the value is an access key id, which is no secret.
SECRET_KEY = r"""(?:secret[_-]?(?:access[_-]?)?key|access[_-]?key)(?!["']?\x20*[:=]\x20*["']?(?-i:AKIA[A-Z0-9]{12}))"""
#: Parts that say little alone: who, with what, where.
WEAK = {
    "identifier": r"""(?<![A-Za-z])(?i:(?:access|account|client|tenant|user)[_-]?(?:key[_-]?)?(?:id|name))["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""",
    "credential": rf"""(?<![A-Za-z])(?i:pass(?:word|wd|phrase)?|pwd|secret|{SECRET_KEY}|auth[_-]?key|private[_-]?key)["']?\x20*[:=]\x20*["']?[^\s"']{{4,}}""",
    "endpoint": r"""(?:(?i:https?|ftp|jdbc:[a-z]+|mongodb|redis|amqp)://[^\s"'<>]{4,}|(?<![A-Za-z])(?i:host|hostname|endpoint|server)["']?\x20*[:=]\x20*["']?[A-Za-z0-9.-]{4,})""",
}
SCOPE = 400  # characters between the parts of one credential


def _matches(text: Column, kind: str, rank: int, pattern: str, least: int = 0) -> Column:
    """All leftmost matches of one kind: the gap before each, its length, and whether its value has `least` characters."""
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(1 if least else 0))
    return F.transform(
        F.arrays_zip(found.alias("m"), F.slice(gaps, 1, F.size(found)).alias("g"), values.alias("v")),
        lambda x, i: F.struct(
            F.lit(kind).alias("kind"), F.lit(rank).alias("rank"), i.alias("i"), F.length(x["g"]).alias("gap"), F.length(x["m"]).alias("long"), (F.length(x["v"]) >= least).alias("counts")
        ),
    )


def _linked(scope: int) -> Column:
    """Whether a weak part has the parts that complete it within scope, before or after it in its text."""
    # Both ways look back over the rows so far, which takes linear time. A frame up to the end would not.
    earlier = Window.partitionBy("row").orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("rank")).rowsBetween(Window.unboundedPreceding, -1)

    def near(kinds: tuple[str, ...]) -> Column:
        ends, starts = F.when(F.col("kind").isin(*kinds), F.col("end")), F.when(F.col("kind").isin(*kinds), F.col("start"))
        before = F.last(ends, ignorenulls=True).over(earlier)
        after = F.last(starts, ignorenulls=True).over(later)
        return F.coalesce(F.col("start") - before <= scope, F.lit(False)) | F.coalesce(after - F.col("end") <= scope, F.lit(False))

    identifier, secret = near(("access", "identifier")), near(("assign", "credential"))
    return (
        F.when(F.col("kind") == "identifier", secret)
        .when(F.col("kind") == "credential", identifier)
        .when(F.col("kind") == "endpoint", identifier & secret)
        .otherwise(F.lit(True))
    )


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """doc_id, n_assign, n_access, n_hex, base (those spans), spans (linked weak parts too) for every row of docs.

    Spans read kind:start:end, comma-joined by start, then kind.
    """
    text = F.col("text")
    named = F.contains(text, F.lit("=")) | F.contains(text, F.lit(":"))  # every named part has one of them
    none = F.array().cast("array<struct<kind:string,rank:int,i:int,gap:int,long:int,counts:boolean>>")
    found = F.concat(
        F.when(named & text.rlike(ASSIGN), _matches(text, "assign", 0, ASSIGN, 8)).otherwise(none),
        F.when(F.contains(text, F.lit("AKIA")), _matches(text, "access", 1, ACCESS)).otherwise(none),
        F.when(text.rlike(HEX), _matches(text, "hex", 2, HEX)).otherwise(none),
        *(F.when(named & text.rlike(p), _matches(text, k, i, p)).otherwise(none) for i, (k, p) in enumerate(WEAK.items(), 3)),
    )
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # A text without any part keeps one row of nulls, so that it is in the result.
    numbered = rows.select("doc_id", F.monotonically_increasing_id().alias("row"), found.alias("found"))
    parts = numbered.select("doc_id", "row", F.explode_outer("found").alias("p")).select("doc_id", "row", "p.*").repartition("row")
    end = F.sum(F.col("gap") + F.col("long")).over(Window.partitionBy("row", "kind").orderBy("i"))
    placed = parts.withColumn("end", end).withColumn("start", F.col("end") - F.col("long"))
    linked = placed.withColumn("kind", F.when(F.col("counts"), F.col("kind"))).withColumn("kind", F.when(_linked(scope), F.col("kind")))
    is_base = F.col("kind").isin(*BASE)
    span = F.struct("start", "rank", F.concat_ws(":", "kind", F.col("start").cast("string"), F.col("end").cast("string")).alias("span"))
    joined = lambda wanted: F.array_join(F.transform(F.array_sort(F.collect_list(F.when(wanted, span))), lambda x: x["span"]), ",")
    return (
        linked.groupBy("row", "doc_id")
        .agg(*(F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in BASE), joined(is_base).alias("base"), joined(F.col("kind").isNotNull()).alias("spans"))
        .drop("row")
    )
