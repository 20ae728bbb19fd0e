"""Signs of trouble across hosts: guessed passwords and hosts that fail together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REPEATED = r"^(?:message repeated ([0-9]+) times: \[ )?"
FAILED = REPEATED + r"Failed password for (?:invalid user )?([^ ]+) from [^ ]+ port "
ACCEPTED = r"^Accepted [^ ]+ for ([^ ]+) from ([^ ]+) port "
DAY_MICROS = 86_400_000_000
ERRORS = ["emerg", "alert", "crit", "err"]


def logins_after_failures(facts: DataFrame, host: DataFrame, least: int = 3) -> DataFrame:
    """SSH logins with at least so many failed passwords of the same user, on any host, in the 24 hours before.

    Rows are gathered by user and day, with the failures of the day before beside them. So an
    account that is attacked all the time spreads over as many tasks as there are days.
    """
    times = F.regexp_extract("msg", FAILED, 1)
    failed = facts.where(F.col("msg").rlike(FAILED)).select(
        "created_on", F.regexp_extract("msg", FAILED, 2).alias("user"),
        F.when(times == "", F.lit(1)).otherwise(times.try_cast("bigint")).alias("n"),
    )
    failed = failed.where("n > 0").withColumn("day", F.explode(F.array(F.to_date("created_on"), F.date_add(F.to_date("created_on"), 1))))
    logins = facts.where(F.col("msg").rlike(ACCEPTED)).select(
        "id", "created_on", "id_host", F.regexp_extract("msg", ACCEPTED, 1).alias("user"),
        F.regexp_extract("msg", ACCEPTED, 2).alias("address"), F.to_date("created_on").alias("day"),
    )
    events = logins.unionByName(failed, allowMissingColumns=True).withColumn("at", F.unix_micros(F.col("created_on").cast("timestamp")))
    before = Window.partitionBy("user", "day").orderBy("at").rangeBetween(-DAY_MICROS, -1)
    found = events.withColumn("failures", F.sum("n").over(before)).withColumn("last_failure", F.max(F.when(F.col("n") > 0, F.col("created_on"))).over(before))
    names = host.select(F.col("id").alias("id_host"), F.col("name").alias("host"))
    return found.where(F.col("id").isNotNull() & (F.col("failures") >= least)).join(names, "id_host", "left").select(
        "id", "created_on", "host", "user", "address", "failures", "last_failure"
    )


def hosts_failing_together(facts: DataFrame, host: DataFrame, severity: DataFrame, minutes: int = 10) -> DataFrame:
    """Pairs of hosts that logged errors in the same time slots, and how much more often than chance (lift)."""
    slot = F.floor(F.unix_seconds(F.col("created_on").cast("timestamp")) / (60 * minutes)).alias("slot")
    known = host.select(F.col("id").alias("id_host"), F.col("name").alias("host"))
    bad = severity.where(F.col("name").isin(ERRORS)).select(F.col("id").alias("id_severity"))
    slots = facts.join(bad, "id_severity", "left_semi").select(slot, "id_host").distinct().join(known, "id_host")
    own = slots.groupBy("id_host").agg(F.count("*").alias("slots"))
    a, b = (slots.select("slot", F.col("id_host").alias(f"id_{x}"), F.col("host").alias(f"host_{x}")) for x in "ab")
    pairs = a.join(b, "slot").where("id_a < id_b").groupBy("id_a", "id_b", "host_a", "host_b").agg(F.count("*").alias("together"))
    for x in "ab":
        pairs = pairs.join(own.select(F.col("id_host").alias(f"id_{x}"), F.col("slots").alias(f"slots_{x}")), f"id_{x}")
    every = facts.select(slot).distinct().agg(F.count("*")).scalar()
    lift = F.col("together") * every / (F.col("slots_a") * F.col("slots_b"))
    return pairs.select("id_a", "id_b", "host_a", "host_b", "together", "slots_a", "slots_b", lift.cast("double").alias("lift"))
