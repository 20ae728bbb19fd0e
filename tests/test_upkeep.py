"""Single import steps on a stored warehouse: each test reads the store back."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sysvault.operators.double_loads import common_divisor, surplus_rows

from sysvault.plans.jobs import OPTIONS
from sysvault.plans.warehouse import Warehouse
from sysvault.session import fresh_dir
from sysvault.sources.tables import Tables


@pytest.fixture()
def store(spark, small):
    t = Tables(spark, small)
    root = fresh_dir(spark, "test-store")
    Warehouse.create(spark, root, t.import_ledger, t.msg_fact, t.msg_daily, t.dims())
    return t, Warehouse(spark, root)


def test_common_divisor(spark):
    fibonacci = [2971215073, 4807526976]  # neighbours need the most steps of Euclid's algorithm
    cases = [[6], [4, 6], [12, 18, 30], [1, 9], [7, 7], [1 << 40, 3 << 39], fibonacci]
    rows = spark.createDataFrame([(c,) for c in cases], "ks array<bigint>").select("ks", common_divisor(F.col("ks")).alias("d"))
    assert [r["d"] for r in rows.collect()] == [math.gcd(*c) for c in cases]


def test_double_loads_keep_lines_that_repeat(spark):
    """File 1: loaded three times, one of its lines written twice. 2: one line only. 3: loaded once. 4: twice, with nulls."""
    lines = {1: ["a", "a", "b"] * 3, 2: ["a"] * 4, 3: ["a", "a", "b"], 4: [None, "c"] * 2}
    rows = [(f, m) for f, ms in lines.items() for m in ms]
    facts = spark.createDataFrame([(i, f, m) for i, (f, m) in enumerate(rows)], "id bigint, id_file bigint, msg string")
    facts = facts.selectExpr("*", "timestamp_ntz'2024-11-05 10:00' created_on", "date'2024-11-05' day", "1 id_host", "cast(null as int) id_app")
    gone = surplus_rows(facts).collect()
    assert {(r["id_file"], r["loads"]) for r in gone} == {(1, 3), (4, 2)}
    left = Counter(x for i, x in enumerate(rows) if i not in {r["id"] for r in gone})
    assert left == Counter({(1, "a"): 2, (1, "b"): 1, (2, "a"): 4, (3, "a"): 2, (3, "b"): 1, (4, None): 1, (4, "c"): 1})
    assert {r["id"] for r in gone if r["id_file"] == 1} == {3, 4, 5, 6, 7, 8}
    assert surplus_rows(facts.limit(0)).count() == 0
