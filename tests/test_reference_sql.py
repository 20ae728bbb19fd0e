"""Jobs against their reference SQL, run by DuckDB over the same tables."""

import os

import duckdb
import pytest

from sysvault.sources.tables import Tables
from sysvault.plans.reference_sql import ORACLE_SQL
from sysvault.plans import jobs

from .compare import assert_same, sort_rows, spark_rows

TABLES = ["log_lines", "log_files", "import_ledger", "msg_fact", "msg_daily",
          "dim_host", "dim_app", "dim_facility", "dim_severity", "dim_payload_type"]


def job(name):
    return getattr(jobs, f"{name}_job", None) or getattr(jobs, name)


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    cols, expected = duck(folder, ORACLE_SQL[name])
    actual = job(name)(spark, folder)
    assert sorted(actual.columns) == sorted(cols)
    if name == "merge_counts":  # new keys may get any ids, as long as they are unique
        ids, old = {r["id"]: r["date"] for r in actual.collect()}, Tables(spark, folder).msg_daily
        assert len(ids) == len(expected)
        assert actual.join(old, ["id", "date", "id_host"], "left_semi").count() == old.count()
        at = cols.index("id")
        cols, expected = cols[:at] + cols[at + 1 :], [r[:at] + r[at + 1 :] for r in expected]
    assert_same(spark_rows(actual, cols), sort_rows(expected))
