"""The warehouse store: day-partitioned messages and counts, and a list of what is current.

Layout under one root folder:

    facts/batch=B/day=D/     messages that batch B wrote, one folder per UTC day
    counts/batch=B/day=D/    daily counts of the days that batch B touched
    ledger/batch=B/          ledger rows that batch B added; loaded_in names the batch that loaded a file
    names/, rejected/        the five name dictionaries; rows of rejected files with the reasons
    commits/commit=B/        one file, written last: every (table, day, batch) folder that is current

A table is the union of its current folders. A batch writes new folders only, so it costs what
it adds: a one-day import writes one day of counts. What the newest commit does not list does
not exist for readers, whichever run wrote it: expired days, replaced counts and the output of
a run that stopped before its commit.

The store never deletes data of earlier runs. A run removes its own folders once they are out of the
last KEEP commits; `upkeep.unlisted_folders` names the others for the storage's own clean-up.
"""

from __future__ import annotations

import datetime as dt
import io
from dataclasses import dataclass, field, replace

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources import storage
from ..sources.tables import DIMENSIONS

FACT_COLUMNS = [
    "id", "id_file", "id_facility", "id_severity", "created_on", "id_host", "id_payload_type",
    "id_app", "pid", "msg_id", "msg", "line_no",
]
SCHEMAS = {
    "facts": "id bigint, id_file bigint, id_facility int, id_severity int, created_on timestamp_ntz, id_host int, "
    "id_payload_type int, id_app int, pid int, msg_id int, msg string, line_no bigint, day date, batch int",
    "counts": "id bigint, id_host int, id_app int, date date, msg_count bigint, day date, batch int",
    "ledger": "id bigint, file_hash string, is_complete boolean, inserted_on timestamp, completed_on timestamp, "
    "file_path string, loaded_in int, batch int",
    "names": "dimension string, id int, name string, batch int",
    "rejected": "file_path string, file_hash string, line_no bigint, facility string, severity string, "
    "created_on timestamp_ntz, host string, payload_type string, app string, pid int, msg_id int, msg string, "
    "reason string, batch int",
}
BY_DAY = {"facts", "counts"}
COMMIT_SCHEMA = "name string, day date, batch int, max_fact_id bigint, clean boolean"
COMMIT_TYPES = [pa.string(), pa.date32(), pa.int32(), pa.int64(), pa.bool_()]
KEEP = 2  # commits whose folders a run leaves in place, so that queries under way end in peace
PIECES = 32  # folders of a table without days, from which on they are merged into one

Part = tuple[dt.date | None, int]

VIEWS = {
    "v_syslog_msg": """
        SELECT f.created_on, facility.name AS facility, severity.name AS severity, host.name AS host,
               app.name AS app, f.pid, f.msg_id, f.msg, payload_type.name AS payload_type
        FROM parquet.`{root}/facts` f
        JOIN current c ON c.name = 'facts' AND c.day = f.day AND c.batch = f.batch
        JOIN names facility ON facility.dimension = 'facility' AND facility.id = f.id_facility
        JOIN names severity ON severity.dimension = 'severity' AND severity.id = f.id_severity
        JOIN names host ON host.dimension = 'host' AND host.id = f.id_host
        JOIN names payload_type ON payload_type.dimension = 'payload_type' AND payload_type.id = f.id_payload_type
        LEFT JOIN names app ON app.dimension = 'app' AND app.id = f.id_app""",
    "v_syslog_msg_stat": """
        SELECT s.id, host.name AS host, app.name AS app, s.date, s.msg_count
        FROM parquet.`{root}/counts` s
        JOIN current c ON c.name = 'counts' AND c.day = s.day AND c.batch = s.batch
        JOIN names host ON host.dimension = 'host' AND host.id = s.id_host
        LEFT JOIN names app ON app.dimension = 'app' AND app.id = s.id_app""",
}
CURRENT = """
    WITH current AS (
        SELECT name, day, batch FROM parquet.`{root}/commits`
        WHERE commit = (SELECT MAX(commit) FROM parquet.`{root}/commits`)
    ), names AS (
        SELECT n.dimension, n.id, n.name FROM parquet.`{root}/names` n JOIN current c ON c.name = 'names' AND c.batch = n.batch
    )"""


@dataclass(frozen=True)
class Snapshot:
    """What one commit lists: the current folders of each table, the largest fact id so far, and whether
    every message belongs to a finished file (clean)."""

    batch: int
    parts: dict[str, list[Part]] = field(default_factory=dict)
    max_fact_id: int = 0
    clean: bool = False

    def of(self, name: str) -> list[Part]:
        return self.parts.get(name, [])


class Warehouse:
    """A store rooted at one folder (any Hadoop file system path). One writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.own: set[int] = set()  # batch numbers that this run reserved
        self.history: list[Snapshot] = []  # commits of this run that are still in place
        self._read: dict[int, Snapshot] = {}

    # ----- commits
    def folder(self, name: str, part: Part) -> str:
        day, b = part
        return f"{self.root}/{name}/batch={b}" + (f"/day={day}" if day else "")

    def batches(self) -> list[int]:
        return sorted(int(n[7:]) for n in storage.children(self.spark, f"{self.root}/commits") if n.startswith("commit="))

    def committed(self) -> int | None:
        """The newest batch that committed: batches that stopped before have an empty commit folder."""
        for b in reversed(self.batches()):
            if b in self._read or any(n == "current.parquet" for n in storage.children(self.spark, f"{self.root}/commits/commit={b}")):
                return b
        return None

    def reserve(self) -> int:
        """A batch number never used before, reserved by creating its commit folder."""
        b = max(self.batches(), default=-1) + 1
        storage.mkdirs(self.spark, f"{self.root}/commits/commit={b}")
        self.own.add(b)
        return b

    def snapshot(self, b: int | None = None) -> Snapshot:
        """What the newest commit (or commit b) lists; a few rows per day, held by the driver."""
        b = self.committed() if b is None else b
        if b is None:
            raise RuntimeError(f"no committed batch under {self.root}")
        if b not in self._read:
            parts: dict[str, list[Part]] = {}
            rows = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/commits/commit={b}").collect()
            for r in rows:
                parts.setdefault(r["name"], []).append((r["day"], r["batch"]))
            self._read = {b: Snapshot(b, parts, rows[0]["max_fact_id"], rows[0]["clean"])}
        return self._read[b]

    def commit(self, b: int, parts: dict[str, list[Part]], prev: Snapshot | None = None, **changes) -> Snapshot:
        """Make batch b the newest commit: the given tables change to the given folders, the others stay.

        The commit is one file, so it is there as a whole or not at all. prev: the newest commit, if known.
        """
        prev = prev or (self.snapshot() if self.committed() is not None else Snapshot(b))
        new = replace(prev, batch=b, parts={**prev.parts, **parts}, **changes)
        rows = [(name, day, x, new.max_fact_id, new.clean) for name, ps in new.parts.items() for day, x in ps]
        table = pa.table([pa.array(c, t) for c, t in zip(zip(*rows), COMMIT_TYPES)], names=[c.split()[0] for c in COMMIT_SCHEMA.split(", ")])
        data = io.BytesIO()
        pq.write_table(table, data)
        storage.write_small(self.spark, f"{self.root}/commits/commit={b}/current.parquet", data.getvalue())
        self._read = {b: new}
        self.history.append(new)
        self._clean_up()
        return new

    def _clean_up(self) -> None:
        """Remove folders that this run wrote and that its last KEEP commits no longer list."""
        old, self.history = self.history[:-KEEP], self.history[-KEEP:]
        needed = {(name, p) for s in self.history for name, ps in s.parts.items() for p in ps}
        for s in old:
            for name, ps in s.parts.items():
                for p in ps:
                    if p[1] in self.own and (name, p) not in needed:
                        storage.remove_tree(self.spark, self.folder(name, p))
            storage.remove_tree(self.spark, f"{self.root}/commits/commit={s.batch}")

    # ----- reads
    def read(self, name: str, parts: list[Part]) -> DataFrame:
        """The rows in some folders of a table; other folders are neither listed nor opened."""
        if not parts:
            return self.spark.createDataFrame([], SCHEMAS[name])
        paths = [f"{self.root}/{name}/batch={b}" for b in sorted({b for _, b in parts})]
        rows = self.spark.read.schema(SCHEMAS[name]).option("basePath", f"{self.root}/{name}").parquet(*paths)
        return rows.where(parts_filter(parts)) if name in BY_DAY else rows

    def table(self, name: str, b: int | None = None, days: set | None = None) -> DataFrame:
        """A table as of the newest commit (or commit b), of some days only if days are given.

        Pending ledger rows last until the next batch that adds ledger rows.
        """
        parts = self.snapshot(b).of(name)
        rows = self.read(name, [p for p in parts if days is None or p[0] in days])
        if name == "ledger":
            rows = rows.where(F.col("is_complete") | (F.col("batch") == max(p[1] for p in parts)))
        return rows.drop("day", "batch")

    def dims(self, b: int | None = None) -> dict[str, DataFrame]:
        return split_names(self.table("names", b))

    def live_parts(self, b: int | None = None) -> list[Part]:
        """The (day, batch) folders that hold the current messages: at most days x batches, small."""
        return self.snapshot(b).of("facts")

    def live_days(self, b: int | None = None) -> list:
        return sorted({d for d, _ in self.live_parts(b)})

    def facts(self, b: int | None = None, parts: list[Part] | None = None) -> DataFrame:
        """Current messages with their day and batch."""
        return self.read("facts", self.live_parts(b) if parts is None else parts)

    def register_views(self) -> None:
        """The store's two user views, for SQL: v_syslog_msg (messages) and v_syslog_msg_stat (daily counts).

        Each query on them looks up the newest commit, so they stay current whoever imports.
        """
        for name, query in VIEWS.items():
            text = (CURRENT + query).format(root=self.root)
            self.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {text}")

    # ----- writes
    def write(self, name: str, b: int, rows: DataFrame) -> list[Part]:
        """Write rows as batch b of a table, columns they lack as NULL; the folders written."""
        folder = f"{self.root}/{name}/batch={b}"
        columns = [c.split() for c in SCHEMAS[name].split(", ") if c != "batch int"]
        out = rows.select(*[(F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in columns]).write
        if name not in BY_DAY:
            out.parquet(folder)
            return [(None, b)]
        out.partitionBy("day").parquet(folder)
        return [(dt.date.fromisoformat(d[4:]), b) for d in sorted(storage.children(self.spark, folder)) if d.startswith("day=")]

    def write_batches(self, name: str, rows: DataFrame) -> dict[int, list[Part]]:
        """Write rows of several reserved batches, told by their column batch, at once; each batch's folders."""
        columns = [c.split() for c in SCHEMAS[name].split(", ")]
        out = rows.select(*[(F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in columns])
        keys = ["batch", "day"] if name in BY_DAY else ["batch"]
        out = materialize(out, f"{name}-by-batch")
        found = [tuple(r) for r in out.select(*keys).distinct().collect()]
        out.repartition(self.spark.sparkContext.defaultParallelism, *keys).write.mode("append").partitionBy(*keys).parquet(f"{self.root}/{name}")
        parts: dict[int, list[Part]] = {}
        for b, *day in found:
            parts.setdefault(b, []).append((day[0] if day else None, b))
        return parts

    def extend(self, name: str, b: int, rows: DataFrame, stored: DataFrame | None = None) -> list[Part]:
        """Add rows to a table without days; many small folders are merged into one on the way.

        stored: the rows that stay, if not all of them do and the folders get merged.
        """
        old = self.snapshot().of(name)
        if len(old) >= PIECES:
            rows, old = (self.table(name) if stored is None else stored).unionByName(rows, allowMissingColumns=True), []
        return old + self.write(name, b, rows)

    def write_facts(self, b: int, facts: DataFrame) -> list[Part]:
        """Write messages as batch b, one folder per UTC day.

        Spark gathers each day and sizes the tasks by bytes: small days share a
        task, a busy day is split over several. The sort gives Parquet min/max
        statistics that skip row groups for host and time filters.
        """
        dated = facts.withColumn("day", F.to_date("created_on")).hint("rebalance", "day")
        return self.write("facts", b, dated.sortWithinPartitions("day", "id_host", "id_app", "created_on"))

    def write_counts(self, b: int, counts: DataFrame, replaced: set | None = None) -> list[Part]:
        """Write daily counts as batch b in place of those of the replaced days (of all days by default)."""
        kept = [] if replaced is None else [p for p in self.snapshot().of("counts") if p[0] not in replaced]
        dated = counts.withColumn("day", F.col("date"))  # many small folders, written by all cores
        return kept + self.write("counts", b, dated.repartition(self.spark.sparkContext.defaultParallelism, "day"))

    def without(self, parts: list[Part], keep) -> list[Part]:
        """The current message folders once rows are gone: keep(facts) gives the rows that stay.

        Only folders that lose a row are written again, under a new batch number.
        """
        facts = self.facts(parts=parts)
        count = F.count("*").alias("n")
        before = {(r["day"], r["batch"]): r["n"] for r in facts.groupBy("day", "batch").agg(count).collect()}
        after = {(r["day"], r["batch"]): r["n"] for r in keep(facts).groupBy("day", "batch").agg(count).collect()}
        changed = [p for p, n in before.items() if after.get(p, 0) < n]
        if not changed:
            return parts
        kept = sorted(set(parts) - set(changed))
        if not any(p in after for p in changed):
            return kept
        return kept + self.write_facts(self.reserve(), keep(self.facts(parts=changed)).drop("day", "batch"))

    # ----- working tables of a batch
    def work(self, b: int, name: str, rows: DataFrame) -> DataFrame:
        """Write a working table of batch b and read it back."""
        path = f"{self.root}/work/batch={b}/{name}"
        rows.write.parquet(path)
        return self.spark.read.parquet(path)

    def drop_work(self, b: int, *names: str) -> None:
        """Remove working tables that this run wrote for batch b."""
        for name in names:
            if b in self.own:
                storage.remove_tree(self.spark, f"{self.root}/work/batch={b}/{name}")

    # ----- new stores
    @classmethod
    def create(
        cls, spark: SparkSession, root: str, ledger: DataFrame, facts: DataFrame, counts: DataFrame,
        dims: dict[str, DataFrame], clean: bool = False,
    ) -> "Warehouse":
        """A new store whose batch 0 holds the given state.

        clean says every given fact row belongs to a complete ledger row; when
        False, the first import checks and clears rows of incomplete files.
        """
        wh = cls(spark, root)
        if wh.batches():
            raise RuntimeError(f"{root} already holds a store")
        b = wh.reserve()
        facts = facts.withColumn("line_no", F.lit(None).cast("bigint"))
        tables = {
            "facts": wh.write_facts(b, facts),
            "counts": wh.write_counts(b, counts),
            "ledger": wh.write("ledger", b, ledger),
            "names": wh.write("names", b, join_names(dims)),
        }
        for name in BY_DAY:
            if not tables[name]:  # the views need a file that shows the columns
                columns = [c for c in SCHEMAS[name].split(", ") if c not in ("day date", "batch int")]
                spark.createDataFrame([], ", ".join(columns)).write.parquet(wh.folder(name, (dt.date(1970, 1, 1), b)))
        top = facts.agg(F.max("id").alias("m")).first()["m"]
        wh.commit(b, tables, max_fact_id=top or 0, clean=clean)
        return wh

    @classmethod
    def empty(cls, spark: SparkSession, root: str) -> "Warehouse":
        """A new store with no messages, counts, names or ledger rows."""
        def e(name):
            return spark.createDataFrame([], SCHEMAS[name]).drop("day", "batch")

        dims = {d: spark.createDataFrame([], "id int, name string") for d in DIMENSIONS}
        return cls.create(spark, root, e("ledger"), e("facts"), e("counts"), dims, clean=True)


def parts_filter(parts: list[Part]) -> Column:
    """A predicate on the partition columns only, so the scan prunes the other folders.

    Days with the same set of batches share one `day IN (..) AND batch IN (..)`
    term, so the predicate stays short however many days are live.
    """
    by_day: dict = {}
    for d, b in parts:
        by_day.setdefault(d, set()).add(int(b))
    by_batches: dict = {}
    for d, bs in by_day.items():
        by_batches.setdefault(tuple(sorted(bs)), []).append(d)
    terms = []
    for bs, days in sorted(by_batches.items()):
        ds = ", ".join(f"DATE'{d.isoformat()}'" for d in sorted(days))
        terms.append(f"(day IN ({ds}) AND batch IN ({', '.join(map(str, bs))}))")
    return F.expr(" OR ".join(terms) or "false")


def join_names(dims: dict[str, DataFrame]) -> DataFrame:
    """The five dictionaries as one table (dimension, id, name)."""
    out = None
    for d, names in dims.items():
        rows = names.select(F.lit(d).alias("dimension"), F.col("id").cast("int").alias("id"), "name")
        out = rows if out is None else out.unionByName(rows)
    return out


def split_names(names: DataFrame) -> dict[str, DataFrame]:
    """The dictionaries (id, name) in a table (dimension, id, name)."""
    return {d: names.where(F.col("dimension") == d).select("id", "name") for d in DIMENSIONS}
