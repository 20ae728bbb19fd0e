"""A plain Python model of the stored warehouse and its imports, for comparison with the Spark jobs."""

import datetime as dt
import hashlib
import os
from collections import Counter
from dataclasses import dataclass, field

import pyarrow.parquet as pq

from . import model

LIMITS = {"host": 255, "app": 255, "msg": 8096}


def rows_of(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def reason(row):
    if row["host"] is None:
        return "no_host"
    return next((f"long_{c}" for c, n in LIMITS.items() if row[c] is not None and len(row[c]) > n), None)


def oldest_kept(days, keep):
    days = sorted(set(days), reverse=True)
    return days[:keep][-1] if days else None


def taken(path):
    return path.rsplit("/", 1)[-1].startswith("syslog_") and not path.endswith(".gz")


@dataclass
class Import:
    chosen: dict = field(default_factory=dict)  # path -> fingerprint
    staged: list = field(default_factory=list)  # rows of the chosen files before validation
    rejected: set = field(default_factory=set)
    cutoff: dt.date | None = None
    added: list = field(default_factory=list)


class StoreModel:
    """The stored tables of a folder; facts as (day, host, row), counts per (day, host, app)."""

    def __init__(self, folder, exclude=("NAS01", "cron")):
        self.exclude = exclude
        self.lines = {}
        for r in rows_of(folder, "log_lines"):
            self.lines.setdefault(r["file_path"], []).append((r["line_no"], r["line"]))
        self.sizes = {r["file_path"]: r["size_bytes"] for r in rows_of(folder, "log_files")}
        ledger = rows_of(folder, "import_ledger")
        self.all_paths = {r["file_path"].lower() for r in ledger}
        self.done = {r["file_hash"]: r for r in ledger if r["is_complete"]}
        names = {d: {r["id"]: r["name"] for r in rows_of(folder, f"dim_{d}")} for d in ("host", "app")}
        self.every_fact = [(r["day"], names["host"].get(r["id_host"]), r) for r in rows_of(folder, "msg_fact")]
        ids = {r["id"] for r in self.done.values()}
        self.facts = [f for f in self.every_fact if f[2]["id_file"] in ids]
        self.counts = Counter()
        for r in rows_of(folder, "msg_daily"):
            self.counts[r["date"], names["host"].get(r["id_host"]), names["app"].get(r["id_app"])] += r["msg_count"]

    def fingerprint(self, path):
        data = b"".join(line.encode() + b"\n" for _, line in sorted(self.lines.get(path, [])))
        return hashlib.sha1(data[:32768]).hexdigest()

    def run(self, files=None, max_days=90):
        """Import the listed files that are new, as one batch."""
        out = Import()
        known = {r["file_path"].lower() for r in self.done.values()}
        for path in sorted(self.sizes if files is None else files, key=str.encode):
            if not taken(path) or not self.sizes[path] or path.lower() in known:
                continue
            sha = self.fingerprint(path)
            if sha not in self.done and sha not in out.chosen.values():
                out.chosen[path] = sha
        lines = [(p, n, x) for p in out.chosen for n, x in self.lines.get(p, [])]
        out.staged = [r for r in model.staged(lines, self.exclude) if r["rule"] != "rejected"]
        out.rejected = {r["file_path"] for r in out.staged if reason(r)}
        self.load(out, [r for r in out.staged if r["file_path"] not in out.rejected], max_days)
        return out

    def load(self, out, rows, max_days):
        days = [d for d, *_ in self.facts] + [r["created_on"].date() for r in rows]
        out.cutoff = oldest_kept(days, max_days)
        out.added = [r for r in rows if r["created_on"].date() >= out.cutoff]
        self.facts = [f for f in self.facts if f[0] >= out.cutoff]
        for r in out.added:
            day = r["created_on"].date()
            self.facts.append((day, r["host"], r))
            self.counts[day, r["host"], r["app"]] += 1
            path = r["file_path"]
            self.done[out.chosen[path]] = {"file_path": path, "id": None}
