"""From raw lines to clean, year-repaired, validated UTC rows.

Lines are parsed in one narrow projection, which also drops excluded and untimed
lines. One hash exchange on file_path then serves the year repair and the
per-file validation window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ImportOptions
from ..operators.clean import coerce_ids, excluded, flag_files, to_utc, where_once
from ..operators.parse import parse_messages
from ..operators.year_repair import repair_year
from ..session import spread

STAGED_COLUMNS = [
    "file_path", "line_no", "facility", "severity", "created_on", "host",
    "payload_type", "app", "pid", "msg_id", "msg",
]


def timed_rows(lines: DataFrame, options: ImportOptions, files: DataFrame | None = None) -> DataFrame:
    """Parsed rows that survive exclusions and carry a timestamp, ids coerced.

    files (file_path): the only files to parse, all by default. The list is broadcast, one row per file.
    """
    lines = spread(lines)
    if files is not None:
        lines = lines.join(F.broadcast(files.select("file_path")), "file_path", "left_semi")
    parsed = coerce_ids(parse_messages(lines, options.default_year))
    return where_once(parsed, ~excluded(options.exclude) & F.col("local_ts").isNotNull()).select(
        "file_path", "line_no", "facility", "severity", "local_ts", "offset_min",
        "host", "app", "pid", "msg_id", "msg", "payload_type",
    )


def repaired_rows(lines: DataFrame, options: ImportOptions, files: DataFrame | None = None) -> DataFrame:
    """Timed rows after year repair and UTC conversion, with reason and file_rejected flags.

    Rows whose repaired date does not exist have rule 'rejected' and NULL created_on.
    """
    return to_utc(repair_year(flag_files(timed_rows(lines, options, files))))


def batch_rows(lines: DataFrame, options: ImportOptions) -> DataFrame:
    """The rows an import would load before retention: valid files only, impossible dates dropped."""
    r = repaired_rows(lines, options)
    return r.where(~F.col("file_rejected") & (F.col("rule") != "rejected")).select(*STAGED_COLUMNS)


def staged_rows(lines: DataFrame, options: ImportOptions) -> DataFrame:
    """Clean staging rows before validation (impossible dates dropped)."""
    r = repaired_rows(lines, options)
    return r.where(F.col("rule") != "rejected").select(*STAGED_COLUMNS)
