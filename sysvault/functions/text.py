"""String helpers: line clean-up, file names and glob patterns."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"


def without_bom(line: Column) -> Column:
    """Drop one leading U+FEFF."""
    return F.when(line.startswith(BOM), F.substring(line, 2, 1 << 30)).otherwise(line)


def without_cr(line: Column) -> Column:
    """Drop one trailing CR."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def clean_line(line: Column) -> Column:
    """Drop one leading U+FEFF and one trailing CR from a raw line."""
    return without_cr(without_bom(line))


def basename(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(path, "/", -1)


def glob_to_regex(pattern: str) -> str:
    """Translate a file-name glob (`*` and `?`) into an anchored Java regex."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("(?s:.*)")
        elif ch == "?":
            out.append("(?s:.)")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + r"\z"


def without_archives(pattern: str) -> str:
    """A glob for the names that pattern takes, less those ending in `.gz`, so that archives are never opened.

    Globs can't negate a word, so the three ways of not ending in `.gz` are
    spelled out. Only patterns ending in `*` need it.
    """
    if not pattern.endswith("*"):
        return pattern
    stem = pattern[:-1]
    return "{" + ",".join([stem, f"{stem}z", f"{stem}gz", f"{stem}*[^z]", f"{stem}*[^g]z", f"{stem}*[^.]gz"]) + "}"


def takes_file(path: Column, pattern: str = "syslog_*") -> Column:
    """True when the file name matches the glob case-sensitively and is not a `.gz` archive."""
    name = basename(path)
    return name.rlike(glob_to_regex(pattern)) & ~name.endswith(".gz")


def file_day(path: Column) -> Column:
    """The collector day in a name `syslog_YYYY_MM_dd[...]`, else NULL."""
    m = F.regexp_extract(basename(path), r"^syslog_(\d{4})_(\d{2})_(\d{2})", 0)
    return F.when(m != "", F.try_to_date(F.substring(m, 8, 10), "yyyy_MM_dd"))


def file_year(path: Column, default: int = 2025) -> Column:
    """The year of a name `syslog_YYYY_MM_dd`, supplying RFC 3164 lines with a year."""
    name = basename(path)
    return F.when(name.rlike(r"^syslog_\d{4}_\d{2}_\d{2}"), F.substring(name, 8, 4).cast("int")).otherwise(F.lit(default))


def fold_case(c: Column) -> Column:
    """Case-insensitive comparison key for host and app names."""
    return F.lower(c)
