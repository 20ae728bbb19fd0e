"""Syslog PRI decoding: facility = PRI div 8, severity = PRI mod 8."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Facility names for codes 0-23, in code order.
FACILITY_NAMES = [
    "kern", "user", "mail", "daemon", "auth", "syslog", "lpr", "news",
    "uucp", "cron", "authpriv", "ftp", "ntp", "audit", "alert", "clock",
    "local0", "local1", "local2", "local3", "local4", "local5", "local6", "local7",
]

# Severity names for codes 0-7, in code order.
SEVERITY_NAMES = ["emerg", "alert", "crit", "err", "warning", "notice", "info", "debug"]

# Payload type labels of parsed lines.
PAYLOAD_TYPES = ["rfc5424", "rfc3164", "unknown"]

MAX_PRI = 191


def _lookup(names: list[str], idx: Column) -> Column:
    arr = F.array(*[F.lit(n) for n in names])
    return F.try_element_at(arr, (idx + 1).cast("int"))


def facility_name(pri: Column) -> Column:
    """Facility name of a PRI value, NULL above 191."""
    return F.when((pri >= 0) & (pri <= MAX_PRI), _lookup(FACILITY_NAMES, F.floor(pri / 8)))


def severity_name(pri: Column) -> Column:
    """Severity name of a PRI value, NULL above 191."""
    return F.when((pri >= 0) & (pri <= MAX_PRI), _lookup(SEVERITY_NAMES, pri % 8))
