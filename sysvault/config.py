"""Import options, mirroring the loader's user-facing settings."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class ImportOptions:
    """Settings of one import.

    pattern: file-name glob of collector files (case-sensitive; `.gz` archives never match).
    exclude: host or app names to drop, compared ignoring case.
    max_days: how many distinct UTC days of messages the fact table keeps.
    prefix_bytes: how many leading bytes identify a file (None hashes whole files).
    now: ledger time stamp; None means the current time.
    recent: how many of the newest imports are looked through before the whole ledger (None: none).
    default_year: year for RFC 3164 lines of files whose name carries none.
    """

    pattern: str = "syslog_*"
    exclude: frozenset[str] = field(default_factory=frozenset)
    max_days: int = 90
    prefix_bytes: int | None = 32768
    now: dt.datetime | None = None
    recent: int | None = None
    default_year: int = 2025

    def __post_init__(self):
        if not self.pattern or self.pattern.endswith(".gz"):
            raise ValueError("pattern must be non-empty and must not end in .gz")
        if self.max_days < 1:
            raise ValueError("max_days must be at least 1")
        object.__setattr__(self, "exclude", frozenset(self.exclude))

    def stamp(self) -> dt.datetime:
        return self.now or dt.datetime.now(dt.timezone.utc)
