"""Lenient integer parsing of PROCID and MSGID header text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional blanks, optional sign, ASCII digits, optional blanks.
INT_TEXT = r"^[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*\z"


def lenient_int(text: Column) -> Column:
    """The 32-bit integer value of the text; NULL when it is not a plain integer or overflows."""
    # Text that is no number never reaches the cast, which would raise and catch an exception for each.
    return F.when(text.rlike(INT_TEXT), text).try_cast("int")
