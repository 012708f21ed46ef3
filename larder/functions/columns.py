"""Column expressions shared by the operators. All are JVM-side and codegen-friendly."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January first; reports accept them in any case.
MONTH_NAMES = ("january", "february", "march", "april", "may", "june", "july",
               "august", "september", "october", "november", "december")

_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def integer_key(col: Column | str, trim: bool = True) -> Column:
    """Text read as a 64-bit key when it is a base-10 integer (leading zeros allowed), else null."""
    c = F.col(col) if isinstance(col, str) else col
    if trim:
        c = F.regexp_replace(c, _OUTER_SPACE, "")
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("bigint"))


def blank(col: Column | str) -> Column:
    """True when text is null or only white space."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | ~c.rlike(r"(?U)\S")


def round_half_up(col: Column | str, scale: int, precision: int) -> Column:
    """Decimal rounding half away from zero (2.5 becomes 3), cast to ``decimal(precision, scale)``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, scale).cast(f"decimal({precision},{scale})")


def search_pattern(q: str) -> str:
    """A case-insensitive LIKE pattern matching ``q`` anywhere in the text.

    ``%`` and ``_`` in ``q`` keep their wildcard meaning; every other character, a backslash
    included, is literal.
    """
    return "%" + q.replace("\\", "\\\\") + "%"


def contains_text(col: Column | str, q: str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.ilike(search_pattern(q))


def month_number(month: str) -> int:
    name = month.strip().lower()
    if name not in MONTH_NAMES:
        raise ValueError(f"unknown month name: {month!r}")
    return MONTH_NAMES.index(name) + 1


def parse_day(text: str) -> dt.datetime:
    """A ``DD.MM.YYYY`` date as midnight of that day."""
    return dt.datetime.strptime(text.strip(), "%d.%m.%Y")


def ts_literal(value: dt.datetime) -> Column:
    """A timestamp without time zone, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
