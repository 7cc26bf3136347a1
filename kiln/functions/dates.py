"""Date helpers: calendar-month labels, month indices and bound validation."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_RE = re.compile(r"^\d{4}-\d{1,2}-\d{1,2}$")
_MONTH_RE = re.compile(r"^(\d{4})-(\d{1,2})$")


def month_label(year: Column, month: Column) -> Column:
    """'YYYY-MM' with a zero-padded month."""
    return F.format_string("%d-%02d", year, month)


def month_index(date: Column) -> Column:
    """Months since year 0: year * 12 + month - 1, for month arithmetic as integers."""
    return F.year(date) * 12 + F.month(date) - 1


def month_end(index: Column) -> Column:
    """Last calendar day of the month with the given :func:`month_index`."""
    return F.last_day(F.make_date(F.floor(index / 12).cast("int"),
                                  (index % 12 + 1).cast("int"), F.lit(1)))


def parse_date(text: str | None, what: str) -> dt.date | None:
    """Parse a bound given as 'YYYY-M-D'; None stays None, anything else is rejected."""
    if text is None:
        return None
    if isinstance(text, dt.date):
        return text
    if not isinstance(text, str) or not _DATE_RE.match(text.strip()):
        raise ValueError(f"{what}: malformed date {text!r}, expected YYYY-MM-DD")
    y, m, d = (int(p) for p in text.strip().split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError as exc:
        raise ValueError(f"{what}: impossible date {text!r}") from exc


def validate_range(start: str | None, end: str | None) -> tuple[dt.date | None, dt.date | None]:
    """Both bounds parsed; a start after the end is rejected before any work."""
    s, e = parse_date(start, "start"), parse_date(end, "end")
    if s is not None and e is not None and s > e:
        raise ValueError(f"start {s} is after end {e}")
    return s, e


def parse_month(text: str, what: str) -> int:
    """'YYYY-MM' to a month index (year * 12 + month - 1)."""
    m = _MONTH_RE.match(text.strip()) if isinstance(text, str) else None
    if not m or not 1 <= int(m.group(2)) <= 12:
        raise ValueError(f"{what}: malformed month {text!r}, expected YYYY-MM")
    return int(m.group(1)) * 12 + int(m.group(2)) - 1
