"""Date and time expressions for export text (all JVM-side, no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from orderwright.schemas import EXPORT_TIME_FORMAT, LONG_DATE_FORMAT

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_export_time(c: ColumnOrName, fmt: str = EXPORT_TIME_FORMAT) -> Column:
    """Parse export time text such as ``05 Mar 2021 07:08``; text that does not fit gives null."""
    return F.try_to_timestamp(_col(c), F.lit(fmt))


# Day of one or two digits, a capitalised full month name, a four-digit year.
_LONG_DATE_SHAPE = r"^[0-9]{1,2} [A-Z][a-z]+ [0-9]{4}$"


def parse_long_date(c: ColumnOrName) -> Column:
    """Parse a long date such as ``5 March 2021`` to midnight of that day; other text gives null."""
    text = _col(c)
    parsed = F.try_to_timestamp(text, F.lit(LONG_DATE_FORMAT))
    return F.when(text.rlike(_LONG_DATE_SHAPE), parsed)


def date_key(c: ColumnOrName) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(c))


def format_month(c: ColumnOrName) -> Column:
    """``yyyy-MM`` text of a timestamp."""
    return F.date_format(_col(c), "yyyy-MM")


def month_plus_year(c: ColumnOrName) -> Column:
    """Decimal text of month number plus year number, so Feb 2021 and Jan 2022 both give '2023'."""
    ts = _col(c)
    return (F.month(ts) + F.year(ts)).cast("string")


def hours_between(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Fractional hours from ``earlier`` to ``later`` (negative when ``later`` comes first)."""
    seconds = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return seconds.cast("double") / F.lit(3_600_000_000.0)


def case_flag(cond: Column) -> Column:
    """1 where ``cond`` holds, else 0 (an unknown condition counts as 0)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))
