"""Date and time column builders.

Timestamps are zone-less (``TIMESTAMP_NTZ``).  Purchase times are stored in UTC;
their business date is the Sao Paulo calendar date, using the named zone so
historical offsets (daylight saving) are honoured.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import ColumnOrName, _col

LOCAL_ZONE = "America/Sao_Paulo"

# Portuguese weekday names, Monday first.
WEEKDAYS_PT = ["Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado", "Domingo"]


def ts_literal(value: str | dt.datetime | dt.date) -> Column:
    """A ``TIMESTAMP_NTZ`` literal (midnight for a date)."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(value).cast("timestamp_ntz")


def date_literal(value: str | dt.date) -> Column:
    if isinstance(value, dt.date):
        value = value.strftime("%Y-%m-%d")
    return F.lit(value).cast("date")


def months_back(as_of: str | dt.date, months: int) -> dt.date:
    """Calendar arithmetic on the driver for constant cut-offs (month ends clamp)."""
    d = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)[:10])
    y, m = divmod(d.year * 12 + (d.month - 1) - months, 12)
    m += 1
    last = [31, 29 if (y % 4 == 0 and (y % 100 != 0 or y % 400 == 0)) else 28, 31, 30, 31, 30,
            31, 31, 30, 31, 30, 31][m - 1]
    return dt.date(y, m, min(d.day, last))


def days_back(as_of: str | dt.date, days: int) -> dt.date:
    d = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)[:10])
    return d - dt.timedelta(days=days)


def local_date(ts: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Calendar date in ``zone`` of a zone-less timestamp stored as UTC."""
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(ts)))


def business_date(ts: ColumnOrName, seller: ColumnOrName) -> Column:
    """Local date for web-shop (null seller) and seller ``8000`` sales, else the stored date."""
    s = _col(seller)
    return F.when(s.isNull() | (s == "8000"), local_date(ts)).otherwise(F.to_date(_col(ts)))


def weekday_pt(d: ColumnOrName) -> Column:
    """Portuguese weekday name of a date."""
    names = F.array(*[F.lit(n) for n in WEEKDAYS_PT])
    return F.element_at(names, F.weekday(_col(d)) + 1)


def week_of_month(d: ColumnOrName) -> Column:
    return F.floor((F.dayofmonth(_col(d)) - 1) / 7).cast("int") + 1


def weekday_week_label(d: ColumnOrName) -> Column:
    """``Segunda_W2`` style label: weekday plus the 7-day block of the month."""
    return F.concat(weekday_pt(d), F.lit("_W"), week_of_month(d).cast("string"))


def br_date_text(ts: ColumnOrName) -> Column:
    """``dd/mm/yyyy`` text."""
    return F.date_format(_col(ts), "dd/MM/yyyy")


def month_label(ts: ColumnOrName) -> Column:
    """``MM/YYYY`` text."""
    return F.date_format(_col(ts), "MM/yyyy")


def is_answered(wrap_seconds: ColumnOrName) -> Column:
    """1 when the after-call wrap-up time is positive, else 0 (null included)."""
    return F.when(_col(wrap_seconds) > 0, F.lit(1)).otherwise(F.lit(0))


def days_since(c: ColumnOrName, as_of, formats: tuple[str, ...] = ("dd/MM/yyyy", "yyyy-MM-dd")) -> Column:
    """Whole days from a date text (first format that parses) to ``as_of``; 0 when nothing parses."""
    parsed = F.coalesce(*[F.try_to_timestamp(_col(c), F.lit(f)) for f in formats])
    return F.coalesce(F.datediff(date_literal(as_of), F.to_date(parsed)), F.lit(0))
