"""Strict parsing of invoice times and the minute key derived from them."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Invoice times are written month first with no zero padding except minutes,
# e.g. 3/14/2022 9:05.  The pattern is applied strictly: a real calendar date,
# hour 0-23 and minute 00-59, nothing before or after.
INVOICE_TIME_FORMAT = "M/d/yyyy H:mm"

# How many digits each letter run of a format stands for; one letter allows a leading zero.
_DIGITS = {"yyyy": r"\d{4}", "MM": r"\d{2}", "dd": r"\d{2}", "HH": r"\d{2}", "mm": r"\d{2}", "M": r"\d{1,2}", "d": r"\d{1,2}", "H": r"\d{1,2}"}

# English weekday names, Sunday first as numbered by dayofweek().
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

# Weekdays in report order, Monday first.
WEEK_ORDER = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _written_as(time_format: str) -> str:
    """The pattern of texts written in ``time_format``, built of years, months, days, hours and minutes."""
    parts = re.split("([A-Za-z]+)", time_format)
    if unknown := [p for p in parts[1::2] if p not in _DIGITS]:
        raise ValueError(f"{time_format!r} has parts that aren't supported: {', '.join(unknown)}")
    return "^" + "".join(_DIGITS[p] if i % 2 else re.escape(p) for i, p in enumerate(parts)) + r"\z"


def invoice_minute(text: Column, formats: Sequence[str] = (INVOICE_TIME_FORMAT,)) -> Column:
    """The zone-less minute of an invoice time, read by the first of ``formats`` that
    fits, or null when none gives a real calendar time.  The jobs run with a UTC
    session zone (see :mod:`starledger.session`), so the parsed instant and
    the zone-less minute read the same."""
    # The parser alone would accept further digits and signs.
    read = [F.try_to_timestamp(F.when(text.rlike(_written_as(f)), text), F.lit(f)) for f in formats]
    return F.coalesce(*read).cast("timestamp_ntz")


def minute_key(ts: Column) -> Column:
    """``yyyyMMddHHmm`` text of a minute."""
    return F.date_format(ts, "yyyyMMddHHmm")


def weekday_name(ts: Column) -> Column:
    """Full English weekday of a timestamp."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, F.dayofweek(ts))


def whole_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down."""
    return F.timestamp_diff("DAY", start, end).cast("bigint")
