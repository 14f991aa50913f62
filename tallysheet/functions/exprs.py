"""Column expressions of the attendance and billing rules.

Each function returns a Spark ``Column`` made only of built-in functions, so
it stays inside whole-stage code generation wherever it is used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "personnel_no",
    "personnel_no_legacy",
    "strip_first_hyphen",
    "half_hour_hours",
    "hours_text",
    "job_code_outbound",
    "job_code_inbound",
    "clean_unit_name",
    "clean_worker_name",
    "blank",
    "pay_period_start",
    "pay_period_end",
    "month_period_start",
    "month_period_end",
    "day_column",
    "GRID_DAYS",
    "hhmm",
    "minute_of_day",
    "round_hours",
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def personnel_no(user_id) -> Column:
    """ERP personnel number: a hyphen before the first digit (``WK0001`` to ``WK-0001``).

    An all-digit id gains a leading hyphen; an id without a digit is unchanged.
    """
    return F.regexp_replace(_col(user_id), r"^(\D*)(\d)", "$1-$2")


def personnel_no_legacy(user_id) -> Column:
    """Older feed convention: a hyphen at the first letter directly followed by a digit."""
    return F.regexp_replace(_col(user_id), r"(?s)^(.*?[a-zA-Z])(\d)", "$1-$2")


def strip_first_hyphen(personnel) -> Column:
    """Back from a personnel number to a source id: the first hyphen removed."""
    return F.regexp_replace(_col(personnel), r"^([^-]*)-", "$1")


def half_hour_hours(minutes, scale: int = 10) -> Column:
    """Minutes to hours rounded to the nearest half hour; 15 and 45 round up.

    ``floor((m + 15) / 30) / 2``, computed on integers and returned as a decimal.
    """
    halves = F.floor((_col(minutes) + F.lit(15)) / F.lit(30))
    return (halves.cast(f"decimal({scale + 2},0)") / F.lit(2)).cast(f"decimal({scale},1)")


def hours_text(hours) -> Column:
    """A decimal of hours with one decimal place, as ``8.5`` or ``0.0``."""
    return _col(hours).cast("decimal(10,1)").cast("string")


def job_code_outbound(job_code) -> Column:
    """Job codes of four or more hyphen parts, as the ERP spells them.

    The first three parts, then the fourth with one ``0`` added in front; later
    parts are dropped.  Other codes and nulls are unchanged.
    """
    parts = F.split(_col(job_code), "-", -1)
    four = F.concat_ws(
        "-", parts.getItem(0), parts.getItem(1), parts.getItem(2),
        F.concat(F.lit("0"), parts.getItem(3)),
    )
    return F.when(F.size(parts) >= 4, four).otherwise(_col(job_code))


def job_code_inbound(job_code) -> Column:
    """Job codes of four or more hyphen parts, as the attendance system spells them.

    The fourth part loses its leading zeros but keeps at least one digit;
    later parts are dropped.
    """
    parts = F.split(_col(job_code), "-", -1)
    fourth = F.regexp_replace(parts.getItem(3), r"^0+(\d)", "$1")
    four = F.concat_ws("-", parts.getItem(0), parts.getItem(1), parts.getItem(2), fourth)
    return F.when(F.size(parts) >= 4, four).otherwise(_col(job_code))


def clean_unit_name(name, max_len: int) -> Column:
    """Names of jobs and units: keep letters, digits, space and ``-_.()[]``, cut, trim."""
    kept = F.regexp_replace(_col(name), r"[^A-Za-z0-9\-_.()\[\] ]", "")
    return F.trim(F.substring(kept, 1, max_len))


def clean_worker_name(name, max_len: int = 45) -> Column:
    """Worker names: cut to 45 first, keep letters and spaces, squeeze spaces, trim."""
    cut = F.substring(_col(name), 1, max_len)
    letters = F.regexp_replace(cut, r"[^a-zA-Z ]+", "")
    return F.trim(F.regexp_replace(letters, r"\s+", " "))


def blank(c) -> Column:
    """True for null, empty or all-space text."""
    return _col(c).isNull() | (F.trim(_col(c)) == F.lit(""))


def pay_period_start(day) -> Column:
    """Start of the 26th-to-25th pay period holding ``day``: its 26th."""
    d = _col(day)
    this_26 = F.date_add(F.trunc(d, "month"), 25)
    prev_26 = F.date_add(F.add_months(F.trunc(d, "month"), -1), 25)
    return F.when(F.dayofmonth(d) >= 26, this_26).otherwise(prev_26)


def pay_period_end(start) -> Column:
    """End of the 26th-to-25th pay period starting on ``start``: the next 25th."""
    return F.date_add(F.add_months(_col(start), 1), -1)


def month_period_start(day) -> Column:
    return F.trunc(_col(day), "month")


def month_period_end(day) -> Column:
    return F.last_day(_col(day))


# Grid columns in pay-period order: the 26th to the 31st, then the 1st to the 25th.
GRID_DAYS = [f"{d:02d}" for d in list(range(26, 32)) + list(range(1, 26))]


def day_column(day) -> Column:
    """Two-digit day of month, the pivot value of the grids."""
    return F.lpad(F.dayofmonth(_col(day)).cast("string"), 2, "0")


def minute_of_day(ts) -> Column:
    """Minutes since midnight of a timestamp, seconds dropped."""
    return F.hour(_col(ts)) * 60 + F.minute(_col(ts))


def hhmm(minutes) -> Column:
    """Integer minutes as ``HH:mm``, hours zero-padded to two digits; null stays null."""
    m = _col(minutes)
    return F.when(
        m.isNotNull(),
        F.format_string("%02d:%02d", F.floor(m / 60).cast("int"), (m % 60).cast("int")),
    )


def round_hours(c) -> Column:
    """Round to one decimal place, halves away from zero, as ``decimal(4,1)``."""
    return F.round(_col(c).cast("decimal(10,3)"), 1).cast("decimal(4,1)")
