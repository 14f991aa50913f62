"""Jobs that build the daily timesheet and price it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallysheet.operators import billing, timesheet as ts
from tallysheet.operators.common import spread
from tallysheet.plans.defaults import AS_OF, END, START
from tallysheet.schemas import TIMESHEET
from tallysheet.session import run_dir
from tallysheet.sources.dated import DatedTable
from tallysheet.sources.tables import Tables

# The early cut of the stored timesheet that a later computation refreshes.
EARLY_END = dt.date(2024, 2, 29)
LATE_START = dt.date(2024, 2, 1)
EARLY_ARRIVAL = dt.datetime(2024, 3, 1)


def roster_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enabled worker of branch 1 on every day of the quarter."""
    t = Tables(spark, data_dir)
    return ts.roster_calendar(t.workers, START, END)


def job_day_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes per roster worker, day and job code, idle days at zero."""
    t = Tables(spark, data_dir)
    return ts.job_day_minutes(t.workers, t.job_time, START, END)


def multi_job_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster days booked to more than one job code."""
    t = Tables(spark, data_dir)
    return ts.multi_job_days(ts.job_day_minutes(t.workers, t.job_time, START, END))


def leave_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster days covered by leave, with the code the timesheet shows."""
    t = Tables(spark, data_dir)
    return ts.leave_days(t.workers, t.leaves, START, END)


def timesheet_of(t: Tables, start=START, end=END, job_time: DataFrame | None = None) -> DataFrame:
    return ts.daily_timesheet(t.workers, spread(t.job_time, ts.KEY) if job_time is None else job_time, t.leaves, start, end)


def daily_timesheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily timesheet of branch 1 for the quarter."""
    return timesheet_of(Tables(spark, data_dir))


def billable_of(t: Tables, start=START, end=END) -> DataFrame:
    return billing.billable_hours(timesheet_of(t, start, end), t.job_rules, t.deductions, start, end)


def billable_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billable hours per worker-day of the quarter."""
    return billable_of(Tables(spark, data_dir))


def refresh_window(t: Tables, as_of, table: str, look_back_days: int = 34) -> DataFrame:
    """Rebuild the timesheet of the window ``as_of - look_back_days`` to ``as_of`` into ``table``.

    All dates of the window are replaced together, those without a roster
    worker by nothing; earlier dates keep their rows.  A stopped run leaves
    the previous window in place.  Returns the window as written.
    """
    days = [as_of - dt.timedelta(days=n) for n in range(look_back_days, -1, -1)]
    stored = DatedTable(t.spark, table, TIMESHEET)
    stored.replace(timesheet_of(t, days[0], as_of), days)
    return stored.read(days)


def refresh_timesheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly rebuild of the 35 days ending 2024-03-31, written partitioned by date."""
    return refresh_window(Tables(spark, data_dir), AS_OF, f"{run_dir(spark, 'refresh_timesheet')}/timesheet")


def replace_timesheet_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """January and February from entries that arrived before March, refreshed by February and March from all."""
    t = Tables(spark, data_dir)
    early = t.job_time.where(F.col("entered_at") < F.lit(EARLY_ARRIVAL))
    base = timesheet_of(t, START, EARLY_END, job_time=early)
    newer = timesheet_of(t, LATE_START, END)
    return ts.replace_keys(base, newer).select("user_id", "work_date", "job_code", "minutes", "leave_id")


def absence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unexplained absences of branch 1 in the quarter."""
    t = Tables(spark, data_dir)
    return ts.absence_spells(t.workers, t.job_time, t.punches, t.leaves, START, END)


def unbilled_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why booked time of the quarter was not billed."""
    t = Tables(spark, data_dir)
    return billing.unbilled_time(t.job_time, billable_of(t), t.workers, START, END)
