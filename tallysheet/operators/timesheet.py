"""The daily timesheet: a dense worker-by-day table of minutes, job and leave.

Every operator here keys its output on ``(user_id, work_date)``.  Facts are
aggregated to that key before any join, the roster comes from a generator
rather than a cross join, and leave spans are clamped to the range and
exploded to days, so all joins are equi-joins on one co-partitioned key and
no group can grow beyond one worker-day.

Joins with a table generated by ``explode`` carry a sort-merge hint
(:func:`by_key`).  Spark's size estimate of a generated table ignores how many
rows each input row expands to, so without the hint a roster of days could
be broadcast on the strength of a small workers file.  AQE still turns a join
into a broadcast at run time when a side's measured size is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallysheet.policy import DEFAULT_POLICY
from tallysheet.schemas import ORG_COLUMNS

KEY = ["user_id", "work_date"]


def by_key(df: DataFrame) -> DataFrame:
    """``df`` marked for a sort-merge join: both sides shuffle (or keep) a partitioning by the key."""
    return df.hint("merge")


def _date(d) -> F.Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)))


def roster_workers(workers: DataFrame, branch: int = DEFAULT_POLICY.roster_branch) -> DataFrame:
    """Enabled workers of one branch."""
    return workers.where(F.col("enabled") & (F.col("branch_id") == branch))


def roster_calendar(workers: DataFrame, start, end, branch: int = DEFAULT_POLICY.roster_branch,
                    keep: list[str] | None = None) -> DataFrame:
    """Every enabled worker of ``branch`` on every date from ``start`` to ``end``.

    The dates are generated per worker with ``explode(sequence(...))``, which
    is a narrow transformation: no shuffle and no cross join.
    """
    cols = ["user_id"] + (keep or [])
    days = F.explode(F.sequence(_date(start), _date(end))).alias("work_date")
    return roster_workers(workers, branch).select(*cols, days).select("user_id", "work_date", *(keep or []))


def _in_range(df: DataFrame, start, end, col: str = "work_date") -> DataFrame:
    return df.where(F.col(col).between(_date(start), _date(end)))


def day_totals(job_time: DataFrame, start, end) -> DataFrame:
    """Per worker-day: summed minutes (repeats counted) and the greatest job code.

    The greatest code is by binary string order, exactly as stored.  The
    aggregation runs partially before the shuffle, so a worker or day with
    many entries costs one row per task.
    """
    return (
        _in_range(job_time, start, end)
        .groupBy(*KEY)
        .agg(F.sum("minutes").alias("minutes"), F.max("job_code").alias("job_code"))
    )


def day_leaves(leaves: DataFrame, start, end) -> DataFrame:
    """Per worker-day covered by leave: the greatest leave code and the covering row count.

    A span covers ``from_date`` to ``to_date`` inclusive; a null ``to_date`` or
    one before ``from_date`` covers nothing.  Spans are clamped to the range
    before they are exploded, so a span of years costs at most the range.
    """
    lo, hi = _date(start), _date(end)
    first = F.greatest(F.col("from_date"), lo)
    last = F.least(F.col("to_date"), hi)
    return (
        leaves.where(
            F.col("to_date").isNotNull()
            & (F.col("to_date") >= F.col("from_date"))
            & (F.col("from_date") <= hi)
            & (F.col("to_date") >= lo)
        )
        .select("user_id", "leave_id", F.explode(F.sequence(first, last)).alias("work_date"))
        .groupBy(*KEY)
        .agg(F.max("leave_id").alias("leave_id"), F.count(F.lit(1)).cast("int").alias("n_leaves"))
    )


def daily_timesheet(workers: DataFrame, job_time: DataFrame, leaves: DataFrame, start, end,
                    branch: int = DEFAULT_POLICY.roster_branch) -> DataFrame:
    """One row per enabled worker of ``branch`` and date, with minutes, job and leave.

    ``minutes`` sums all of the day's entries, null job included (0 when
    idle); ``job_code`` is the greatest non-null code; ``leave_id`` is the
    greatest covering leave code.  Several leaves on one day do not multiply
    the minutes, because leave is reduced to one row per day before the join.
    Entries of unknown workers or outside the range drop out.
    """
    roster = roster_calendar(workers, start, end, branch, keep=["name", *ORG_COLUMNS])
    totals = day_totals(job_time, start, end)
    leave = day_leaves(leaves, start, end).select(*KEY, "leave_id")
    return (
        roster.join(by_key(totals), KEY, "left")
        .join(by_key(leave), KEY, "left")
        .select(
            "user_id", "work_date", "name", "job_code",
            F.coalesce(F.col("minutes"), F.lit(0)).cast("int").alias("minutes"),
            "leave_id", *ORG_COLUMNS,
        )
    )


def job_day_minutes(workers: DataFrame, job_time: DataFrame, start, end,
                    branch: int = DEFAULT_POLICY.roster_branch) -> DataFrame:
    """Minutes per roster worker, day and job code; an idle day is one row of null job and 0.

    Null is one job value and codes are compared exactly.  Minutes sum the
    non-null values, repeats counted, and are 0 when all are null.
    """
    roster = roster_calendar(workers, start, end, branch)
    per_job = (
        _in_range(job_time, start, end)
        .groupBy(*KEY, "job_code")
        .agg(F.sum("minutes").alias("minutes"))
    )
    return roster.join(by_key(per_job), KEY, "left").select(
        "user_id", "work_date", "job_code",
        F.coalesce(F.col("minutes"), F.lit(0)).cast("int").alias("minutes"),
    )


def multi_job_days(job_days: DataFrame) -> DataFrame:
    """Worker-days with two or more job rows: their count, total and the kept code.

    ``job_days`` has one row per worker, day and job (null counting as a job),
    as :func:`job_day_minutes` returns.  The kept code is the greatest non-null
    one, the code the timesheet shows.
    """
    return (
        job_days.groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_jobs"),
            F.sum("minutes").cast("int").alias("minutes"),
            F.max("job_code").alias("job_code"),
        )
        .where(F.col("n_jobs") >= 2)
    )


def leave_days(workers: DataFrame, leaves: DataFrame, start, end,
               branch: int = DEFAULT_POLICY.roster_branch) -> DataFrame:
    """Roster days covered by leave, with the greatest covering code and the covering row count."""
    roster = roster_calendar(workers, start, end, branch)
    return roster.join(by_key(day_leaves(leaves, start, end)), KEY, "inner").select(
        "user_id", "work_date", "leave_id", "n_leaves"
    )


def absence_spells(workers: DataFrame, job_time: DataFrame, punches: DataFrame, leaves: DataFrame, start, end,
                   branch: int = DEFAULT_POLICY.roster_branch) -> DataFrame:
    """Runs of consecutive roster days without booked minutes, a processed punch or leave, each as long as possible.

    What accounts for a day is reduced to one row per worker and day first.
    The days of a run have the same distance from their rank among the
    worker's absences, so one window over at most the range's days finds it.
    """
    booked = _in_range(job_time, start, end).where("minutes > 0").select(*KEY)
    clocked = _in_range(punches.where("processed").select("user_id", F.to_date("ts").alias("work_date")), start, end)
    on_leave = day_leaves(leaves, start, end).select(*KEY)
    accounted = booked.union(clocked).union(on_leave).distinct()
    absent = roster_calendar(workers, start, end, branch).join(by_key(accounted), KEY, "left_anti")
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy("work_date"))
    runs = absent.withColumn("run", F.date_sub("work_date", rank)).groupBy("user_id", "run")
    first, last = F.min("work_date").alias("from_date"), F.max("work_date").alias("to_date")
    return runs.agg(first, last, F.count("*").cast("int").alias("n_days")).drop("run")


def replace_keys(base: DataFrame, replacements: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Rows of ``base`` whose key has no replacement, plus every replacement row.

    An anti join on the key, then a union; each key appears once when both
    inputs are unique on it.  Replacements may be as many as the base, so
    they are never broadcast on an estimate.
    """
    key = key or KEY
    kept = base.join(by_key(replacements.select(*key)), key, "left_anti")
    return kept.unionByName(replacements.select(*base.columns))
