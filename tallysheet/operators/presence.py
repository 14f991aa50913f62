"""Time on site by the clock: stays, minutes present beside minutes booked, and the most workers present at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallysheet.operators.punches import DAY


def stays(durations: DataFrame) -> DataFrame:
    """``(user_id, work_date, begins, ends)`` of every shift with a duration, in whole minutes."""
    parts = F.split("duration", ":")
    minutes = parts[0].cast("int") * 60 + parts[1].cast("int")
    begins = F.date_trunc("minute", "in_ts").cast("timestamp_ntz")
    shifts = durations.where("duration is not null").select(*DAY, begins.alias("begins"), minutes.alias("_minutes"))
    return shifts.select(*DAY, "begins", F.expr("begins + make_dt_interval(0, 0, _minutes)").alias("ends")).where("ends > begins")


def apart(intervals: DataFrame, key: list[str]) -> DataFrame:
    """The intervals of each key, cut so that none overlaps another and all cover the same time as before."""
    order = Window.partitionBy(*key).orderBy("begins", "ends").rowsBetween(Window.unboundedPreceding, -1)
    return intervals.withColumn("begins", F.greatest("begins", F.max("ends").over(order))).where("ends > begins")


def clocked_vs_booked(durations: DataFrame, job_time: DataFrame) -> DataFrame:
    """Minutes present by the clock beside minutes booked to jobs, per worker and day.

    Overlapping stays count once, and a night shift counts for the day it
    began.  A day that only one side has is 0 on the other.
    """
    present = apart(stays(durations), DAY).groupBy(*DAY).agg(F.sum(F.expr("timestampdiff(minute, begins, ends)")).alias("clocked"))
    booked = job_time.groupBy(*DAY).agg(F.coalesce(F.sum("minutes"), F.lit(0)).alias("booked"))
    clocked, minutes = (F.coalesce(c, F.lit(0)).cast("long") for c in ("clocked", "booked"))
    return present.join(booked, DAY, "full_outer").select(
        *DAY, clocked.alias("clocked_minutes"), minutes.alias("booked_minutes"), (minutes - clocked).alias("difference")
    )


def peak_presence(durations: DataFrame, workers: DataFrame) -> DataFrame:
    """Per branch and day: the most workers on site in one minute, the first such minute, and all who were there.

    A stay past midnight counts for both days.  Arrivals and departures are
    added up per minute before the running count, which so has at most a day's
    minutes to walk however many workers a branch has.
    """
    known = stays(durations).join(workers.select("user_id", "branch_id"), "user_id")
    last = F.to_date(F.expr("ends - interval 1 minute"))
    days = apart(known, ["user_id"]).withColumn("day", F.explode(F.sequence(F.to_date("begins"), last)))
    midnight = lambda day: day.cast("timestamp_ntz")
    within = days.select(
        "branch_id", "day", "user_id",
        F.greatest("begins", midnight(F.col("day"))).alias("begins"), F.least("ends", midnight(F.date_add("day", 1))).alias("ends"),
    )
    steps = within.select("branch_id", "day", F.inline(F.array(
        F.struct(F.col("begins").alias("at"), F.lit(1).alias("step")), F.struct(F.col("ends").alias("at"), F.lit(-1).alias("step")),
    )))
    minutes = steps.groupBy("branch_id", "day", "at").agg(F.sum("step").alias("step"))
    count = F.sum("step").over(Window.partitionBy("branch_id", "day").orderBy("at"))
    peaks = minutes.withColumn("n", count).groupBy("branch_id", "day").agg(
        F.max("n").alias("peak"), F.max_by(F.col("at"), F.struct("n", -F.unix_micros(F.col("at").cast("timestamp")))).alias("peak_at"),
    )
    present = within.groupBy("branch_id", "day").agg(F.count_distinct("user_id").alias("n_workers"))
    return peaks.join(present, ["branch_id", "day"])
