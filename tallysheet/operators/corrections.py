"""Attendance corrections: file validation, punches from corrections, the log, and applications.

A correction file lists a worker, an attendance date (``dd/MM/yyyy``) and
the in and out times (``HH:mm``).  The file is accepted or rejected as a
whole: one bad row blocks all of it, which the file-wide ``bool_and`` states
as an aggregate rather than a driver-side loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallysheet.operators.common import unit_names
from tallysheet.operators.punches import IN, OUT, pair_punches, processed_punches, shift_durations

# Worker ids: capitals and digits with at most one inner hyphen.
WORKER_ID = r"^[A-Z0-9]+(-[A-Z0-9]+)?\z"
# Times of day on the 24-hour clock.
HHMM = r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"
ATTENDANCE_DATE = r"^\d{2}/\d{2}/\d{4}\z"

CORRECTION_FILE = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("attendance_date", T.StringType()),
    T.StructField("in_time", T.StringType()),
    T.StructField("out_time", T.StringType()),
])

# Status codes of timesheet correction applications.
APPLICATION_STATUS = {1: "pending", 2: "approved", 3: "rejected"}


def validate_corrections(rows: DataFrame, as_of, file: str | None = None) -> DataFrame:
    """Every row with ``status``, ``message``, its parsed date, and ``file_ok`` for the whole file.

    ``file`` names the column that tells files apart; without it all rows are one file.

    A row is ok when the id is capitals and digits with at most one inner
    hyphen, the date is a real ``dd/MM/yyyy`` not after ``as_of``, and both
    times are ``HH:mm`` on the 24-hour clock.  ``file_ok`` is true only when
    every row is ok.
    """
    day = F.try_to_date(F.col("attendance_date"), "dd/MM/yyyy")
    message = F.coalesce(
        F.when(F.col("user_id").isNull() | ~F.col("user_id").rlike(WORKER_ID),
               F.lit("user_id is not capitals and digits with at most one inner hyphen")),
        F.when(F.col("attendance_date").isNull() | ~F.col("attendance_date").rlike(ATTENDANCE_DATE) | day.isNull(),
               F.lit("attendance_date is not a dd/MM/yyyy date")),
        F.when(day > F.lit(as_of), F.lit("attendance_date is in the future")),
        F.when(F.col("in_time").isNull() | ~F.col("in_time").rlike(HHMM), F.lit("in_time is not HH:mm")),
        F.when(F.col("out_time").isNull() | ~F.col("out_time").rlike(HHMM), F.lit("out_time is not HH:mm")),
    )
    checked = rows.select(
        "*",
        F.when(message.isNull(), day).alias("work_date"),
        F.when(message.isNull(), F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
        message.alias("message"),
    )
    if file is not None:
        verdicts = checked.groupBy(F.col(file).alias("_file")).agg(F.bool_and(F.col("status") == "ok").alias("file_ok"))
        return checked.join(verdicts, F.col(file).eqNullSafe(F.col("_file"))).drop("_file")
    file_ok = checked.agg(F.coalesce(F.bool_and(F.col("status") == "ok"), F.lit(True))).first()[0]
    return checked.withColumn("file_ok", F.lit(bool(file_ok)))


def corrections_to_punches(valid: DataFrame) -> DataFrame:
    """Each ok correction as an IN and an OUT punch, processed.

    The OUT falls on the next day when the in hour exceeds the out hour.
    """
    def at(day, hhmm):
        parts = F.split(hhmm, ":")
        return F.make_timestamp_ntz(
            F.year(day), F.month(day), F.dayofmonth(day),
            parts.getItem(0).cast("int"), parts.getItem(1).cast("int"), F.lit(0),
        )

    in_hour = F.split("in_time", ":").getItem(0).cast("int")
    out_hour = F.split("out_time", ":").getItem(0).cast("int")
    out_day = F.when(in_hour > out_hour, F.date_add("work_date", 1)).otherwise(F.col("work_date"))
    pair = F.array(
        F.struct(at(F.col("work_date"), F.col("in_time")).alias("ts"), F.lit(0).alias("io_type")),
        F.struct(at(out_day, F.col("out_time")).alias("ts"), F.lit(1).alias("io_type")),
    )
    return valid.where(F.col("status") == "ok").select("user_id", F.inline(pair)).withColumn("processed", F.lit(True))


def corrected_shifts(punches: DataFrame, checked: DataFrame) -> DataFrame:
    """Shift pairs and durations of the clock's processed punches and those of accepted correction files.

    ``corrected`` marks rows whose IN or OUT the clock lacks.
    """
    clock = processed_punches(punches)
    added = processed_punches(corrections_to_punches(checked.where("file_ok"))).join(clock, ["user_id", "io_type", "ts"], "left_anti")
    shifts = shift_durations(pair_punches(clock.unionByName(added.select(*clock.columns))))
    for column, direction in (("in_ts", IN), ("out_ts", OUT)):
        own = added.where(F.col("io_type") == direction).select("user_id", F.col("ts").alias(column), F.lit(True).alias(f"{column}_added"))
        shifts = shifts.join(own, ["user_id", column], "left")
    corrected = F.coalesce("in_ts_added", F.lit(False)) | F.coalesce("out_ts_added", F.lit(False))
    return shifts.select("user_id", "work_date", "in_ts", "out_ts", "duration", corrected.alias("corrected"))


def correction_log(checked: DataFrame, created_by: str, created_at) -> DataFrame:
    """One log row per attempted correction, accepted only when its whole file was."""
    return checked.select(
        "user_id", "attendance_date", "work_date", "in_time", "out_time",
        F.lit(created_by).alias("created_by"),
        F.lit(created_at).cast("timestamp_ntz").alias("created_at"),
        F.when(F.col("file_ok"), F.lit("applied")).otherwise(F.lit("rejected")).alias("status"),
        F.coalesce(F.col("message"), F.when(~F.col("file_ok"), F.lit("another row of the file failed"))).alias("message"),
    )


def correction_history(log: DataFrame, workers: DataFrame, org_units: DataFrame, user_id=None,
                       created_day=None, start=None, end=None) -> DataFrame:
    """Log rows by worker, creation day and attendance dates within ``[start, end]``, with department names."""
    cond = F.lit(True)
    if user_id:
        cond = cond & (F.col("user_id") == user_id)
    if created_day is not None:
        cond = cond & (F.to_date("created_at") == F.lit(created_day))
    if start is not None:
        cond = cond & (F.col("work_date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("work_date") <= F.lit(end))
    depts = F.broadcast(unit_names(org_units, "department", "department_id", "department_name"))
    return (
        log.where(cond)
        .join(workers.select("user_id", "department_id"), "user_id", "left")
        .join(depts, "department_id", "left")
    )


def correction_applications(apps: DataFrame, start=None, end=None, section_id=None, status=None) -> DataFrame:
    """Applications within the dates, of one section and one status (pending, approved or rejected)."""
    codes = {v: k for k, v in APPLICATION_STATUS.items()}
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("work_date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("work_date") <= F.lit(end))
    if section_id is not None:
        cond = cond & (F.col("section_id") == section_id)
    if status is not None:
        cond = cond & (F.col("status") == codes[status])
    named = F.create_map(*[x for k, v in APPLICATION_STATUS.items() for x in (F.lit(k), F.lit(v))])
    return apps.where(cond).withColumn("status_name", named[F.col("status")])


def approve_applications(selected: DataFrame) -> DataFrame:
    """Each distinct (worker, application) pair of a selection, marked approved."""
    return selected.select("user_id", "application_id").distinct().withColumn("status", F.lit(2)).withColumn(
        "status_name", F.lit(APPLICATION_STATUS[2])
    )

