"""Assignment upload jobs: validation, checks, the overlay and its lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallysheet.operators import assignments as asg
from tallysheet.session import run_dir
from tallysheet.sources.sinks import complete_versions, write_version
from tallysheet.sources.tables import Tables

ACTIVE_DAY = dt.date(2024, 3, 15)
ROSTER_JOB = "PRJ-135623"
LOG_DAY = dt.date(2024, 2, 6)
HISTORY_UPLOADER = "planner1"
HISTORY_FROM = dt.date(2024, 1, 1)
HISTORY_TO = dt.date(2024, 12, 31)


def upload_history(requests: DataFrame, workers: DataFrame, jobs: DataFrame) -> DataFrame:
    """One history row per request: parsed dates, status (ok only when both steps accept) and message."""
    valid = asg.validate_assignments(requests)
    checked = asg.check_assignments(valid, workers, jobs).select(
        "seq", F.col("status").alias("_check"), F.col("reason")
    )
    return valid.join(checked, "seq", "left").select(
        "seq", "user_id", "job_code", "created_by",
        F.to_date("uploaded_at").alias("upload_day"),
        "from_date", "to_date",
        F.when((F.col("status") == "ok") & (F.col("_check") == "ok"), F.lit("ok"))
        .otherwise(F.lit("failed")).alias("status"),
        F.coalesce(F.col("message"), F.col("reason")).alias("message"),
    )


def accepted_requests(t: Tables) -> DataFrame:
    return upload_history(t.assignment_requests, t.workers, t.jobs).where(F.col("status") == "ok")


def validate_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every uploaded request, trimmed and parsed, with its status."""
    return asg.validate_assignments(Tables(spark, data_dir).assignment_requests).select(
        "seq", "user_id", "job_code", "from_date", "to_date", "status", "message"
    )


def check_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed requests checked against workers and the job master."""
    t = Tables(spark, data_dir)
    valid = asg.validate_assignments(t.assignment_requests)
    return asg.check_assignments(valid, t.workers, t.jobs).select("seq", "status", "reason")


def assignments_of(t: Tables) -> DataFrame:
    return asg.overlay_assignments(accepted_requests(t))


def overlay_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assignments after laying every accepted request over an empty start."""
    return assignments_of(Tables(spark, data_dir))


def active_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assignments in force on 2024-03-15."""
    return asg.active_assignments(assignments_of(Tables(spark, data_dir)), ACTIVE_DAY)


def job_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everyone assigned to job PRJ-135623, with names."""
    t = Tables(spark, data_dir)
    return asg.job_roster(assignments_of(t), t.workers, ROSTER_JOB).select("user_id", "name", "from_date", "to_date")


def assignment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """planner1's uploads whose interval lies within 2024."""
    t = Tables(spark, data_dir)
    history = upload_history(t.assignment_requests, t.workers, t.jobs)
    return asg.assignment_history(history, HISTORY_UPLOADER, HISTORY_FROM, HISTORY_TO).select(
        "seq", "created_by", "upload_day", "from_date", "to_date", "status"
    )


def upload_assignments(requests: DataFrame, workers: DataFrame, jobs: DataFrame, folder: str) -> DataFrame:
    """Apply an upload into the assignments kept under ``folder``; returns the assignments.

    Each applied state is written as ``through=<seq>``, named by the last
    request it includes; a rerun starts from the newest complete state and
    applies only later requests, so a stopped run resumes where it stopped.
    The history of this run's requests is written beside it.
    """
    spark = requests.sparkSession
    versions = complete_versions(spark, f"{folder}/assignments")
    done_through, current = (versions[-1][0], spark.read.parquet(versions[-1][1])) if versions else (None, None)
    pending = requests if done_through is None else requests.where(F.col("seq") > done_through)
    history = upload_history(pending, workers, jobs)
    last_seq = pending.agg(F.max("seq")).first()[0]
    if last_seq is None:
        return current
    write_version(history, f"{folder}/history/through={last_seq}")
    accepted = history.where(F.col("status") == "ok").select("seq", "user_id", *asg.INTERVAL)
    result = asg.overlay_assignments(accepted, current)
    return write_version(result, f"{folder}/assignments/through={last_seq}")


def assignment_upload(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The uploaded requests validated, checked and applied; history and assignments are written.

    With the ``folder`` of an earlier run, only requests after its last applied one are taken.
    """
    t = Tables(spark, data_dir)
    return upload_assignments(t.assignment_requests, t.workers, t.jobs, folder or run_dir(spark, "assignment_upload"))


def assignment_day_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The requests uploaded on 2024-02-06, with their outcome and the worker's department."""
    t = Tables(spark, data_dir)
    uploaded = t.assignment_requests.where(F.to_date("uploaded_at") == F.lit(LOG_DAY))
    history = upload_history(uploaded, t.workers, t.jobs)
    return asg.with_departments(history, t.workers, t.org_units).select(
        "seq", "created_by", "user_id", "job_code", "status", "department_name"
    )


def unassigned_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job time booked to a job that the worker wasn't assigned to on that day."""
    t = Tables(spark, data_dir)
    return asg.unassigned_bookings(t.job_time, assignments_of(t), t.workers)
