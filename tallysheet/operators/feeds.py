"""Feeds between the attendance system and the ERP, and the older hours policy.

``conform_feed`` spells job time the ERP's way.  The older policy priced an
hours feed of ``H:MM`` entries: each entry rounded down to a half hour
(``MM >= 15`` counts half an hour), summed per worker, day and job, less a
one-hour break over a threshold and, in its later form, capped.  The plan
helpers turn a wide plan sheet into rows and fill missing job codes from it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallysheet.functions.exprs import blank, job_code_inbound, job_code_outbound, personnel_no, personnel_no_legacy
from tallysheet.operators.common import spread
from tallysheet.policy import DEFAULT_POLICY


def conform_feed(job_time: DataFrame) -> DataFrame:
    """Job time entries with ERP personnel numbers, outbound job codes and ISO dates; repeats kept."""
    return job_time.select(
        personnel_no("user_id").alias("personnel_no"),
        job_code_outbound("job_code").alias("job_code"),
        F.date_format("work_date", "yyyy-MM-dd").alias("trans_date"),
        "minutes",
    )


@dataclass(frozen=True)
class FeedPolicy:
    """Break and cap of the older hours policy."""

    break_from: float
    break_inclusive: bool
    cap: float | None = None
    break_hours: float = 1.0


# The first form: a break of one hour off sums over 6 hours, no cap.
FEED_POLICY = FeedPolicy(break_from=6.0, break_inclusive=False)
# The later form: a break off sums of 9 hours and more, then a cap of 15.
FEED_POLICY_CAPPED = FeedPolicy(break_from=9.0, break_inclusive=True, cap=15.0)


def entry_hours(text) -> Column:
    """An ``H:MM`` entry as hours: ``H``, plus a half when ``MM >= 15``; null if ``H`` is no number."""
    parts = F.split(F.col(text) if isinstance(text, str) else text, ":")
    h = F.get(parts, F.lit(0)).try_cast("int")
    mm = F.get(parts, F.lit(1)).try_cast("int")
    return (h + F.when(mm >= 15, F.lit(0.5)).otherwise(F.lit(0.0))).cast("decimal(10,1)")


def feed_hours(feed: DataFrame, policy: FeedPolicy = FEED_POLICY) -> DataFrame:
    """Hours per (personnel number, day, job) of an ``H:MM`` feed under the older policy.

    ``feed`` has ``user_id``, ``work_date``, ``job_code`` and ``hours``
    (text).  Entries with a blank job or rounding to 0 drop out; keys are
    conformed the older way (hyphen at the first letter-digit boundary; the
    fourth job code part without leading zeros).  The sum is partial before
    the shuffle, so a hot job costs one row per task.
    """
    entries = feed.where(~blank("job_code")).select(
        personnel_no_legacy("user_id").alias("personnel_no"),
        "work_date",
        job_code_inbound("job_code").alias("job_code"),
        entry_hours("hours").alias("_h"),
    ).where(F.col("_h") != 0)
    return _after_break(entries, "work_date", policy)


def _after_break(entries: DataFrame, day: str, policy: FeedPolicy) -> DataFrame:
    """Hours (``_h``) summed per worker, day and job, less the policy's break, up to its cap."""
    total = F.col("_sum")
    over = total >= F.lit(policy.break_from) if policy.break_inclusive else total > F.lit(policy.break_from)
    hours = F.when(over, total - F.lit(policy.break_hours)).otherwise(total)
    if policy.cap is not None:
        hours = F.least(hours, F.lit(policy.cap))
    return (
        entries.groupBy("personnel_no", day, "job_code")
        .agg(F.sum("_h").alias("_sum"))
        .select("personnel_no", day, "job_code", hours.cast("decimal(10,1)").alias("hours"))
    )


# How the attendance system's service writes dates and hours.
SERVICE_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
SERVICE_HOURS = r"^[0-9]+(:[0-5][0-9])?\z"


def document_entries(docs: DataFrame) -> DataFrame:
    """Every entry of the service's timesheet documents that has a job and hours, with what is wrong with it.

    ``docs`` has ``doc_id`` and the array ``timesheet``; repeated entries count
    each time.  ``reason`` names the malformed field, null for a good entry:
    ``worker`` is empty, ``date`` is no real date written ``M/d/yyyy``, or
    ``hours`` is neither a number nor ``H:MM``.
    """
    entries = docs.select("doc_id", F.inline("timesheet")).where("job_code <> '' and job_hours <> ''")
    day = F.when(F.col("attendance_date").rlike(SERVICE_DATE), F.try_to_date("attendance_date", "M/d/yyyy"))
    hours = F.when(F.col("job_hours").rlike(SERVICE_HOURS), entry_hours("job_hours"))
    return entries.withColumns({"work_date": day, "entry_hours": hours}).withColumn("reason", F.coalesce(
        F.when(F.coalesce(F.col("userid") == "", F.lit(True)), F.lit("worker")),
        F.when(F.col("work_date").isNull(), F.lit("date")),
        F.when(F.col("entry_hours").isNull(), F.lit("hours")),
    ))


def document_billing(entries: DataFrame, policy: FeedPolicy = FEED_POLICY, category: str = DEFAULT_POLICY.ledger_category) -> DataFrame:
    """The ERP's rows for the good entries of :func:`document_entries`, in its spelling, under the older policy."""
    good = entries.where("reason is null and entry_hours <> 0").select(
        personnel_no_legacy("userid").alias("personnel_no"), F.date_format("work_date", "yyyy-MM-dd").alias("trans_date"),
        job_code_outbound("job_code").alias("job_code"), F.col("entry_hours").alias("_h"),
    )
    return _after_break(good, "trans_date", policy).withColumn("category", F.lit(category))


FEED_DOC = T.StructType([
    T.StructField("timesheet", T.ArrayType(T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("job_code", T.StringType()),
        T.StructField("hours", T.StringType()),
    ]))),
])


def flatten_feed(docs: DataFrame, column: str = "doc") -> DataFrame:
    """Nested JSON timesheet documents into rows of worker, date, job code and ``H:MM`` hours.

    Each document is ``{"timesheet": [{"user_id", "date", "job_code",
    "hours"}, ...]}``; ``inline`` turns the array into rows inside the task.
    An entry whose date is not ``yyyy-MM-dd`` keeps its row, with a null date.
    A document that does not parse yields no rows and is counted in
    ``n_bad`` by :func:`bad_documents`.
    """
    parsed = docs.select(F.from_json(F.col(column), FEED_DOC).alias("_d"))
    return parsed.select(F.inline_outer("_d.timesheet")).where(F.col("user_id").isNotNull()).select(
        "user_id", F.expr("try_to_date(date, 'yyyy-MM-dd')").alias("work_date"), "job_code", "hours"
    )


def bad_documents(docs: DataFrame, column: str = "doc") -> DataFrame:
    """Documents that do not parse as a feed document."""
    return docs.where(F.from_json(F.col(column), FEED_DOC).getField("timesheet").isNull())


def unpivot_plan(wide: DataFrame, id_cols: list[str] | None = None) -> DataFrame:
    """A wide plan (``seq``, ``user_id`` and a column per ``yyyy-MM-dd`` date) as rows.

    Non-empty cells become ``(user_id, work_date, job_code)``; when several
    rows plan one worker and date, the row with the highest ``seq`` wins.
    A worker's rows are reduced to one before its dates become rows, so that
    no more than the sheet itself is shuffled and sorted.
    """
    id_cols = id_cols or ["seq", "user_id"]
    dates = [c for c in wide.columns if c not in id_cols]
    cell = lambda c: F.when(~blank(F.col(f"`{c}`")), F.struct("seq", F.trim(F.col(f"`{c}`")).alias("job_code")))
    # Ten cells take about as much memory as a row of a narrow table.
    latest = spread(wide, ["user_id"], wide.count() * len(dates) // 10).groupBy("user_id").agg(*[F.max(cell(c)).getField("job_code").alias(c) for c in dates])
    long = latest.unpivot("user_id", [F.col(f"`{c}`") for c in dates], "day", "job_code").where(F.col("job_code").isNotNull())
    return long.select("user_id", F.to_date("day", "yyyy-MM-dd").alias("work_date"), "job_code")


def fill_job_from_plan(job_time: DataFrame, plan: DataFrame) -> DataFrame:
    """Job time entries whose missing job code is taken from the plan for that worker and day.

    ``filled`` marks the entries that took a planned code.  Entries with a
    code keep it; the join is on (worker, day), one plan row per key.
    """
    planned = plan.select("user_id", "work_date", F.col("job_code").alias("_planned"))
    missing = F.col("job_code").isNull()
    return spread(job_time, ["user_id", "work_date"]).join(planned, ["user_id", "work_date"], "left").select(
        *[F.coalesce(F.col("job_code"), F.col("_planned")).alias("job_code") if c == "job_code" else F.col(c)
          for c in job_time.columns],
        (missing & F.col("_planned").isNotNull()).alias("filled"),
    )
