"""The ledger of billable hours staged for the ERP, and its sync cycle.

A merge takes the current ledger and new billable rows and returns the next
ledger; nothing is updated in place.  Synced rows are frozen, rows in error
are not sent again, and an acknowledgement run marks rows synced or failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallysheet.functions.exprs import (
    GRID_DAYS,
    day_column,
    half_hour_hours,
    month_period_end,
    month_period_start,
    pay_period_end,
    pay_period_start,
)
from tallysheet.operators.common import bounded_broadcast, checkpointed, number_rows, rank_by_id, unit_names
from tallysheet.policy import DEFAULT_POLICY, Policy

LEDGER_KEY = ["personnel_no", "work_date"]
MERGED_COLUMNS = [
    "id", "personnel_no", "work_date", "job_code", "hours", "category", "branch_id",
    "department_id", "user_category_id", "synced", "error", "error_text", "change",
]


def max_id(ledger: DataFrame) -> int:
    """Highest ledger id, 0 for an empty ledger (one scalar, computed by a global aggregate)."""
    value = ledger.agg(F.max("id")).first()[0]
    return int(value) if value is not None else 0


def merge_ledger(ledger: DataFrame, billable: DataFrame, start=None, end=None,
                 policy: Policy = DEFAULT_POLICY, id_base: int | None = None) -> DataFrame:
    """Merge billable worker-days into the ledger; one row per ledger row plus one per new day.

    The key is personnel number and work date, without the job; every ledger
    row of a repeated worker-day is matched.  Synced rows never change.  An
    unsynced matched row takes the billable hours and job and keeps its other
    columns, error flag and text included (``change`` is ``updated`` when hours
    or job differ, else ``unchanged``).  A billable row without a ledger row is
    ``inserted`` with a new id above every existing one: the highest id plus
    the row's number in (personnel number, work date, user id) order.  Insert and update use
    the same figures, so merging the output again changes nothing.

    When ``start`` and ``end`` bound the billable dates, ledger rows outside
    them pass straight through and only the window's rows take part in the
    join, so the merge shuffles the window rather than the whole history.

    Further ledger columns follow ``change`` as they are; an inserted row has
    null there, but for ``created_at``, which is the time of the merge.

    ``id_base`` is the highest id in use when ``ledger`` is only a part of the
    stored ledger (an incremental merge); by default it is ``ledger``'s own.
    """
    bill = billable.select(
        *LEDGER_KEY,
        F.col("user_id").alias("_user_id"),
        F.col("job_code").alias("_job"),
        F.col("hours").alias("_hours"),
        F.col("branch_id").alias("_branch_id"),
        F.col("department_id").alias("_department_id"),
        F.col("user_category_id").alias("_user_category_id"),
        F.lit(True).alias("_billed"),
    )
    further = [c for c in ledger.columns if c not in MERGED_COLUMNS]
    led = ledger.select(*[c for c in MERGED_COLUMNS if c != "change"], *further).withColumn("_in_ledger", F.lit(True))
    outside = None
    if start is not None and end is not None:
        from tallysheet.operators.timesheet import _date

        in_window = F.col("work_date").between(_date(start), _date(end))
        outside = led.where(~in_window).drop("_in_ledger").withColumn("change", F.lit("unchanged"))
        led = led.where(in_window)
    # Both the kept and the inserted rows come from this one join; checkpointing it
    # (to the shared checkpoint folder) computes the billable side once.
    joined = checkpointed(led.join(bill, LEDGER_KEY, "full_outer"))

    existing = joined.where(F.col("_in_ledger"))
    take = (~F.col("synced")) & F.col("_billed").isNotNull()
    differs = ~(F.col("hours").eqNullSafe(F.col("_hours")) & F.col("job_code").eqNullSafe(F.col("_job")))
    kept = existing.select(
        "id", *LEDGER_KEY,
        F.when(take, F.col("_job")).otherwise(F.col("job_code")).alias("job_code"),
        F.when(take, F.col("_hours")).otherwise(F.col("hours")).alias("hours"),
        "category", "branch_id", "department_id", "user_category_id", "synced", "error", "error_text",
        F.when(take & differs, F.lit("updated")).otherwise(F.lit("unchanged")).alias("change"),
        *further,
    )

    new_rows = joined.where(F.col("_in_ledger").isNull())
    numbered = number_rows(new_rows, ["personnel_no", "work_date", "_user_id"], col="_row_no")
    inserted = numbered.select(
        (F.lit(max_id(ledger) if id_base is None else id_base) + F.col("_row_no")).alias("id"), *LEDGER_KEY,
        F.col("_job").alias("job_code"),
        F.col("_hours").alias("hours"),
        F.lit(policy.ledger_category).alias("category"),
        F.col("_branch_id").alias("branch_id"),
        F.col("_department_id").alias("department_id"),
        F.col("_user_category_id").alias("user_category_id"),
        F.lit(False).alias("synced"),
        F.lit(False).alias("error"),
        F.lit(None).cast("string").alias("error_text"),
        F.lit("inserted").alias("change"),
        *((F.localtimestamp() if c == "created_at" else F.lit(None)).cast(ledger.schema[c].dataType).alias(c) for c in further),
    )
    merged = kept.unionByName(inserted)
    return merged if outside is None else outside.select(*MERGED_COLUMNS, *further).unionByName(merged)


def ack_summary(acks: DataFrame) -> DataFrame:
    """Acknowledgements reduced to one row per key (personnel number, date, job).

    ``any_ok`` and ``any_error`` say whether any ack of the key succeeded or
    failed; ``last_error_text`` is the text of the latest error ack (ties: the
    greatest text).  Repeats and order of arrival do not matter.
    """
    is_err = F.col("error")
    return (
        acks.withColumn("work_date", F.expr("try_to_date(substring(trans_date, 1, 10), 'yyyy-MM-dd')"))
        .groupBy("personnel_no", "work_date", "job_code")
        .agg(
            F.bool_or(~is_err).alias("any_ok"),
            F.bool_or(is_err).alias("any_error"),
            F.max_by(
                F.when(is_err, F.col("error_text")),
                F.when(is_err, F.struct("received_at", "error_text")),
            ).alias("last_error_text"),
        )
    )


def apply_acks(ledger: DataFrame, acks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Record acknowledgements on the ledger; returns ``(next_ledger, outcomes)``.

    An ack matches every ledger row with equal personnel number, work date
    (the first 10 characters of ``trans_date``) and job code, exactly.  A
    success marks the row synced; an error sets the flag and the latest error
    text.  ``outcomes`` has one row per ack, ``matched`` or ``unmatched``.
    """
    key = ["personnel_no", "work_date", "job_code"]
    summary = ack_summary(acks)
    joined = ledger.join(summary, key, "left")
    next_ledger = joined.select(
        *[
            (F.col("synced") | F.coalesce(F.col("any_ok"), F.lit(False))).alias("synced") if c == "synced"
            else (F.col("error") | F.coalesce(F.col("any_error"), F.lit(False))).alias("error") if c == "error"
            else F.when(F.col("any_error"), F.col("last_error_text")).otherwise(F.col("error_text")).alias(c)
            if c == "error_text"
            else F.col(c)
            for c in ledger.columns
        ]
    )
    ledger_keys = ledger.select(*key).distinct().withColumn("_hit", F.lit(True))
    outcomes = (
        acks.withColumn("work_date", F.expr("try_to_date(substring(trans_date, 1, 10), 'yyyy-MM-dd')"))
        .join(ledger_keys, key, "left")
        .select(
            "run_id", "personnel_no", "trans_date", "job_code", "error", "error_text", "received_at",
            F.when(F.col("_hit"), F.lit("matched")).otherwise(F.lit("unmatched")).alias("outcome"),
        )
    )
    return next_ledger, outcomes


def sendable(ledger: DataFrame) -> DataFrame:
    """Rows the ERP has not accepted and that are not in error."""
    return ledger.where(~F.col("synced") & ~F.col("error"))


def export_batches(ledger: DataFrame, policy: Policy = DEFAULT_POLICY, extra_group: list[str] | None = None,
                   ) -> DataFrame:
    """Sendable rows numbered into batches of at most ``batch_size`` per department and category.

    Rows are ranked by id within (department, user category) and
    ``batch_no = ceil(rank / batch_size)``.  The rank is computed in bounded
    id chunks, so a department holding most rows is still spread over tasks.
    ``extra_group`` names further columns that split the numbering, such as
    the pay period.
    """
    extra = list(extra_group or [])
    ranked = rank_by_id(sendable(ledger), ["department_id", "user_category_id", *extra], "id", col="_rank")
    return ranked.select(
        "id", "department_id", "user_category_id", *extra,
        F.ceil(F.col("_rank") / F.lit(policy.batch_size)).cast("int").alias("batch_no"),
        "personnel_no",
        F.date_format("work_date", "yyyy-MM-dd").alias("trans_date"),
        "job_code", "hours", "category",
    )


def batch_payloads(batches: DataFrame, extra_group: list[str] | None = None) -> DataFrame:
    """One JSON document per batch: ``{"TransList": [...]}`` with its rows ordered by id.

    A batch holds at most ``batch_size`` rows, so each collected list is bounded.
    """
    item = F.struct(
        F.col("id").alias("Id"),
        F.col("personnel_no").alias("PersonnelNumber"),
        F.col("trans_date").alias("TransDate"),
        F.col("job_code").alias("ProjectId"),
        F.col("hours").alias("Hours"),
        F.col("category").alias("Category"),
    )
    extra = list(extra_group or [])
    return batches.groupBy("department_id", "user_category_id", *extra, "batch_no").agg(
        F.to_json(F.struct(F.array_sort(F.collect_list(item)).alias("TransList"))).alias("payload"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def purge_small_entries(ledger: DataFrame, min_hours: float = 1.0) -> DataFrame:
    """Every ledger row except unsynced ones under ``min_hours`` (negative hours included)."""
    return ledger.where(F.col("synced") | (F.col("hours") >= F.lit(min_hours)))


def duplicate_days(ledger: DataFrame) -> DataFrame:
    """Rows of worker-days with more than one ledger row, with the group size ``n_rows``.

    Group sizes come from a partial aggregate joined back on the key, which
    AQE can split if one worker-day is hot.
    """
    sizes = ledger.groupBy(*LEDGER_KEY).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)
    return ledger.join(sizes, LEDGER_KEY, "inner")


def ledger_by_state(ledger: DataFrame) -> DataFrame:
    """Each row with its sync state: completed, sendable or failed."""
    state = (
        F.when(F.col("synced"), F.lit("completed"))
        .when(~F.col("error"), F.lit("sendable"))
        .otherwise(F.lit("failed"))
    )
    return ledger.withColumn("state", state)


def assign_pay_periods(ledger: DataFrame) -> DataFrame:
    """Tag rows with their pay period: category 2 by calendar month, 3 from the 26th to the 25th."""
    cat = F.col("user_category_id")
    start = (
        F.when(cat == 2, month_period_start("work_date"))
        .when(cat == 3, pay_period_start("work_date"))
    )
    end = F.when(cat == 2, month_period_end("work_date")).when(cat == 3, pay_period_end(start))
    return ledger.withColumn("period_start", start).withColumn("period_end", end)


def pending_summary(ledger: DataFrame) -> DataFrame:
    """Sendable rows per department, user category and pay period, with lowest and highest id."""
    return (
        assign_pay_periods(sendable(ledger))
        .groupBy("department_id", "user_category_id", "period_start")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("id").alias("min_id"), F.max("id").alias("max_id"))
    )


def under_hours_exceptions(ledger: DataFrame, job_rules: DataFrame,
                           policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Unsynced rows billed below their job's daily cap; a null cap or no rule never matches."""
    caps = bounded_broadcast(
        job_rules.where(F.col("max_hours").isNotNull()).select("job_code", "max_hours"),
        policy.broadcast_row_limit,
    )
    return (
        ledger.where(~F.col("synced"))
        .join(caps, "job_code", "inner")
        .where(F.col("hours") < F.col("max_hours"))
    )


def hours_grid(rows: DataFrame, extra: dict[str, F.Column] | None = None) -> DataFrame:
    """Ledger hours as a grid: a row per worker, job and 26th-to-25th period, a column per day.

    Column ``dNN`` sums the hours of day NN; days without rows, and days a
    month lacks, are null.  One aggregation with a fixed list of columns, so
    no pass is needed to find the pivot values.
    """
    day = day_column("work_date")
    cells = [
        F.sum(F.when(day == d, F.col("hours"))).cast("decimal(10,1)").alias(f"d{d}") for d in GRID_DAYS
    ]
    extras = [c.alias(n) for n, c in (extra or {}).items()]
    return (
        rows.withColumn("period_start", pay_period_start("work_date"))
        .groupBy("personnel_no", "job_code", "period_start")
        .agg(*extras, *cells)
    )


def ledger_grid(ledger: DataFrame) -> DataFrame:
    """Unsynced hours as a grid, with the department of each group's lowest id."""
    return hours_grid(
        ledger.where(~F.col("synced")),
        {"department_id": F.min_by("department_id", "id")},
    )


def exception_grid(ledger: DataFrame, job_rules: DataFrame) -> DataFrame:
    """The ledger grid over the rows of :func:`under_hours_exceptions` only."""
    return hours_grid(under_hours_exceptions(ledger, job_rules))


def search_ledger(ledger: DataFrame, org_units: DataFrame, term: str,
                  policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Rows whose personnel number, department name or user category name contains ``term``.

    Case is ignored on both sides; there is no trimming; a missing name never
    matches.
    """
    depts = bounded_broadcast(unit_names(org_units, "department", "department_id", "department_name"),
                              policy.broadcast_row_limit)
    cats = bounded_broadcast(unit_names(org_units, "user_category", "user_category_id", "user_category_name"),
                             policy.broadcast_row_limit)
    needle = F.lit(term.lower())
    hit = (
        F.lower("personnel_no").contains(needle)
        | F.coalesce(F.lower("department_name").contains(needle), F.lit(False))
        | F.coalesce(F.lower("user_category_name").contains(needle), F.lit(False))
    )
    return ledger.join(depts, "department_id", "left").join(cats, "user_category_id", "left").where(hit)


def sync_run_summary(acks: DataFrame) -> DataFrame:
    """Per send run: ack rows, failures, and success when none failed."""
    return acks.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("error")).alias("n_failed"),
    ).withColumn("success", F.col("n_failed") == 0)


def sync_run_failures(acks: DataFrame) -> DataFrame:
    """The rejected ack rows of every run, repeats kept, with the run's failure count."""
    failed = acks.where(F.col("error"))
    counts = failed.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_failed"))
    return failed.join(counts, "run_id")


def replay_scope(ledger: DataFrame, acks: DataFrame, run_id: int) -> tuple[DataFrame, object, object]:
    """What an earlier send run covered: its user categories and the first and last work date.

    The run's acks are matched to ledger rows as in :func:`apply_acks`.
    Returns ``(categories, start, end)``; the dates are one aggregate row.
    """
    keys = (
        acks.where(F.col("run_id") == run_id)
        .withColumn("work_date", F.expr("try_to_date(substring(trans_date, 1, 10), 'yyyy-MM-dd')"))
        .select("personnel_no", "work_date", "job_code").distinct()
    )
    rows = ledger.join(keys, ["personnel_no", "work_date", "job_code"], "left_semi")
    bounds = rows.agg(F.min("work_date"), F.max("work_date")).first()
    return rows.select("user_category_id").distinct(), bounds[0], bounds[1]


def replay_run(billable_for, ledger: DataFrame, acks: DataFrame, run_id: int) -> DataFrame:
    """The billable rows of an earlier run's user categories and dates, recomputed.

    ``billable_for(start, end)`` computes billable hours for a date range;
    the rows are kept for the categories the run sent.  A run that matches
    no ledger row recomputes nothing.
    """
    categories, start, end = replay_scope(ledger, acks, run_id)
    if start is None:
        return billable_for(None, None).limit(0)
    rows = billable_for(start, end)
    return rows.join(F.broadcast(categories), "user_category_id", "left_semi").select(*rows.columns)


def replay_worker(billable: DataFrame, personnel: str, start, end) -> DataFrame:
    """The billable rows of one worker (by personnel number) within ``[start, end]``."""
    return billable.where(
        (F.col("personnel_no") == personnel) & F.col("work_date").between(F.lit(start), F.lit(end))
    )


def billing_drift(ledger: DataFrame, billable: DataFrame) -> DataFrame:
    """Worker-days already sent to the ERP whose billable hours have changed since.

    A merge never touches synced rows, so late entries and changed rules leave
    the ERP with hours that are no longer due.  ``difference`` is what is due
    less what was sent, over all jobs of the day.
    """
    key, total = ["personnel_no", "work_date"], F.sum("hours").cast("decimal(10,1)")
    sent = ledger.where("synced").groupBy(*key).agg(total.alias("sent_hours"))
    due = billable.groupBy(*key).agg(total.alias("due_hours"))
    both = sent.join(due, key, "left").withColumn("due_hours", F.coalesce("due_hours", F.lit(0).cast("decimal(10,1)")))
    difference = (F.col("due_hours") - F.col("sent_hours")).cast("decimal(10,1)")
    return both.withColumn("difference", difference).where("difference <> 0")


def job_period_summary(timesheet: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per job and pay period: who clocked how many hours, and how many were billed, sent, are waiting or were refused.

    Both sides are summed before they meet.  Days are rounded to half hours before the sum.
    """
    key, hours = ["job_code", "period_start"], "decimal(12,1)"
    clocked = timesheet.where("job_code is not null").groupBy("job_code", pay_period_start("work_date").alias("period_start")).agg(
        F.count_distinct(F.when(F.col("minutes") > 0, F.col("user_id"))).alias("n_workers"), F.sum(half_hour_hours("minutes")).alias("clocked_hours"),
    )
    in_state = lambda state: F.sum(F.when(F.col("state") == state, F.col("hours")))
    billed = ledger_by_state(ledger).groupBy("job_code", pay_period_start("work_date").alias("period_start")).agg(
        F.sum("hours").alias("billed_hours"), in_state("completed").alias("synced_hours"),
        in_state("sendable").alias("sendable_hours"), in_state("failed").alias("failed_hours"),
    )
    sums = ["clocked_hours", "billed_hours", "synced_hours", "sendable_hours", "failed_hours"]
    return clocked.join(billed, key, "full_outer").select(
        *key, F.coalesce("n_workers", F.lit(0)).cast("long").alias("n_workers"), *[F.coalesce(F.col(c), F.lit(0)).cast(hours).alias(c) for c in sums],
    )
