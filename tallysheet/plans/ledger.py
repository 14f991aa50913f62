"""Jobs over the ledger: merge, export, acknowledge, and the ledger reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallysheet.operators import ledger as lg
from tallysheet.operators.common import number_rows as numbered
from tallysheet.plans.defaults import END, START
from tallysheet.plans.timesheet import billable_of, timesheet_of
from tallysheet.session import run_dir
from tallysheet.sources.sinks import write_payloads, write_version
from tallysheet.sources.tables import Tables

SEARCH_TERM = "wk-000001"


def merged_ledger(t: Tables) -> DataFrame:
    return lg.merge_ledger(t.ledger, billable_of(t, START, END), START, END)


def merge_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger after merging the quarter's billable hours (not written)."""
    return merged_ledger(Tables(spark, data_dir)).select(*lg.MERGED_COLUMNS)


def ledger_run(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Merge the quarter's billable hours and write the result as a new ledger version.

    A stopped run is resumed by naming its ``folder``; by default each run has a new one.
    """
    out = folder or run_dir(spark, "ledger_run")
    return write_version(merged_ledger(Tables(spark, data_dir)), f"{out}/ledger").select(*lg.MERGED_COLUMNS)


def export_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sendable rows numbered into batches; the batch payloads are written as JSON lines."""
    t = Tables(spark, data_dir)
    out = run_dir(spark, "export_batches")
    batches = write_version(lg.export_batches(t.ledger), f"{out}/batches")
    write_payloads(lg.batch_payloads(batches), f"{out}/payloads")
    return batches


def apply_acks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger with the acknowledgements recorded; outcomes and the new version are written."""
    t = Tables(spark, data_dir)
    out = run_dir(spark, "apply_acks")
    next_ledger, outcomes = lg.apply_acks(t.ledger, t.acks)
    write_version(outcomes, f"{out}/outcomes")
    written = write_version(next_ledger, f"{out}/ledger")
    return written.select("id", "personnel_no", "work_date", "job_code", "hours", "synced", "error", "error_text")


def ledger_sync_cycle(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Merge, export and acknowledge in one cycle; each step's table is written before the next.

    Every step writes into the cycle's ``folder`` (a new one by default) and
    skips a step whose output is already complete, so a rerun after a stop
    that names the same folder neither merges twice nor sends a batch twice.
    """
    t = Tables(spark, data_dir)
    out = folder or run_dir(spark, "ledger_sync_cycle")
    merged = write_version(merged_ledger(t), f"{out}/merged").drop("change")
    batches = write_version(lg.export_batches(merged), f"{out}/batches")
    write_payloads(lg.batch_payloads(batches), f"{out}/payloads")
    acked, outcomes = lg.apply_acks(merged, t.acks)
    write_version(outcomes, f"{out}/ack_outcomes")
    acked = write_version(acked, f"{out}/acked")
    return acked.join(batches.select("id", "batch_no"), "id", "left").select(
        "personnel_no", "work_date", "job_code", "hours", "department_id", "user_category_id",
        "synced", "error", "error_text", "batch_no",
    )


def purge_small_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows that remain after removing unsynced rows under one hour."""
    return lg.purge_small_entries(Tables(spark, data_dir).ledger).select(
        "id", "personnel_no", "work_date", "job_code", "hours", "synced", "error"
    )


def duplicate_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows of worker-days that have more than one row."""
    return lg.duplicate_days(Tables(spark, data_dir).ledger).select(
        "id", "personnel_no", "work_date", "job_code", "hours", "synced", "n_rows"
    )


def ledger_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger row with its sync state."""
    return lg.ledger_by_state(Tables(spark, data_dir).ledger).select(
        "id", "personnel_no", "work_date", "hours", "state"
    )


def pending_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sendable rows per department, user category and pay period."""
    return lg.pending_summary(Tables(spark, data_dir).ledger)


def number_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serial numbers of the ledger in date, personnel number and id order."""
    led = Tables(spark, data_dir).ledger.select("id", "work_date", "personnel_no")
    return numbered(led, ["work_date", "personnel_no", "id"]).select("id", "row_no")


def assign_pay_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ledger row with the pay period of its user category."""
    return lg.assign_pay_periods(Tables(spark, data_dir).ledger).select(
        "id", "work_date", "user_category_id", "period_start", "period_end"
    )


def sync_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, failures and success per send run."""
    return lg.sync_run_summary(Tables(spark, data_dir).acks)


def sync_run_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected ack rows with their run's failure count."""
    return lg.sync_run_failures(Tables(spark, data_dir).acks).select(
        "run_id", "personnel_no", "trans_date", "job_code", "error_text", "n_failed"
    )


def under_hours_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsynced ledger rows billed below their job's cap."""
    t = Tables(spark, data_dir)
    return lg.under_hours_exceptions(t.ledger, t.job_rules).select(
        "id", "personnel_no", "work_date", "job_code", "hours", "max_hours", "error"
    )


def ledger_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsynced ledger hours as a pay-period grid."""
    return lg.ledger_grid(Tables(spark, data_dir).ledger)


def exception_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grid of unsynced rows billed below their job's cap."""
    t = Tables(spark, data_dir)
    return lg.exception_grid(t.ledger, t.job_rules)


def search_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows matching the search term in personnel number, department or category name."""
    t = Tables(spark, data_dir)
    return lg.search_ledger(t.ledger, t.org_units, SEARCH_TERM).select(
        "id", "personnel_no", "work_date", "department_name", "synced", "error"
    )


def replay_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The billable rows of the first send run's categories and dates, recomputed from the timesheet."""
    t = Tables(spark, data_dir)
    first_run = t.acks.agg(F.min("run_id")).first()[0]

    def billable_for(start, end):
        return billable_of(t, start or START, end or END)

    return lg.replay_run(billable_for, t.ledger, t.acks, first_run)


def billing_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sent worker-days of which the quarter's billable hours now differ."""
    t = Tables(spark, data_dir)
    return lg.billing_drift(t.ledger, billable_of(t))


def job_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clocked and billed hours per job and pay period."""
    t = Tables(spark, data_dir)
    return lg.job_period_summary(timesheet_of(t), t.ledger)
