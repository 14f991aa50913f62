"""Master data jobs: rule and deduction checks, rule seeding and search, and the ERP feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallysheet.operators import feeds as fd
from tallysheet.operators import masterdata as md
from tallysheet.operators.common import number_rows
from tallysheet.session import run_dir
from tallysheet.sources.sinks import write_outcomes, write_version
from tallysheet.sources.tables import Tables

RULE_SEARCH_TERM = "ERP-24"
DEDUCTION_SEARCH_TERM = "An"


def validate_job_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every job rule with its status."""
    return md.validate_job_rules(Tables(spark, data_dir).job_rules).select("job_code", "status", "message")


def validate_deductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every deduction with its status."""
    return md.validate_deductions(Tables(spark, data_dir).deductions).select("user_id", "status", "message")


def seed_job_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed rules for every job of the master."""
    return md.seed_job_rules(Tables(spark, data_dir).jobs)


def search_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job rules matching the search term in code, project type or department name."""
    t = Tables(spark, data_dir)
    return md.search_rules(t.job_rules, t.org_units, RULE_SEARCH_TERM).select("job_code", "project_type", "max_hours")


def conform_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job time in the ERP's conventions."""
    return fd.conform_feed(Tables(spark, data_dir).job_time)


def apply_deduction_changes(deductions: DataFrame, changes: DataFrame, folder: str) -> DataFrame:
    """Upsert a deduction change feed; the outcomes and the new version are written under ``folder``."""
    next_rows, outcomes = md.upsert_deductions(deductions, changes)
    write_version(outcomes, f"{folder}/outcomes")
    return write_version(next_rows, f"{folder}/deductions")


def apply_rule_changes(rules: DataFrame, changes: DataFrame, folder: str) -> DataFrame:
    """Apply job rule changes; the outcomes and the new version are written under ``folder``."""
    next_rules, outcomes = md.update_job_rules(rules, changes)
    write_version(outcomes, f"{folder}/outcomes")
    return write_version(next_rules, f"{folder}/job_rules")


RULE_FILE = T.StructType([
    T.StructField("job_code", T.StringType()),
    T.StructField("max_hours", T.StringType()),
    T.StructField("break_hours", T.StringType()),
    T.StructField("travel_hours", T.StringType()),
])

DEDUCTION_FILE = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("from_date", T.StringType()),
    T.StructField("to_date", T.StringType()),
    T.StructField("hours_per_day", T.StringType()),
    T.StructField("remarks", T.StringType()),
    T.StructField("department_id", T.StringType()),
])


def _read_upload(spark: SparkSession, path: str, schema: T.StructType, folder: str) -> DataFrame:
    """Uploaded CSV files with a header, every field as text, numbered in ``seq`` by file name and line.

    Blank lines are skipped by the reader.  Lines with too many or too few
    fields are written to ``malformed`` under ``folder`` and not returned.
    The files may lie anywhere, also in ``folder``: numbered rows go to a new
    folder of their own.
    """
    given = T.StructType([*schema.fields, T.StructField("line", T.StringType())])
    options = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "columnNameOfCorruptRecord": "line"}
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_at")]
    rows = spark.read.schema(given).options(**options).csv(path).select(*given.names, *place)
    numbered = write_version(number_rows(rows, ["_file", "_block", "_at"], "seq"), run_dir(spark, "numbered_upload"))
    write_version(numbered.where("line is not null").select("seq", F.col("_file").alias("file"), "line"), f"{folder}/malformed")
    return numbered.where("line is null").select(*schema.names, "seq")


def upload_job_rules(spark: SparkSession, path: str, rules: DataFrame, folder: str) -> DataFrame:
    """Read a job rule CSV, apply its valid rows to existing rules, and write success and failure files.

    Hours that are not numbers count as missing and fail validation.
    Returns the new rules, also written under ``folder``.
    """
    upload = _read_upload(spark, path, RULE_FILE, folder)
    changes = upload.select(
        "seq", F.trim("job_code").alias("job_code"),
        *[F.expr(f"try_cast({c} AS decimal(10,3))").alias(c) for c in md.HOUR_FIELDS],
    )
    next_rules, outcomes = md.update_job_rules(rules, changes)
    write_outcomes(outcomes.join(upload.drop("job_code"), "seq"), f"{folder}/outcomes")
    return write_version(next_rules, f"{folder}/job_rules")


def upload_deductions(spark: SparkSession, path: str, deductions: DataFrame, folder: str) -> DataFrame:
    """Read a deduction CSV, upsert its valid rows by worker, and write success and failure files."""
    upload = _read_upload(spark, path, DEDUCTION_FILE, folder)
    changes = upload.select(
        "seq", F.trim("user_id").alias("user_id"), "user_name",
        F.expr("try_to_date(from_date, 'yyyy-MM-dd')").alias("from_date"),
        F.expr("try_to_date(to_date, 'yyyy-MM-dd')").alias("to_date"),
        F.expr("try_cast(hours_per_day AS decimal(10,3))").alias("hours_per_day"),
        "remarks",
        F.expr("try_cast(department_id AS int)").alias("department_id"),
    )
    next_rows, outcomes = md.upsert_deductions(deductions, changes)
    write_outcomes(outcomes.join(upload.drop("user_id"), "seq"), f"{folder}/outcomes")
    return write_version(next_rows, f"{folder}/deductions")


def search_deductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour deductions whose worker id or name contains the search term, ignoring case."""
    return md.search_text(Tables(spark, data_dir).deductions, ["user_id", "user_name"], DEDUCTION_SEARCH_TERM)


def _write_document_billing(entries: DataFrame, folder: str) -> DataFrame:
    """Price the good entries; the malformed ones are written beside them with their document and reason."""
    write_version(entries.where("reason is not null").drop("work_date", "entry_hours"), f"{folder}/malformed")
    return write_version(fd.document_billing(entries), f"{folder}/rows")


def document_billing_run(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The ERP's rows from the attendance system's timesheet documents; malformed entries are set aside."""
    entries = fd.document_entries(Tables(spark, data_dir).timesheet_docs)
    return _write_document_billing(entries, folder or run_dir(spark, "document_billing_run"))


def replay_worker(spark: SparkSession, data_dir: str, worker: str = "WK0000001", start: dt.date = dt.date(2024, 1, 1),
                  end: dt.date = dt.date(2024, 1, 31)) -> DataFrame:
    """The rows of one worker and date range again, to send them once more."""
    entries = fd.document_entries(Tables(spark, data_dir).timesheet_docs)
    own = entries.where((F.col("userid") == worker) & F.col("work_date").between(F.lit(start), F.lit(end)))
    return fd.document_billing(own)
