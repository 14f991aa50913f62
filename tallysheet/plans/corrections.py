"""Correction jobs: upload a correction file, and search its log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallysheet.operators import corrections as cr
from tallysheet.plans.defaults import AS_OF
from tallysheet.session import run_dir
from tallysheet.sources.sinks import write_version
from tallysheet.sources.tables import Tables


def read_correction_file(spark: SparkSession, path: str) -> DataFrame:
    """A correction CSV with a header, read with its explicit schema; blank lines are skipped."""
    return (
        spark.read.schema(cr.CORRECTION_FILE)
        .options(header=True, mode="PERMISSIVE", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(path)
    )


def upload_corrections(spark: SparkSession, path: str, as_of, created_by: str, created_at: dt.datetime,
                       folder: str) -> DataFrame:
    """Validate a correction file as a whole, write its punches when it passes, and log every row.

    Returns the log rows of this upload.  The punches and the log are written
    as new versions under ``folder``; a rerun reuses complete ones.
    """
    checked = cr.validate_corrections(read_correction_file(spark, path), as_of)
    log = write_version(cr.correction_log(checked, created_by, created_at), f"{folder}/log")
    write_version(cr.corrections_to_punches(checked.where("file_ok")), f"{folder}/punches")
    return log


def corrected_punch_report(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Shifts with the punches of all accepted correction files; rejected rows and a history of attempts are written."""
    t, out = Tables(spark, data_dir), folder or run_dir(spark, "corrected_punch_report")
    checked = write_version(cr.validate_corrections(t.corrections, AS_OF, file="file_id"), f"{out}/checked")
    write_version(checked.where("status = 'failed'").select(*t.corrections.columns, "message"), f"{out}/rejected")
    write_version(cr.correction_log(checked, "upload", dt.datetime.combine(AS_OF, dt.time())), f"{out}/history")
    return cr.corrected_shifts(t.punches, checked)
