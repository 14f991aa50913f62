"""Clock punch jobs for branch 9."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallysheet.operators import presence as pr
from tallysheet.operators import punches as pn
from tallysheet.session import run_dir
from tallysheet.sources.tables import Tables
from tallysheet.streaming import presence


def select_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed punches of branch 9 with worker and department names."""
    t = Tables(spark, data_dir)
    return pn.select_punches(t.punches, t.workers, t.org_units)


def pair_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    """IN/OUT pairs of all processed punches."""
    return pn.pair_punches(pn.processed_punches(Tables(spark, data_dir).punches))


def shift_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of all processed punches with their durations."""
    return pn.shift_durations(pn.pair_punches(pn.processed_punches(Tables(spark, data_dir).punches)))


def punch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs and durations of branch 9's processed punches."""
    t = Tables(spark, data_dir)
    return pn.punch_report(t.punches, t.workers, t.org_units)


def missing_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worker-days of branch 9 with an IN that no OUT closed or an OUT that closed nothing."""
    t = Tables(spark, data_dir)
    return pn.open_shifts(pn.punch_report(t.punches, t.workers, t.org_units))


def stream_presence(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Who is on site after all punches, read as a stream; naming the ``folder`` of an earlier run takes in new files only."""
    # Streams take a single file only where a pattern names it; the table may also be a folder of files.
    source = data_dir.rstrip("/") + "/punches.{parquet}"
    return presence.stream_presence(spark, source, Tables(spark, data_dir).workers, folder or run_dir(spark, "stream_presence"))


def clocked_vs_booked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes present beside minutes booked, for every worker-day that has either."""
    return pr.clocked_vs_booked(shift_durations(spark, data_dir), Tables(spark, data_dir).job_time)


def peak_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The greatest number of workers on site at once, per branch and day."""
    return pr.peak_presence(shift_durations(spark, data_dir), Tables(spark, data_dir).workers)
