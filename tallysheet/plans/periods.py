"""Pay period setting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallysheet.operators import periods as pp
from tallysheet.plans.defaults import AS_OF
from tallysheet.plans.ledger import merged_ledger
from tallysheet.sources.sinks import write_version
from tallysheet.sources.tables import Tables


def active_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The active setting used for each department and user category."""
    return pp.active_periods(Tables(spark, data_dir).periods)


def period_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settings with department and user category names."""
    t = Tables(spark, data_dir)
    return pp.period_settings(t.periods, t.org_units).select(
        "id", "department_name", "user_category_name", "trigger_at", "from_date", "to_date", "active"
    )


def validate_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each setting checked: trigger after end, end after start."""
    return pp.validate_periods(Tables(spark, data_dir).periods).select("id", "status", "message")


def roll_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settings after the active ones are moved on by a month."""
    periods = Tables(spark, data_dir).periods
    return pp.roll_periods(periods, pp.active_periods(periods)).select(
        "id", "from_date", "to_date", "trigger_at", "rolled"
    )


def maintain(periods: DataFrame, changes: DataFrame, folder: str) -> DataFrame:
    """Apply insert, patch and delete changes; the outcomes and the new settings are written under ``folder``.

    Returns the new settings, each validated, with its status.
    """
    next_periods, outcomes = pp.maintain_periods(periods, changes)
    write_version(outcomes, f"{folder}/outcomes")
    written = write_version(next_periods, f"{folder}/periods")
    return pp.validate_periods(written).select(
        "id", "department_id", "user_category_id", "trigger_at", "from_date", "to_date", "active", "status"
    )


def period_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync status of each active pay period setting as of 2024-03-31, over the ledger with the quarter merged in."""
    t = Tables(spark, data_dir)
    return pp.period_close(t.periods, merged_ledger(t), AS_OF)
