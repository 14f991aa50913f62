"""Business constants, gathered in one frozen object.

Every operator takes its constants from a :class:`Policy` so that a site with
other branches, thresholds or batch sizes passes its own instead of editing
code.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Policy:
    # Branch whose enabled workers get a daily timesheet row.
    roster_branch: int = 1
    # Branch whose clock punches feed the punch report.
    punch_branch: int = 9
    # Rounded hours at and above which break, travel, deductions and the cap apply.
    full_day_hours: int = 8
    # Break hours assumed when a job has no rule or a null break.
    default_break_hours: float = 1.0
    # Travel hours assumed when a job has no rule.
    default_travel_hours: float = 0.0
    # Slack, in minutes, added to the eligibility threshold.
    threshold_slack_minutes: int = 15
    # Ledger rows per ERP payload.
    batch_size: int = 100
    # Days before as_of that the nightly refresh rebuilds (the window is look_back + 1 days).
    look_back_days: int = 34
    # Rows of the report grids and listings per page.
    page_size: int = 500
    # Category written on ledger rows built from the timesheet.
    ledger_category: str = "Timesheet"
    # Largest dimension table, in rows, that operators broadcast.
    broadcast_row_limit: int = 1_000_000


DEFAULT_POLICY = Policy()
