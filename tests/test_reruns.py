"""Jobs that are run again, and feeds with odd rows.  All rows here are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

from tallysheet.operators import feeds, workforce
from tallysheet.operators import ledger as lg
from tallysheet.plans import ledger as jobs
from tallysheet.schemas import LEDGER, WORKERS
from tests.conftest import data_dir

DAY = dt.date(2024, 1, 9)
MADE = dt.datetime(2024, 1, 10, 3)
BILLABLE = "personnel_no string, work_date date, user_id string, job_code string, hours decimal(4,1), branch_id int, department_id int, user_category_id int"


def entry(id: int, hours: str, synced: bool = False):
    return (id, f"AB-{id}", DAY, "TUN-1", Decimal(hours), "Timesheet", 1, 5, 2, synced, False, None, MADE)


def test_cycle_resumed_in_its_folder_sends_nothing_again(spark, tmp_path):
    first = jobs.ledger_sync_cycle(spark, data_dir("sf0.001"), str(tmp_path)).count()
    files = {path: path.stat().st_mtime_ns for path in Path(tmp_path).rglob("*.txt")}
    assert files
    assert jobs.ledger_sync_cycle(spark, data_dir("sf0.001"), str(tmp_path)).count() == first
    assert {path: path.stat().st_mtime_ns for path in Path(tmp_path).rglob("*.txt")} == files


def test_merge_keeps_when_rows_were_made(spark):
    billable = spark.createDataFrame([("AB-1", DAY, "AB1", "TUN-2", Decimal("7.5"), 1, 5, 2), ("AB-2", DAY, "AB2", "TUN-2", Decimal("8.0"), 1, 5, 2)], BILLABLE)
    merged = {r.id: r for r in lg.merge_ledger(spark.createDataFrame([entry(1, "3.0")], LEDGER), billable).collect()}
    assert (merged[1].hours, merged[1].change, merged[1].created_at) == (Decimal("7.5"), "updated", MADE)
    assert merged[2].change == "inserted" and merged[2].created_at > MADE


def test_feed_entries_with_odd_dates_and_hours(spark):
    doc = '{"timesheet": [{"user_id": "AB1", "date": "9/1/2024", "job_code": "TUN-1", "hours": "x"}, {"user_id": "AB1", "date": "2024-01-09", "job_code": "TUN-1", "hours": "7:20"}]}'
    rows = feeds.flatten_feed(spark.createDataFrame([(doc,)], "doc string"))
    got = rows.select("work_date", feeds.entry_hours("hours")).collect()
    assert [tuple(r) for r in got] == [(None, None), (DAY, Decimal("7.5"))]
    hours = spark.createDataFrame([("7",), ("",), (None,)], "h string").select(feeds.entry_hours("h")).collect()
    assert [r[0] for r in hours] == [Decimal("7.0"), None, None]


def test_worker_feeds_are_conformed(spark):
    workers = spark.createDataFrame([("AB1", "Ida", True, 1, 5, 2, 1, 1, 1, None)], WORKERS)
    changes = spark.createDataFrame([(1, "AB-1", "Ida  Moe 3", "1"), (2, "AB-1", "77", "1")], "seq long, user_id string, name string, status string")
    assert workforce.amend_workers(workers, changes, ["name"]).first().name == "Ida Moe"
