"""Master-data, workforce, feed and audit operators on small rows built here.

All names, ids, codes, addresses and request bodies below are made up for
the test.  Each case states the expected result by hand (a brute-force
answer over a handful of rows) and includes odd rows: blanks, repeats,
unknown codes and keys that move.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tallysheet.operators import audit as au
from tallysheet.operators import feeds as fd
from tallysheet.operators import masterdata as md
from tallysheet.operators import workforce as wf
from tallysheet.schemas import JOB_RULES, JOB_TIME, JOBS, LEAVES, WORKERS

D = dt.date
AS_OF = D(2024, 3, 31)


def jobs(spark):
    return spark.createDataFrame([
        (1, "PRJ-000001", "Camp one", D(2023, 1, 1), D(2025, 1, 1)),
        (5, "ERP-24-05-0167", "Bus five", D(2023, 1, 1), D(2024, 6, 30)),
    ], JOBS)


def test_register_jobs_one_outcome_per_row_and_ids_after_the_highest(spark):
    new = spark.createDataFrame([
        (1, "ERP-24-05-167", "Taken after conforming", D(2024, 1, 1)),
        (2, "PRJ-000009", "  New job!  ", None),
        (3, "PRJ-000009", "Repeat", None),
        (4, "   ", "Blank code", None),
        (5, "PRJ-000008", "Another (new) [job]", D(2024, 2, 1)),
    ], "seq long, job_code string, name string, from_date date")
    rules = spark.createDataFrame([], JOB_RULES)
    next_jobs, next_rules, outcomes = md.register_jobs(jobs(spark), rules, new, AS_OF)
    got = {r.seq: (r.status, r.message) for r in outcomes.collect()}
    assert got[1] == ("failed", "job_code exists")
    assert got[2] == ("ok", None) and got[5] == ("ok", None)
    assert got[3][0] == "failed" and "repeated" in got[3][1]
    assert got[4][0] == "failed"
    added = {r.job_code: r for r in next_jobs.where(F.col("job_id") > 5).collect()}
    assert {c: r.job_id for c, r in added.items()} == {"PRJ-000008": 6, "PRJ-000009": 7}
    assert added["PRJ-000009"].name == "New job" and added["PRJ-000009"].from_date == AS_OF
    assert added["PRJ-000008"].to_date == D(2034, 3, 31)
    assert next_jobs.count() == 4
    seeded = {r.job_code: r for r in next_rules.collect()}
    assert set(seeded) == {"PRJ-000008", "PRJ-000009"}
    assert float(seeded["PRJ-000008"].max_hours) == 11.0 and seeded["PRJ-000008"].project_type == "Camp"


def test_import_jobs_rejects_long_codes_and_taken_ids(spark):
    rows = spark.createDataFrame([
        (1, 10, "IMP-PRJ-000001", "Imported #1", D(2024, 1, 1), D(2024, 12, 31)),
        (2, 11, "IMP-ERP-24-05-0167", "Too long", D(2024, 1, 1), D(2024, 12, 31)),
        (3, 1, "IMP-X", "Id taken", D(2024, 1, 1), D(2024, 12, 31)),
        (4, 12, "PRJ-000001", "Code taken", D(2024, 1, 1), D(2024, 12, 31)),
    ], "seq long, job_id long, job_code string, name string, from_date date, to_date date")
    next_jobs, outcomes = md.import_jobs(jobs(spark), rows)
    got = {r.seq: r.status for r in outcomes.collect()}
    assert got == {1: "ok", 2: "failed", 3: "failed", 4: "failed"}
    assert next_jobs.where(F.col("job_id") == 10).first().name == "Imported1"
    assert next_jobs.count() == 3


def test_import_jobs_rejects_repeats_within_the_feed(spark):
    day = D(2024, 1, 1)
    rows = spark.createDataFrame([(1, 20, "NEW-1", "One", day, day), (2, 20, "NEW-2", "Same id", day, day), (3, 21, "NEW-1", "Same code", day, day)],
                                 "seq long, job_id long, job_code string, name string, from_date date, to_date date")
    next_jobs, outcomes = md.import_jobs(jobs(spark), rows)
    assert {r.seq: r.status for r in outcomes.collect()} == {1: "ok", 2: "failed", 3: "failed"}
    assert next_jobs.where(F.col("job_id") >= 20).count() == 1


def test_amend_jobs_clips_assignments_to_an_earlier_end(spark):
    assignments = spark.createDataFrame([
        ("WK1", "ERP-24-05-0167", D(2024, 1, 1), D(2024, 6, 30)),
        ("WK2", "ERP-24-05-0167", D(2024, 5, 1), D(2024, 6, 1)),
        ("WK3", "PRJ-000001", D(2024, 1, 1), D(2024, 12, 31)),
    ], "user_id string, job_code string, from_date date, to_date date")
    changes = spark.createDataFrame([
        (1, "ERP-24-05-0167", "First", None, D(2024, 4, 15)),
        (2, "ERP-24-05-0167", None, None, D(2024, 3, 31)),
    ], "seq long, job_code string, name string, from_date date, to_date date")
    next_jobs, clipped = md.amend_jobs(jobs(spark), assignments, changes)
    job = next_jobs.where(F.col("job_id") == 5).first()
    assert job.to_date == D(2024, 3, 31) and job.name == "Bus five"
    got = sorted((r.user_id, r.to_date) for r in clipped.collect())
    assert got == [("WK1", D(2024, 3, 31)), ("WK3", D(2024, 12, 31))]


def test_onboard_workers_first_failure_wins(spark):
    workers = spark.createDataFrame([("WK0000001", "Ann", True, 1, 10, 2, 1, 1, 1, None)], WORKERS)
    codes = spark.createDataFrame([
        ("branch", "BRA-1", 1), ("department", "DEP-10", 10), ("designation", "DES-1", 1),
        ("designation", "DES-1", 1),
    ], "kind string, code string, id int")
    new = spark.createDataFrame([
        (1, "NW0000001", "Bea", "BRA-1", "DEP-10", "DES-1", 2, 1, 1),
        (2, "NW0000002", "Cal", "BRA-9", "DEP-99", "DES-1", 2, 1, 1),
        (3, "NW0000003", "Dee", "BRA-1", "DEP-99", "DES-9", 2, 1, 1),
        (4, "NW0000004", "Eve", "BRA-1", "DEP-10", "DES-1", 1, 1, 1),
        (5, "WK0000001", "Ann", "BRA-1", "DEP-10", "DES-1", 3, 1, 1),
        (6, "NW0000001", "Bea again", "BRA-1", "DEP-10", "DES-1", 2, 1, 1),
        (7, "NW0000007", "  ", "BRA-1", "DEP-10", "DES-1", 2, 1, 1),
    ], "seq long, user_id string, name string, branch_code string, department_code string, "
       "designation_code string, user_category_id int, employee_category_id int, section_id int")
    added, outcomes = wf.onboard_workers(workers, new, codes)
    got = {r.seq: r.message for r in outcomes.collect()}
    assert got[1] is None
    assert got[2] == "unknown branch"
    assert got[3] == "unknown department"
    assert got[4] == "user category not 2 or 3"
    assert got[5] == "worker exists" and got[6] == "worker exists"
    assert got[7] == "name is empty"
    assert [(r.user_id, r.enabled, r.department_id) for r in added.collect()] == [("NW0000001", True, 10)]


def test_amend_workers_last_non_null_value_and_status(spark):
    workers = spark.createDataFrame([
        ("WK1", "Ann Long-Name Example", True, 1, 10, 2, 1, 1, 1, None),
        ("WK2", "Bo", True, 1, 10, 2, 1, 1, 1, None),
        ("WK3", "Cy", False, 1, 10, 2, 1, 1, 1, None),
    ], WORKERS)
    changes = spark.createDataFrame([
        (1, "WK1", "ANN", 11, None, "1"),
        (2, "WK1", None, 12, None, None),
        (1, "WK2", None, None, 5, "0"),
    ], "seq long, user_id string, name string, department_id int, designation_id int, status string")
    out = {r.user_id: r for r in wf.amend_workers(workers, changes, ["name", "department_id", "designation_id"]).collect()}
    assert (out["WK1"].name, out["WK1"].department_id, out["WK1"].enabled) == ("ANN", 12, True)
    assert (out["WK2"].designation_id, out["WK2"].enabled) == (5, False)
    assert (out["WK3"].enabled, out["WK3"].changed) == (False, False)
    assert out["WK1"].short_name == "ANN"


def test_resolve_designations_reuses_equal_names_and_numbers_new_ones(spark):
    designations = spark.createDataFrame([(1, "Welder"), (4, "Site Engineer")], "id int, name string")
    uploaded = spark.createDataFrame([
        (1, "  WELDER!! "), (2, "Rigger"), (3, "   "), (4, "Foreman"), (5, "rigger"),
    ], "seq long, name string")
    got = {r.seq: (r.designation, r.designation_id, r.is_new)
           for r in wf.resolve_designations(designations, uploaded).collect()}
    assert got[1] == ("WELDER", 1, False)
    assert got[4] == ("Foreman", 6, True)
    assert got[2][1] == got[5][1] == 7
    assert got[3] == ("Default Designation", 5, True)


def test_link_positions_rejects_linked_positions_before_unknown_ids(spark):
    links = spark.createDataFrame([("POS-1", 1)], "position string, designation_id int")
    designations = spark.createDataFrame([(1, "Welder"), (2, "Rigger")], "id int, name string")
    requests = spark.createDataFrame([
        (1, "POS-1", 99), (2, "POS-2", 2), (3, "POS-2", 1), (4, "POS-3", 99),
    ], "seq long, position string, designation_id int")
    next_links, outcomes = wf.link_positions(links, designations, requests)
    got = {r.seq: r.message for r in outcomes.collect()}
    assert got == {1: "position already linked", 2: None, 3: "position already linked", 4: "unknown designation id"}
    assert sorted(tuple(r) for r in next_links.collect()) == [("POS-1", 1), ("POS-2", 2)]


def test_leave_changes_follow_an_amended_start(spark):
    leaves = spark.createDataFrame([
        ("WK1", D(2024, 1, 10), D(2024, 1, 12), "AL"),
        ("WK1", D(2024, 2, 1), D(2024, 2, 2), "SL"),
        ("WK2", D(2024, 1, 5), D(2024, 1, 5), "AL"),
    ], LEAVES)
    changes = spark.createDataFrame([
        (1, "WK1", "amend", D(2024, 1, 10), D(2024, 1, 11), None),
        (2, "WK1", "cancel", D(2024, 1, 11), None, None),
        (3, "WK1", "add", None, D(2024, 3, 1), D(2024, 3, 3)),
        (4, "WK1", "cancel", D(2024, 5, 5), None, None),
    ], "seq long, user_id string, op string, key_date date, from_date date, to_date date")
    got = sorted(tuple(r) for r in wf.apply_leave_changes(leaves, changes).collect())
    assert got == [
        ("WK1", D(2024, 2, 1), D(2024, 2, 2), "SL"),
        ("WK1", D(2024, 3, 1), D(2024, 3, 3), "L"),
        ("WK2", D(2024, 1, 5), D(2024, 1, 5), "AL"),
    ]


def test_flatten_feed_round_trips_documents(spark):
    entries = [
        {"user_id": "WK1", "date": "2024-01-02", "job_code": "PRJ-000001", "hours": "8:30"},
        {"user_id": "WK1", "date": "2024-01-02", "job_code": None, "hours": "0:15"},
        {"user_id": "WK2", "date": "2024-01-03", "job_code": "PRJ-000002", "hours": "10:00"},
    ]
    docs = spark.createDataFrame(
        [(json.dumps({"timesheet": entries[:2]}),), (json.dumps({"timesheet": entries[2:]}),), ("not json",)],
        "doc string",
    )
    got = sorted(((r.user_id, r.work_date.isoformat(), r.job_code, r.hours) for r in fd.flatten_feed(docs).collect()),
                 key=repr)
    want = sorted(((e["user_id"], e["date"], e["job_code"], e["hours"]) for e in entries), key=repr)
    assert got == want
    assert fd.bad_documents(docs).count() == 1


def test_a_plan_is_shuffled_before_its_dates_become_rows(spark):
    wide = spark.createDataFrame([(1, "WK1", "A", "B"), (2, "WK1", "C", " ")], "seq long, user_id string, `2024-01-01` string, `2024-01-02` string")
    plan = fd.unpivot_plan(wide)
    tree = plan._jdf.queryExecution().executedPlan().toString()
    assert tree.index("Expand") < tree.index("Exchange")  # the tree names the last step first
    assert sorted(r.job_code for r in plan.collect()) == ["B", "C"]


def test_unpivot_plan_last_row_wins_and_fills_missing_jobs(spark):
    wide = spark.createDataFrame([
        (1, "WK1", "PRJ-1", "", "PRJ-2"),
        (2, "WK1", None, "PRJ-3", " prj-9 "),
        (1, "WK2", "PRJ-4", None, None),
    ], "seq long, user_id string, `2024-01-01` string, `2024-01-02` string, `2024-01-03` string")
    plan = fd.unpivot_plan(wide)
    got = sorted((r.user_id, r.work_date.isoformat(), r.job_code) for r in plan.collect())
    assert got == [
        ("WK1", "2024-01-01", "PRJ-1"), ("WK1", "2024-01-02", "PRJ-3"), ("WK1", "2024-01-03", "prj-9"),
        ("WK2", "2024-01-01", "PRJ-4"),
    ]
    job_time = spark.createDataFrame([
        ("WK1", D(2024, 1, 2), None, 60, dt.datetime(2024, 1, 2, 20)),
        ("WK1", D(2024, 1, 2), "PRJ-7", 60, dt.datetime(2024, 1, 2, 20)),
        ("WK3", D(2024, 1, 2), None, 60, dt.datetime(2024, 1, 2, 20)),
    ], JOB_TIME)
    filled = sorted(((r.user_id, r.job_code, r.filled) for r in fd.fill_job_from_plan(job_time, plan).collect()),
                    key=repr)
    assert filled == [("WK1", "PRJ-3", True), ("WK1", "PRJ-7", False), ("WK3", None, False)]


def test_audit_events_and_search(spark):
    t0 = dt.datetime(2024, 1, 5, 9, 0)
    requests = spark.createDataFrame([
        (1, t0, "POST", "/api/jobs/assign", "::ffff:10.0.0.7", "planner1", "x" * 1500, None, "{}",
         t0 + dt.timedelta(seconds=2), None),
        (2, t0 + dt.timedelta(minutes=1), "POST", "/api/jobs/assign", "10.0.0.8", "planner2", "{}", "{}", "{}",
         t0 + dt.timedelta(minutes=1, seconds=1), "bad date"),
        (3, t0 + dt.timedelta(minutes=2), "GET", "/api/jobs", "::1", "planner1", None, None, None, None, None),
    ], "request_id long, ts timestamp_ntz, method string, url string, client_ip string, user string, body string, "
       "query string, params string, finished_at timestamp_ntz, error string")
    events = au.build_audit_events(requests)
    rows = {(r.request_id, r.status): r for r in events.collect()}
    assert set(rows) == {(1, "Pending"), (1, "Success"), (2, "Pending"), (2, "Failed"), (3, "Pending")}
    assert rows[(1, "Success")].ip == "10.0.0.7" and rows[(3, "Pending")].ip == "1"
    assert len(rows[(1, "Pending")].text) == 1000
    assert rows[(2, "Failed")].type == "Error" and rows[(2, "Failed")].text.endswith("bad date")
    found = au.audit_search(events, {"created_by": "planner1", "method": " "}, t0, t0 + dt.timedelta(hours=1))
    assert [(r.request_id, r.status) for r in found.collect()] == [(3, "Pending"), (1, "Success"), (1, "Pending")]


def test_leave_changes_in_rounds_match_one_fold(spark):
    leaves = spark.createDataFrame([
        ("WK1", D(2024, 1, 10), D(2024, 1, 12), "AL"),
        ("WK2", D(2024, 1, 5), D(2024, 1, 5), "AL"),
    ], LEAVES)
    changes = spark.createDataFrame([
        (1, "WK1", "amend", D(2024, 1, 10), D(2024, 1, 11), None),
        (2, "WK1", "add", None, D(2024, 3, 1), D(2024, 3, 3)),
        (3, "WK1", "amend", D(2024, 1, 11), D(2024, 1, 15), D(2024, 1, 16)),
        (4, "WK1", "cancel", D(2024, 3, 1), None, None),
        (5, "WK2", "add", None, D(2024, 2, 1), D(2024, 2, 2)),
    ], "seq long, user_id string, op string, key_date date, from_date date, to_date date")
    whole = sorted(tuple(r) for r in wf.apply_leave_changes(leaves, changes).collect())
    assert whole == [
        ("WK1", D(2024, 1, 15), D(2024, 1, 16), "AL"),
        ("WK2", D(2024, 1, 5), D(2024, 1, 5), "AL"),
        ("WK2", D(2024, 2, 1), D(2024, 2, 2), "L"),
    ]
    for size in (1, 2):
        assert sorted(tuple(r) for r in wf.apply_leave_changes(leaves, changes, round_size=size).collect()) == whole
