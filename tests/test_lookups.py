"""Listings, searches and uploads over small tables.  All rows and files are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tallysheet.operators import corrections as cr
from tallysheet.operators import workforce as wf
from tallysheet.plans import masterdata as jobs
from tallysheet.schemas import DEDUCTIONS, JOB_RULES, ORG_UNITS, WORKERS
from tallysheet.sources.sinks import write_outcomes

DAY = dt.date(2024, 1, 9)


def workers(spark):
    return spark.createDataFrame([("AB1", "Ida", True, 1, 5, 2, 1, 1, 1, None), ("AB2", "Bo", True, 1, 99, 2, 1, 1, 1, None)], WORKERS)


def units(spark):
    return spark.createDataFrame([("department", 5, "Tunnels"), ("designation", 1, "Welder"), ("designation", 2, "Rigger")], ORG_UNITS)


def test_correction_history_filters_and_names_departments(spark):
    rows = [("AB1", DAY, dt.datetime(2024, 2, 1, 8), "a"), ("AB1", DAY, dt.datetime(2024, 2, 2), "b"), ("AB2", dt.date(2024, 1, 20), dt.datetime(2024, 2, 1, 23, 59), "c")]
    log = spark.createDataFrame(rows, "user_id string, work_date date, created_at timestamp_ntz, mark string")
    find = lambda **given: {r["mark"]: r["department_name"] for r in cr.correction_history(log, workers(spark), units(spark), **given).collect()}
    assert find() == {"a": "Tunnels", "b": "Tunnels", "c": None}
    assert find(created_day=dt.date(2024, 2, 1)) == {"a": "Tunnels", "c": None}
    assert find(user_id="AB1", created_day=dt.date(2024, 2, 2)) == {"b": "Tunnels"}
    assert find(start=dt.date(2024, 1, 10), end=dt.date(2024, 1, 20)) == {"c": None}


def test_correction_applications_by_status_and_their_approval(spark):
    rows = [(1, "AB1", DAY, 7, 1), (2, "AB1", DAY, 7, 2), (3, "AB2", dt.date(2024, 3, 1), 8, 3), (1, "AB1", DAY, 7, 1)]
    apps = spark.createDataFrame(rows, "application_id int, user_id string, work_date date, section_id int, status int")
    find = lambda **given: [(r["application_id"], r["status_name"]) for r in cr.correction_applications(apps, **given).collect()]
    assert find(status="approved") == [(2, "approved")] and find(section_id=8) == [(3, "rejected")]
    assert find(start=DAY, end=DAY, status="pending") == [(1, "pending")] * 2
    approved = cr.approve_applications(apps.where("status = 1")).collect()
    assert [(r["user_id"], r["application_id"], r["status_name"]) for r in approved] == [("AB1", 1, "approved")]


def test_designation_listing(spark):
    links = spark.createDataFrame([("P3", 1), ("P1", 2), ("P2", 1)], "position string, designation_id int")
    find = lambda **given: [(r["position"], r["designation_name"]) for r in wf.designation_listing(links, units(spark).where("kind = 'designation'"), **given).collect()]
    assert find() == [("P1", "Rigger"), ("P2", "Welder"), ("P3", "Welder")]
    assert find(name="WELD", position="P3") == [("P3", "Welder")] and find(designation_id=2) == [("P1", "Rigger")]


def test_units_are_seeded_renamed_and_added(spark):
    used = spark.createDataFrame([("department", 5), ("department", 99), ("section", 4)], "kind string, id int")
    changes = [(1, "department", 5, "Old", "A"), (2, "department", 5, "Bridges", "B"), (3, "branch", 3, "North", "N")]
    synced = wf.sync_org_units(units(spark), used, spark.createDataFrame(changes, "seq long, kind string, id int, name string, code string"))
    got = {(r["kind"], r["id"]): (r["name"], r["source_code"], r["change"]) for r in synced.collect()}
    assert got == {
        ("department", 5): ("Bridges", "B", "renamed"), ("department", 99): ("department 99", None, "seeded"), ("branch", 3): ("North", "N", "added"),
        ("designation", 1): ("Welder", None, "unchanged"), ("designation", 2): ("Rigger", None, "unchanged"),
    }


def test_rule_upload_applies_lines_in_file_order_and_sets_malformed_ones_aside(spark, tmp_path):
    header = "job_code,max_hours,break_hours,travel_hours\n"
    (tmp_path / "in").mkdir()
    (tmp_path / "in/1.csv").write_text(header + "TUN-1,9,1,0\n\nTUN-2,30,1,0\nTUN-1,8,1\n" + "TUN-9,1,1,1\n" * 50)
    (tmp_path / "in/2.csv").write_text(header + "TUN-1,10.25,0.5,0\nTUN-2,7,1,0,extra\n")
    rules = [(code, Decimal("11"), Decimal("1"), Decimal("0"), "Camp", 5) for code in ("TUN-1", "TUN-2")]
    found = jobs.upload_job_rules(spark, f"{tmp_path}/in", spark.createDataFrame(rules, JOB_RULES), f"{tmp_path}/out")
    assert {r["job_code"]: (r["max_hours"], r["break_hours"]) for r in found.collect()} == {"TUN-1": (Decimal("10.3"), Decimal("0.5")), "TUN-2": (Decimal("11"), Decimal("1"))}
    malformed = spark.read.parquet(f"{tmp_path}/out/malformed").orderBy("seq").collect()
    assert [r["line"] for r in malformed] == ["TUN-1,8,1", "TUN-2,7,1,0,extra"]


def test_rule_file_may_lie_in_the_folder_of_its_own_run(spark, tmp_path):
    uploaded = spark.createDataFrame([("TUN-1", "9", "1", "0")], "job_code string, max_hours string, break_hours string, travel_hours string")
    uploaded.write.option("header", True).csv(f"{tmp_path}/run/upload")
    rules = spark.createDataFrame([("TUN-1", Decimal("11"), Decimal("1"), Decimal("0"), "Camp", 5)], JOB_RULES)
    found = jobs.upload_job_rules(spark, f"{tmp_path}/run/upload", rules, f"{tmp_path}/run").collect()
    assert [(r["job_code"], r["max_hours"]) for r in found] == [("TUN-1", Decimal("9"))]
    assert spark.read.option("header", True).csv(f"{tmp_path}/run/upload").collect() == uploaded.collect()


def test_deduction_upload_updates_and_inserts(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "user_id,user_name,from_date,to_date,hours_per_day,remarks,department_id\n"
        "AB1,New name,2024-01-01,2024-01-31,1.25,ok,5\nAB2,Bo,2024-01-01,2024-01-31,2,,5\nAB3,Cy,2024-02-01,2024-01-01,2,,5\n"
    )
    held = spark.createDataFrame([("AB1", "Ida", DAY, DAY, Decimal("4"), None, 5)], DEDUCTIONS)
    found = jobs.upload_deductions(spark, f"{tmp_path}/in.csv", held, f"{tmp_path}/out").collect()
    assert {r["user_id"]: (r["user_name"], r["hours_per_day"]) for r in found} == {"AB1": ("Ida", Decimal("1.3")), "AB2": ("Bo", Decimal("2"))}


def test_deduction_file_may_lie_in_the_folder_of_its_own_run(spark, tmp_path):
    (tmp_path / "upload").mkdir()
    (tmp_path / "upload/1.csv").write_text(
        "user_id,user_name,from_date,to_date,hours_per_day,remarks,department_id\nAB2,Bo,2024-01-01,2024-01-31,2,,5\n"
    )
    (tmp_path / "upload/_SUCCESS").touch()
    found = jobs.upload_deductions(spark, f"{tmp_path}/upload", spark.createDataFrame([], DEDUCTIONS), str(tmp_path)).collect()
    assert [(r["user_id"], r["hours_per_day"]) for r in found] == [("AB2", Decimal("2"))]


def test_outcomes_are_written_by_status(spark, tmp_path):
    write_outcomes(spark.createDataFrame([(1, "ok"), (2, "failed"), (3, "ok")], "seq int, status string"), f"{tmp_path}/out")
    assert sorted(int(r["seq"]) for r in spark.read.option("header", True).csv(f"{tmp_path}/out/status=ok").collect()) == [1, 3]
