"""The business rules on hand-worked cases: the interval overlay, the ledger grid and the boundary values.

Every row here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallysheet.functions.exprs import half_hour_hours
from tallysheet.operators import assignments as asg
from tallysheet.operators import feeds as fd, ledger as lg, punches as pn, timesheet as ts
from tallysheet.schemas import  JOB_TIME, LEAVES, LEDGER, PUNCHES, WORKERS

D = dt.date.fromisoformat

# Overlay: a request over one assignment, job A for March, and what each leaves of the other.
MARCH = ("A", "2024-03-01", "2024-03-31")
OVERLAYS = {
    "covers it": (("B", "2024-02-20", "2024-04-10"), [("B", "2024-02-20", "2024-04-10")]),
    "has the same dates": (("B", "2024-03-01", "2024-03-31"), [("B", "2024-03-01", "2024-03-31")]),
    "takes its start": (("B", "2024-02-20", "2024-03-10"), [("B", "2024-02-20", "2024-03-10"), ("A", "2024-03-11", "2024-03-31")]),
    "takes its end": (("B", "2024-03-20", "2024-04-10"), [("A", "2024-03-01", "2024-03-19"), ("B", "2024-03-20", "2024-04-10")]),
    "takes its last day": (("B", "2024-03-31", "2024-04-02"), [("A", "2024-03-01", "2024-03-30"), ("B", "2024-03-31", "2024-04-02")]),
    "lies inside": (("B", "2024-03-08", "2024-03-09"),
                    [("A", "2024-03-01", "2024-03-07"), ("B", "2024-03-08", "2024-03-09"), ("A", "2024-03-10", "2024-03-31")]),
    "lies apart": (("B", "2024-04-01", "2024-04-02"), [MARCH, ("B", "2024-04-01", "2024-04-02")]),
    "lies inside, for the same job": (("A", "2024-03-08", "2024-03-09"), [MARCH]),
    "runs on, for the same job": (("A", "2024-03-20", "2024-04-10"), [("A", "2024-03-01", "2024-03-19"), ("A", "2024-03-20", "2024-04-10")]),
}


@pytest.mark.parametrize("case", OVERLAYS)
def test_overlay_of_one_request(spark, case):
    (job, start, end), want = OVERLAYS[case]
    stored = spark.createDataFrame([("W1", MARCH[0], D(MARCH[1]), D(MARCH[2]))],
                                   "user_id string, job_code string, from_date date, to_date date")
    accepted = spark.createDataFrame([(1, "W1", job, D(start), D(end))],
                                     "seq long, user_id string, job_code string, from_date date, to_date date")
    got = [(r.job_code, str(r.from_date), str(r.to_date)) for r in asg.overlay_assignments(accepted, stored).collect()]
    assert sorted(got) == sorted(want)


def test_ledger_grid_places_hours_under_their_day_and_period(spark):
    rows = [("QN-7", "2024-02-26", "HULL", "4.0"), ("QN-7", "2024-03-25", "HULL", "7.5"),
            ("QN-7", "2024-03-26", "HULL", "6.0"), ("QN-7", "2024-02-29", "DECK", "1.5")]
    ledger = spark.createDataFrame(
        [(i, p, D(d), j, Decimal(h), "Timesheet", 1, 10, 3, False, False, None, None) for i, (p, d, j, h) in enumerate(rows)],
        LEDGER,
    )
    days = [f"d{n:02d}" for n in range(1, 32)]
    got = {(r.job_code, str(r.period_start)): {d: float(r[d]) for d in days if r[d] is not None}
           for r in lg.ledger_grid(ledger).collect()}
    assert got == {("HULL", "2024-02-26"): {"d26": 4.0, "d25": 7.5}, ("HULL", "2024-03-26"): {"d26": 6.0},
                   ("DECK", "2024-02-26"): {"d29": 1.5}}


def test_half_hour_rounding(spark):
    df = spark.createDataFrame([(494,), (495,), (524,), (525,)], "m int")
    assert [float(r[0]) for r in df.select(half_hour_hours("m")).collect()] == [8.0, 8.5, 8.5, 9.0]


RULES = [
    ("BT11", Decimal("11.0"), Decimal("1.0"), Decimal("1.0"), "Camp", 10),
    ("B6", Decimal("6.0"), Decimal("1.0"), Decimal("0.0"), "Camp", 10),
    ("B1", None, Decimal("1.0"), Decimal("0.0"), "Camp", 10),
]


def test_timesheet_keeps_the_greatest_job_and_counts_minutes_once(spark):
    day = D("2024-01-02")
    workers = spark.createDataFrame([("WK1", "Ann", True, 1, 10, 2, 1, 1, 1, None),
                                     ("WK2", "Bo", True, 1, 10, 2, 1, 1, 1, None)], WORKERS)
    entered = dt.datetime(2024, 1, 2, 20)
    job_time = spark.createDataFrame([
        ("WK1", day, "A", 400, entered), ("WK1", day, "B", 30, entered), ("WK1", day, None, 20, entered),
        ("WK2", day, "A", 480, entered),
    ], JOB_TIME)
    leaves = spark.createDataFrame([("WK2", D("2024-01-01"), D("2024-01-03"), "AL"),
                                    ("WK2", D("2024-01-02"), D("2024-01-02"), "SL")], LEAVES)
    got = {r.user_id: (r.job_code, r.minutes, r.leave_id)
           for r in ts.daily_timesheet(workers, job_time, leaves, day, day).collect()}
    assert got == {"WK1": ("B", 450, None), "WK2": ("A", 480, "SL")}


def durations(spark, rows):
    punches = spark.createDataFrame([(u, t, io, True) for u, t, io in rows], PUNCHES)
    out = pn.shift_durations(pn.pair_punches(pn.processed_punches(punches))).collect()
    return sorted(((r.in_ts, r.out_ts, r.duration) for r in out), key=repr)


def test_punch_pairs_and_durations(spark):
    T = dt.datetime
    assert durations(spark, [("W", T(2024, 1, 2, 8), 0), ("W", T(2024, 1, 2, 9), 0),
                             ("W", T(2024, 1, 2, 12), 1), ("W", T(2024, 1, 2, 17), 1)]) == sorted([
        (T(2024, 1, 2, 8), T(2024, 1, 2, 12), "04:00"), (T(2024, 1, 2, 9), T(2024, 1, 2, 17), "08:00"),
    ], key=repr)
    assert durations(spark, [("W", T(2024, 1, 2, 22), 0), ("W", T(2024, 1, 3, 6), 1)]) == sorted([
        (T(2024, 1, 2, 22), None, "08:00"), (None, T(2024, 1, 3, 6), None),
    ], key=repr)
    assert durations(spark, [("W", T(2024, 1, 2, 8, 0, 10), 0), ("W", T(2024, 1, 2, 8, 0, 50), 1)]) == sorted([
        (T(2024, 1, 2, 8, 0, 10), None, None), (None, T(2024, 1, 2, 8, 0, 50), None),
    ], key=repr)


@pytest.mark.parametrize("entries, plain, capped", [(["4:50", "4:10"], 7.5, 8.5), (["17:20"], 16.5, 15.0)])
def test_older_feed_policies(spark, entries, plain, capped):
    feed = spark.createDataFrame([("WK0000001", D("2024-01-02"), "PRJ-000001", e) for e in entries],
                                 "user_id string, work_date date, job_code string, hours string")
    assert [float(r.hours) for r in fd.feed_hours(feed).collect()] == [plain]
    assert [float(r.hours) for r in fd.feed_hours(feed, fd.FEED_POLICY_CAPPED).collect()] == [capped]


def test_category_three_periods_run_from_the_26th(spark):
    rows = spark.createDataFrame([(D("2024-01-25"), 3), (D("2024-01-26"), 3), (D("2024-01-26"), 2)],
                                 "work_date date, user_category_id int")
    got = [(r.work_date, r.user_category_id, r.period_start, r.period_end)
           for r in lg.assign_pay_periods(rows).orderBy("work_date", "user_category_id").collect()]
    assert got == [
        (D("2024-01-25"), 3, D("2023-12-26"), D("2024-01-25")),
        (D("2024-01-26"), 2, D("2024-01-01"), D("2024-01-31")),
        (D("2024-01-26"), 3, D("2024-01-26"), D("2024-02-25")),
    ]
    assert rows.where(F.col("user_category_id") == 3).count() == 2


def test_active_assignments_leave_out_both_ends_unless_inclusive(spark):
    rows = spark.createDataFrame([
        ("W1", "X", D("2024-01-01"), D("2024-01-31")),
        ("W2", "X", D("2024-01-15"), D("2024-02-15")),
        ("W3", "X", D("2023-12-01"), D("2024-01-15")),
    ], "user_id string, job_code string, from_date date, to_date date")
    day = D("2024-01-15")
    assert sorted(r.user_id for r in asg.active_assignments(rows, day).collect()) == ["W1"]
    assert sorted(r.user_id for r in asg.active_assignments(rows, day, inclusive=True).collect()) == ["W1", "W2", "W3"]


def test_personnel_numbers(spark):
    from tallysheet.functions.exprs import personnel_no

    df = spark.createDataFrame([("WK0000001",), ("SV-12AB",), ("123",), ("ABCDEF",), (None,)], "u string")
    assert [r[0] for r in df.select(personnel_no("u")).collect()] == ["WK-0000001", "SV--12AB", "-123", "ABCDEF", None]


def test_merge_is_idempotent_freezes_synced_rows_and_keeps_errors(spark):
    day = D("2024-01-02")
    ledger = spark.createDataFrame([
        (1, "WK-1", day, "A", Decimal("12.0"), "Timesheet", 1, 10, 2, False, False, None, None),
        (2, "WK-2", day, "A", Decimal("3.0"), "Timesheet", 1, 10, 2, True, False, None, None),
        (3, "WK-3", day, "A", Decimal("4.0"), "Timesheet", 1, 10, 2, False, True, "closed job", None),
    ], LEDGER)
    billable = spark.createDataFrame([
        ("WK1", "WK-1", day, "A", Decimal("9.0"), 1, 10, 2),
        ("WK2", "WK-2", day, "B", Decimal("8.0"), 1, 10, 2),
        ("WK3", "WK-3", day, "A", Decimal("5.0"), 1, 10, 2),
        ("WK4", "WK-4", day, "A", Decimal("6.0"), 1, 10, 2),
    ], "user_id string, personnel_no string, work_date date, job_code string, hours decimal(4,1), "
       "branch_id int, department_id int, user_category_id int")
    once = lg.merge_ledger(ledger, billable).drop("change")
    got = {r.id: (r.personnel_no, r.job_code, float(r.hours), r.synced, r.error) for r in once.collect()}
    assert got == {
        1: ("WK-1", "A", 9.0, False, False),
        2: ("WK-2", "A", 3.0, True, False),
        3: ("WK-3", "A", 5.0, False, True),
        4: ("WK-4", "A", 6.0, False, False),
    }
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = lg.merge_ledger(once, billable)
    assert {r.change for r in twice.collect()} == {"unchanged"}
    assert sorted(tuple(r) for r in twice.drop("change").collect()) == sorted(tuple(r) for r in once.collect())
    assert sorted(r.id for r in lg.export_batches(once).collect()) == [1, 4]


@pytest.mark.parametrize("round_size", [1, 3, 5])
def test_overlay_in_rounds_matches_one_fold(spark, round_size):
    stored = [("W1", "A", D("2024-03-01"), D("2024-03-31")), ("W2", "B", D("2024-01-01"), D("2024-12-31"))]
    requests = [(seq, "W1", job, D(lo), D(hi)) for seq, ((job, lo, hi), _) in enumerate(OVERLAYS.values(), start=1)]
    requests.append((100, "W3", "C", D("2024-01-01"), D("2024-01-31")))
    columns = "user_id string, job_code string, from_date date, to_date date"
    initial, accepted = spark.createDataFrame(stored, columns), spark.createDataFrame(requests, "seq long, " + columns)
    rounds = sorted(tuple(r) for r in asg.overlay_assignments(accepted, initial, round_size=round_size).collect())
    assert rounds == sorted(brute_overlay(stored, requests))
    assert rounds == sorted(tuple(r) for r in asg.overlay_assignments(accepted, initial).collect())


def brute_overlay(rows, requests):
    """The overlay step by step in plain Python: skip a request a same-job row contains, else cut and add."""
    state = {}
    for user, job, lo, hi in rows:
        state.setdefault(user, []).append((job, lo, hi))
    one = dt.timedelta(days=1)
    for _, user, job, lo, hi in sorted(requests):
        held = state.setdefault(user, [])
        if any(j == job and a <= lo and hi <= b for j, a, b in held):
            continue
        cut = []
        for j, a, b in held:
            for piece in ((j, a, min(b, lo - one)), (j, max(a, hi + one), b)):
                if piece[1] <= piece[2]:
                    cut.append(piece)
        state[user] = cut + [(job, lo, hi)]
    return sorted((u, j, a, b) for u, held in state.items() for j, a, b in held)


def test_overlay_matches_a_step_by_step_walk_and_never_overlaps(spark):
    import random

    rnd = random.Random(5)
    start = D("2024-01-01")

    def day(n):
        return start + dt.timedelta(days=n)

    rows = [("W1", "X", day(0), day(60)), ("W2", "Y", day(10), day(20)), ("W2", "Z", day(30), day(40))]
    requests = []
    for seq in range(1, 121):
        lo = rnd.randint(0, 80)
        requests.append((seq, rnd.choice(["W1", "W2", "W3"]), rnd.choice("XYZ"), day(lo), day(lo + rnd.randint(0, 25))))
    current = spark.createDataFrame(rows, "user_id string, job_code string, from_date date, to_date date")
    accepted = spark.createDataFrame(requests, "seq long, user_id string, job_code string, from_date date, to_date date")
    got = sorted(tuple(r) for r in asg.overlay_assignments(accepted, current)
                 .select("user_id", "job_code", "from_date", "to_date").collect())
    assert got == brute_overlay(rows, requests)
    by_user = {}
    for user, _, a, b in got:
        by_user.setdefault(user, []).append((a, b))
    for spans in by_user.values():
        spans.sort()
        assert all(prev[1] < nxt[0] for prev, nxt in zip(spans, spans[1:]))


def test_results_do_not_depend_on_partitioning(spark):
    import os

    from tallysheet.plans import ledger as ledger_plans, punches as punch_plans, timesheet as timesheet_plans

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    jobs = [timesheet_plans.billable_hours, punch_plans.pair_punches, ledger_plans.merge_ledger]
    key = spark.conf.get("spark.sql.shuffle.partitions")

    def run(partitions):
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        try:
            return [sorted((tuple(r) for r in job(spark, folder).collect()), key=repr) for job in jobs]
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", key)

    assert run(3) == run(13)


def test_replaced_days_are_never_broadcast_on_an_estimate(spark):
    workers = spark.createDataFrame([("AB1", "Ida", True, 1, 5, 2, 1, 1, 1, None)], WORKERS)
    january, february = (ts.roster_calendar(workers, D(a), D(b)) for a, b in (("2024-01-01", "2024-02-10"), ("2024-02-01", "2024-02-29")))
    replaced = ts.replace_keys(january, february)
    assert "Broadcast" not in replaced._jdf.queryExecution().executedPlan().toString()
    assert replaced.count() == replaced.distinct().count() == 60
