"""Open shifts from clock punches, against a brute-force walk of the same punches.

The punches are made up for the test: a fixed pseudo-random set over a few
workers and days, with repeats, INs and OUTs in the same minute, runs of INs,
OUTs with nothing open and shifts that end after midnight.
"""

from __future__ import annotations

import collections
import datetime as dt
import random

from tallysheet.operators import punches as pn
from tallysheet.schemas import PUNCHES

IN, OUT = 0, 1


def made_up_punches(seed: int = 7) -> list[tuple]:
    rnd = random.Random(seed)
    rows = []
    for user in ["WK1", "WK2", "WK3", "WK4", "WK5"]:
        for day in range(1, 6):
            base = dt.datetime(2024, 1, day)
            for _ in range(rnd.randint(0, 6)):
                minute = rnd.choice([6 * 60, 6 * 60 + 1, 12 * 60, 18 * 60, 18 * 60 + 1, 22 * 60, 23 * 60 + 30])
                ts = base + dt.timedelta(minutes=minute, seconds=rnd.randint(0, 59))
                rows.append((user, ts, rnd.choice([IN, OUT]), True))
    rows += rows[:5]
    # A night shift: IN late on the 5th, OUT early on the 6th.
    rows += [("WK9", dt.datetime(2024, 1, 5, 22, 0), IN, True), ("WK9", dt.datetime(2024, 1, 6, 6, 0), OUT, True)]
    return rows


def brute_force(rows: list[tuple]) -> dict[tuple, tuple[int, int]]:
    """FIFO pairing per worker-day, then the night-shift carry, counted per day."""
    days = collections.defaultdict(list)
    for user, ts, io, _ in set(rows):
        days[(user, ts.date())].append((ts, io))
    pairs = {}
    for key, punches in days.items():
        punches.sort(key=lambda p: (p[0].replace(second=0, microsecond=0), -p[1], p[0]))
        open_rows, out = [], []
        for ts, io in punches:
            if io == IN:
                row = [ts, None]
                open_rows.append(row)
                out.append(row)
            elif open_rows:
                open_rows.pop(0)[1] = ts
            else:
                out.append([None, ts])
        out.sort(key=lambda r: (r[0] or r[1], r[0] is not None))
        pairs[key] = out
    counts = {}
    for (user, day), out in pairs.items():
        open_ins = sum(1 for r in out if r[0] is not None and r[1] is None)
        lone_outs = sum(1 for r in out if r[0] is None)
        last = out[-1]
        following = pairs.get((user, day + dt.timedelta(days=1)))
        if last[0] is not None and last[1] is None and following and following[0][0] is None:
            open_ins -= 1
        previous = pairs.get((user, day - dt.timedelta(days=1)))
        if out[0][0] is None and previous and previous[-1][0] is not None and previous[-1][1] is None:
            lone_outs -= 1
        if open_ins or lone_outs:
            counts[(user, day)] = (open_ins, lone_outs)
    return counts


def test_open_shifts_match_a_brute_force_walk(spark):
    rows = made_up_punches()
    punches = pn.processed_punches(spark.createDataFrame(rows, PUNCHES))
    got = {(r.user_id, r.work_date): (r.open_ins, r.lone_outs)
           for r in pn.open_shifts(pn.shift_durations(pn.pair_punches(punches))).collect()}
    want = brute_force(rows)
    assert got == want
    assert ("WK9", dt.date(2024, 1, 5)) not in got and ("WK9", dt.date(2024, 1, 6)) not in got
    assert any(v[0] for v in want.values()) and any(v[1] for v in want.values())


def test_chunked_pairing_matches_one_window(spark):
    base = dt.datetime(2024, 1, 3, 8, 0, 5)
    # Several punches in one second of one direction, so chunks hold more than one row.
    same_second = [("WK7", base + dt.timedelta(microseconds=us), io, True)
                   for us, io in [(1, IN), (2, IN), (3, IN), (300_000, OUT), (400_000, OUT)]]
    late = [("WK7", dt.datetime(2024, 1, 3, 9, 0, 5, us), OUT, True) for us in (1, 2, 3, 4)]
    rows = made_up_punches(11) + same_second + late
    punches = pn.processed_punches(spark.createDataFrame(rows, PUNCHES))
    whole = sorted((tuple(r) for r in pn.pair_punches(punches).collect()), key=repr)
    chunked = sorted((tuple(r) for r in pn.pair_punches(punches, day_limit=1).collect()), key=repr)
    assert chunked == whole
    assert any(r[2] is None for r in whole) and any(r[3] is None for r in whole)
    chunked_shifts = pn.open_shifts(pn.shift_durations(pn.pair_punches(punches, day_limit=1)))
    assert {(r.user_id, r.work_date): (r.open_ins, r.lone_outs) for r in chunked_shifts.collect()} == brute_force(rows)
