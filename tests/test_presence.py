"""Presence doesn't depend on the order of arrival, on batches or on restarts.  The punches are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tallysheet.schemas import PUNCHES, WORKERS
from tallysheet.streaming.presence import stream_presence

TIMES = [dt.datetime(2024, 1, d, h, 30) for d in (1, 2) for h in range(0, 24, 3)]


@pytest.mark.parametrize(("seed", "files"), [(1, 1), (2, 3)])
def test_latest_punch_counts(spark, tmp_path, seed, files):
    rng = random.Random(seed)
    users = ["A1", "A2", "A3", "B4", "unknown"]
    punches = [(rng.choice(users), rng.choice(TIMES), rng.choice([0, 1]), rng.random() < 0.8) for _ in range(60)]
    punches += [("A1", TIMES[-1], 1, True), ("A1", TIMES[-1], 0, True), ("B4", TIMES[-1] + dt.timedelta(1), 1, False)]
    workers = spark.createDataFrame([(u, f"N {u}", u != "A2", 1, 10, 2, 1, 1, 1, None) for u in [*users[:-1], "idle"]], WORKERS)
    rng.shuffle(punches)
    for part in (punches[:40], punches[40:]):
        for i in range(0, len(part), 20):
            spark.createDataFrame(part[i : i + 20], PUNCHES).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        got = stream_presence(spark, f"{tmp_path}/in", workers, f"{tmp_path}/state", files)
    want = {}
    for user, ts, direction, processed in punches:
        if processed and user != "unknown":
            want[user] = max(want.get(user, (dt.datetime.min, False)), (ts, direction == 0))
    assert {r["user_id"]: (r["last_ts"], r["on_site"]) for r in got.collect()} == want
    assert {r["name"] for r in got.collect()} == {f"N {u}" for u in want}
    assert stream_presence(spark, f"{tmp_path}/in", workers, f"{tmp_path}/state").count() == len(want)
