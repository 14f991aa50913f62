"""Correction files: the whole-file gate, and punches from corrections, on small hand-made rows."""

from __future__ import annotations

import datetime as dt

from tallysheet.operators import corrections as cr

AS_OF = dt.date(2024, 3, 31)


def rows(spark, data):
    return spark.createDataFrame(data, cr.CORRECTION_FILE)


def test_one_bad_row_blocks_the_file(spark):
    # Made-up correction rows: the third has a lower-case id, the fourth a date in the future.
    df = rows(spark, [
        ("WK0000001", "02/01/2024", "08:00", "17:00"),
        ("SV-12AB", "29/02/2024", "22:30", "06:15"),
        ("wk0000002", "03/01/2024", "08:00", "17:00"),
        ("WK0000003", "01/04/2024", "08:00", "17:00"),
        ("WK0000004", "31/02/2024", "08:00", "17:00"),
        ("WK0000005", "04/01/2024", "24:00", "17:00"),
    ])
    got = {r.user_id: r for r in cr.validate_corrections(df, AS_OF).collect()}
    assert [got[k].status for k in ["WK0000001", "SV-12AB"]] == ["ok", "ok"]
    assert all(got[k].status == "failed" for k in ["wk0000002", "WK0000003", "WK0000004", "WK0000005"])
    assert "future" in got["WK0000003"].message
    assert not any(r.file_ok for r in got.values())
    assert got["SV-12AB"].work_date == dt.date(2024, 2, 29)


def test_clean_file_passes(spark):
    df = rows(spark, [("WK0000001", "02/01/2024", "08:00", "17:00")])
    assert cr.validate_corrections(df, AS_OF).first().file_ok


def test_punches_roll_the_out_to_the_next_day_on_the_hour(spark):
    df = rows(spark, [
        ("WK0000001", "02/01/2024", "08:00", "17:00"),
        ("WK0000002", "29/02/2024", "22:30", "06:15"),
        ("WK0000003", "31/12/2024", "23:00", "01:00"),
        ("WK0000004", "05/01/2024", "08:40", "08:10"),
    ])
    punches = cr.corrections_to_punches(cr.validate_corrections(df, dt.date(2025, 1, 1)))
    got = sorted((r.user_id, r.io_type, r.ts) for r in punches.collect())
    assert got == [
        ("WK0000001", 0, dt.datetime(2024, 1, 2, 8, 0)),
        ("WK0000001", 1, dt.datetime(2024, 1, 2, 17, 0)),
        ("WK0000002", 0, dt.datetime(2024, 2, 29, 22, 30)),
        ("WK0000002", 1, dt.datetime(2024, 3, 1, 6, 15)),
        ("WK0000003", 0, dt.datetime(2024, 12, 31, 23, 0)),
        ("WK0000003", 1, dt.datetime(2025, 1, 1, 1, 0)),
        ("WK0000004", 0, dt.datetime(2024, 1, 5, 8, 40)),
        ("WK0000004", 1, dt.datetime(2024, 1, 5, 8, 10)),
    ]
