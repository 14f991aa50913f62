"""Large tables are sorted and grouped in parts of bounded size.  All rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallysheet.operators import common, feeds, punches
from tallysheet.schemas import JOB_TIME, PUNCHES


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(common, "TASK_ROWS", 100)


def most_rows(df) -> int:
    """Rows in the largest partition."""
    return df.groupBy(F.spark_partition_id().alias("part")).count().agg(F.max("count")).first()[0]


def as_table(df, schema):
    """``df`` with all columns of ``schema``, null where it has none."""
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields])


def test_pairs_of_many_punches(spark):
    rows = spark.range(4000).selectExpr(
        "concat('W', id div 4) as user_id", "timestamp_ntz'2024-01-09 08:00:00' + make_dt_interval(0, id % 4) as ts",
        "id % 2 as io_type", "true as processed",
    )
    pairs = punches.pair_punches(punches.processed_punches(as_table(rows, PUNCHES)))
    assert pairs.count() == 2000 and pairs.where("hour(out_ts) - hour(in_ts) = 1").count() == 2000
    assert most_rows(pairs) < 200


def test_plan_for_many_entries(spark):
    entries = as_table(spark.range(4000).selectExpr("concat('W', id) as user_id", "date'2024-01-09' as work_date", "60 as minutes"), JOB_TIME)
    sheet = entries.selectExpr("1L as seq", "user_id", "'TUN-1' as `2024-01-09`", "' ' as `2024-01-10`")
    filled = feeds.fill_job_from_plan(entries, feeds.unpivot_plan(sheet))
    assert filled.where("filled and job_code = 'TUN-1'").count() == 4000
    assert most_rows(filled) < 400
