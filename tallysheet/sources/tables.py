"""Typed scans of the attendance, billing and master-data tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallysheet.schemas import TABLES


def scan_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read one Parquet table with an explicit schema.

    Filters and projections applied later reach the scan through Catalyst
    (``PushedFilters`` and ``ReadSchema`` in the plan).
    """
    return spark.read.schema(schema).parquet(path)


class Tables:
    """Lazy, typed access to the tables of one folder: ``Tables(spark, d).workers``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return scan_table(self.spark, f"{self.folder}/{name}.parquet", TABLES[name])

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.table(name)
        raise AttributeError(name)
