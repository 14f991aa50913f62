"""Sinks: versioned tables, CSV reports and JSON payloads.

Nothing here overwrites a path that the plan being written reads: a new
version goes to a new folder, and callers switch to it once it is complete
(Spark writes ``_SUCCESS`` last).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallysheet.session import run_dir

SUCCESS = "_SUCCESS"


def is_complete(spark: SparkSession, path: str) -> bool:
    """True once a write to ``path`` has finished (its ``_SUCCESS`` marker exists)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path + "/" + SUCCESS)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_version(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet version at ``path`` and return the written table.

    Reading the written files back cuts the lineage, so later steps neither
    recompute the plan nor depend on executors that may be lost.  A path that
    already holds a complete version is reused as is, which makes a rerun
    after a stop harmless.
    """
    spark = df.sparkSession
    if not is_complete(spark, path):
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def landed(spark: SparkSession, batch: DataFrame) -> DataFrame:
    """A stream's micro-batch, stored once and read by ``spark``, the session that started the stream.

    A stream runs in a copy of its session, with adaptive execution off.  What
    is computed from the stored rows is fitted to their size again.
    """
    path = f"{run_dir(spark, 'micro_batch')}/rows"
    batch.write.parquet(path)
    return spark.read.schema(batch.schema).parquet(path)


CSV_OPTIONS = {
    "header": True,
    # Text is written exactly as stored: no trimming, and "" kept apart from null.
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": None,
    "emptyValue": '""',
}


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a report as CSV files with a header row and return the rows read back."""
    df.write.mode("overwrite").options(**{k: v for k, v in CSV_OPTIONS.items() if v is not None}).csv(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(path)
    )


def write_outcomes(outcomes: DataFrame, path: str, status_col: str = "status") -> None:
    """Write one CSV folder per outcome status (``status=ok``, ``status=failed``) of a bulk load."""
    outcomes.write.mode("overwrite").option("header", True).partitionBy(status_col).csv(path)


def write_payloads(payloads: DataFrame, path: str, column: str = "payload") -> None:
    """Write one JSON document per line, unless a complete write of them exists already."""
    spark = payloads.sparkSession
    if not is_complete(spark, path):
        payloads.select(column).write.mode("overwrite").text(path)


def folder_names(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders in ``root``; none if it doesn't exist."""
    hroot = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = hroot.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(hroot) if s.isDirectory()] if fs.exists(hroot) else []


def complete_versions(spark: SparkSession, root: str, prefix: str = "through=") -> list[tuple[int, str]]:
    """``(number, path)`` of every complete version folder ``<root>/<prefix><number>``, in order."""
    numbers = [name[len(prefix):] for name in folder_names(spark, root) if name.startswith(prefix)]
    found = [(int(n), f"{root}/{prefix}{n}") for n in numbers if n.lstrip("-").isdigit()]
    return sorted((n, path) for n, path in found if is_complete(spark, path))
