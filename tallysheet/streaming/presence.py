"""Who is on site, kept current as clock punches arrive.

Punches stream in from a folder of Parquet files.  Spark's state store keeps
each worker's latest processed punch, a maximum, so the order of arrival,
repeats and the cut into batches don't matter.  Each micro-batch replaces the
workers whose latest punch changed in a stored table, which is kept in buckets
of workers; one commit per batch makes them current, and a replayed batch writes
the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallysheet.operators.punches import IN
from tallysheet.operators.timesheet import replace_keys
from tallysheet.schemas import LATEST_PUNCHES, PUNCHES
from tallysheet.sources.dated import DatedTable

BUCKETS = 64


def stream_presence(spark: SparkSession, source: str, workers: DataFrame, folder: str, files_per_batch: int = 1000) -> DataFrame:
    """Take in every punch that has landed in ``source`` and return one row per worker with one.

    ``last_ts`` is the worker's latest processed punch and ``on_site`` whether
    it is an IN, which wins over an OUT of the same time.  Punches of unknown
    ids are kept but not returned, so a worker who is added later is complete.
    ``folder`` holds the table and the checkpoint; a restart with the same one
    reads new files only.
    """
    table = DatedTable(spark, f"{folder}/latest", LATEST_PUNCHES, by="bucket")
    punches = spark.readStream.schema(PUNCHES).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    latest = (
        punches.where("processed").groupBy("user_id")
        .agg(F.max(F.struct(F.col("ts").alias("last_ts"), (F.col("io_type") == IN).alias("on_site"))).alias("punch"))
        .select("user_id", "punch.*", F.pmod(F.hash("user_id"), F.lit(BUCKETS)).alias("bucket"))
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.checkpoint()
        touched = [r["bucket"] for r in fresh.select("bucket").distinct().collect()]
        table.replace(replace_keys(table.read(touched), fresh, ["user_id"]))

    query = (
        latest.writeStream.outputMode("update").foreachBatch(store)
        .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return table.read().join(workers.select("user_id", "name", "branch_id"), "user_id").select("user_id", "name", "branch_id", "last_ts", "on_site")
