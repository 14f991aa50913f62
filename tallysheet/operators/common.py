"""Helpers shared by the operators: size-checked broadcasts and dimension lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallysheet.policy import DEFAULT_POLICY
from tallysheet.session import shared_dir


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_POLICY.broadcast_row_limit) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The count runs on the small side only (a dimension or rule table).  A
    larger side is returned unmarked, so the join falls back to a shuffle join
    that AQE may still convert or split at run time.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed now and kept in the shared folder, which is named first if the session has none."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Rows that one task of a large job sorts or groups at once.
TASK_ROWS = 250_000


def spread(df: DataFrame, key: list[str], rows: int | None = None) -> DataFrame:
    """``df`` shuffled by ``key`` into partitions of about ``TASK_ROWS`` rows, one for each core at least.

    Spark cuts scans and shuffles by their compressed size, which can hold tens
    of millions of short rows.  Sorting or grouping these takes gigabytes in one
    task; after this it takes as much however large the table is.  ``rows`` is
    the number of rows, if known; otherwise they are counted, so ``df`` should be
    a stored table.
    """
    n = df.count() if rows is None else rows
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-n // TASK_ROWS)), *key)


def unit_names(org_units: DataFrame, kind: str, id_col: str, name_col: str) -> DataFrame:
    """``(id_col, name_col)`` of one kind of organisation unit, one row per id.

    Copies of a unit collapse to one row, so a lookup never multiplies facts.
    """
    return (
        org_units.where(F.col("kind") == kind)
        .groupBy(F.col("id").alias(id_col))
        .agg(F.min("name").alias(name_col))
    )


def _spark(df: DataFrame):
    return df.sparkSession


def number_rows(df: DataFrame, order: list[str], col: str = "row_no", n_ranges: int | None = None) -> DataFrame:
    """Consecutive numbers 1, 2, 3, ... in the total order ``order``, without a global window.

    Rows are range-partitioned on the order (balanced even when one leading
    value is hot, since the order is total), numbered within each range, and
    shifted by the sizes of the ranges before them.  The ranged rows are
    checkpointed to the shared folder first, so the sampled range bounds are
    computed once and survive a lost executor.
    """
    from pyspark.sql import Window

    n = n_ranges or int(_spark(df).conf.get("spark.sql.shuffle.partitions"))
    ranged = checkpointed(
        df.repartitionByRange(n, *order)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    )
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn(col, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_range", "_local", "_offset")
    )


def rank_by_id(df: DataFrame, group: list[str], id_col: str = "id", col: str = "rank",
               chunk: int = 1 << 16) -> DataFrame:
    """Rank 1, 2, 3, ... by a unique integer id within each group, without one task per group.

    Rows are numbered inside chunks of ``chunk`` consecutive ids, which bounds
    every window partition to ``chunk`` rows however large the group, and
    shifted by the row counts of the group's earlier chunks.  The chunk counts
    are a small table: one row per non-empty chunk.
    """
    from pyspark.sql import Window

    keyed = df.withColumn("_chunk", F.floor(F.col(id_col) / F.lit(chunk)))
    local = keyed.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*group, "_chunk").orderBy(id_col))
    )
    sizes = keyed.groupBy(*group, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(offsets, [*group, "_chunk"])
        .withColumn(col, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_chunk", "_local", "_offset")
    )


# Most changes of one key that one fold step gathers into a single row.
ROUND_SIZE = 10_000


def change_rounds(changes: DataFrame, key: list[str], seq_col: str = "seq",
                  size: int = ROUND_SIZE) -> tuple[DataFrame, int]:
    """Split an ordered change feed into rounds of at most ``size`` changes per key.

    Returns the changes with a ``_round`` column and the number of rounds.
    Round ``r`` of a key holds its changes ranked ``r * size + 1`` to
    ``(r + 1) * size`` by ``seq_col``, so folding the rounds one after another
    applies every key's changes in order while no row ever holds more than
    ``size`` of them.  The usual case, no key above ``size``, costs one
    partial aggregate and gives a single round.
    """
    top = changes.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first()[0]
    if top is None:
        return changes.withColumn("_round", F.lit(0)), 0
    if top <= size:
        return changes.withColumn("_round", F.lit(0)), 1
    ranked = rank_by_id(changes, key, seq_col, col="_rank")
    staged = ranked.withColumn("_round", F.floor((F.col("_rank") - 1) / F.lit(size)).cast("int")).drop("_rank")
    return staged, -(-int(top) // size)
