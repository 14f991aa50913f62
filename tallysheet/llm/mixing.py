"""Mixes sources to target weights in a fixed, evenly spread order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallysheet.llm.texts import stored, word_count
from tallysheet.operators.common import rank_by_id

# The fractional part of multiples of this number, the golden ratio's, spreads points evenly over 0 to 1.
GOLDEN = 0.6180339887498949
# Cells of 0 to 1 in which a point finds its source, and pieces in which a source's documents are shuffled.
CELLS = 4096
PIECES = 65536


def source_targets(sizes: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """``source, source_size, nth`` (a row per source) with the ``target`` of each source.

    Sources take ``weights`` in turn, by code point, null last, and share
    ``share`` times all sizes.  A target ends at ``most`` times the source's
    size, and what is left is shared anew by weight until none is above.  So
    sources that fill up first are full, and the rest have one common ratio of
    target to weight, which running sums over the sources give.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("nth") - 1, F.lit(len(weights))) + 1).cast("int"))
    full = Window.orderBy(F.col("most") / F.col("weight"), "nth")
    before, rest = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(0, Window.unboundedFollowing)
    return (
        sizes.withColumn("nth", F.row_number().over(by_name))
        .withColumns({"weight": weight.cast("double"), "most": F.col("source_size") * F.lit(float(most))})
        .withColumn("wanted", F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share)))
        .withColumn("ratio", (F.col("wanted") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(rest))
        .withColumn("full", F.col("most") <= F.col("ratio") * F.col("weight"))
        .withColumn("common", F.max(F.when(~F.col("full"), F.col("ratio"))).over(Window.partitionBy()))
        .withColumn("target", F.when(F.col("full"), F.col("most")).otherwise(F.col("common") * F.col("weight")))
        .select("source", "nth", "source_size", "target")
    )


def _blocks(size: Column, block: int) -> Column:
    return F.ceil(size / F.lit(block)).cast("long")


def schedule(sources: DataFrame, block: int) -> DataFrame:
    """``(slot, nth, rank)``: which source each slot of the mix takes a block from, and how many it took before.

    Slot *i* is the point ``frac(i * golden ratio)``, and the source is the one
    in whose part of the targets' running sum it falls, so each source comes up
    evenly.  Slots over a source's need are left out; the few that it lacks follow at the end.
    """
    order = Window.orderBy("nth")
    total = F.sum("target").over(Window.partitionBy())
    ends = F.sum("target").over(order) / total
    parts = stored(
        sources.where("target > 0").withColumns({"till": ends, "slots": F.col("needed")})
        .withColumn("from", F.coalesce(F.lag("till").over(order), F.lit(0.0))).select("nth", "from", "till", "slots"),
        "mix-parts",
    )
    slots = parts.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    cells = parts.withColumn("cell", F.explode(F.sequence(F.floor(F.col("from") * CELLS), F.least(F.floor(F.col("till") * CELLS), F.lit(CELLS - 1)))))
    points = sources.sparkSession.range(slots).select(F.col("id").alias("slot"), F.expr(f"(id + 1) * {GOLDEN}D % 1").alias("point"))
    drawn = (
        points.withColumn("cell", F.floor(F.col("point") * CELLS)).join(cells, "cell")
        .where("point >= from and point < till")
        .select("slot", "nth", "slots")
    )
    ranked = rank_by_id(drawn, ["nth"], "slot").withColumn("rank", F.col("rank") - 1)
    has = ranked.groupBy("nth").agg(F.count("*").alias("has"))
    lacking = (
        parts.join(has, "nth", "left").withColumn("has", F.coalesce("has", F.lit(0))).where("has < slots")
        .select(F.lit(slots).alias("slot"), "nth", F.explode(F.sequence("has", F.col("slots") - 1)).alias("rank"))
    )
    return ranked.where("rank < slots").select("slot", "nth", "rank").union(lacking)


def mix(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", weights: tuple[int, ...] = (5, 2, 1),
        share: float = 1.5, most: float = 2.0, block: int = 1024, seed: int = 42, row: str | None = None) -> DataFrame:
    """``(id, size, source_size, target, taken, places)``, one row per document.

    Sizes are words.  Each source's documents are shuffled by a hash of their
    id and cut into blocks of ``block`` words, which the schedule's slots take
    in turn, from the start again where a source is used more than once; the last slot takes what is
    left of the target, rounded to a word.  ``taken`` counts the words taken of
    a document, repeats included, at most ``most`` times its size.  ``places``
    lists them as slot, first word and number of words.  Reruns give the same
    mix.  Null texts have no words and are never taken.  A null source is a
    source; documents without an id are shuffled by their text.  ``row`` names a
    column to return as well, by which rows that share an id or have none can be told apart.
    """
    mark = F.xxhash64(F.lit(seed), id, text)
    key = [] if row is None else [F.col(row).alias("row")]
    sized = stored(docs.select(F.col(id).alias("id"), F.col(source).alias("source"), word_count(text).alias("size"), mark.alias("mark"), *key), "mix-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored(source_targets(sizes, list(weights), share, most), "mix-sources")

    # Where each document starts in its shuffled source: sums of whole pieces, then of the documents of its own.
    named = sized.withColumns({"name": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")), "piece": F.pmod("mark", F.lit(PIECES))})
    labels = sources.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("name"), "nth", "source_size", "target")
    placed = named.join(labels, "name").drop("name")
    pieces = placed.groupBy("nth", "piece").agg(F.sum("size").alias("words"))
    ahead = Window.partitionBy("nth").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("nth", "piece", F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("nth", "piece").orderBy("mark", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = stored(
        placed.withColumns({"within": F.coalesce(F.sum("size").over(inside), F.lit(0)), "copy": F.row_number().over(Window.partitionBy("nth", "piece").orderBy("mark", "id", "size"))})
        .join(pieces, ["nth", "piece"]).withColumn("start", F.col("offset") + F.col("within"))
        .select("id", "copy", "piece", "nth", "size", "source_size", "target", "start", *(["row"] if key else [])),
        "mix-places",
    )

    # Slots: full rounds through the source, then a part of one.
    quota, size = F.round("target").cast("long"), F.col("source_size")
    rounds = F.floor(quota / F.greatest(size, F.lit(1))).cast("long")
    needed = rounds * _blocks(size, block) + _blocks(quota - rounds * size, block)
    sources = sources.withColumns({"quota": quota, "needed": needed, "blocks": _blocks(size, block)})
    slots = (
        schedule(sources, block).join(sources.select("nth", "source_size", "quota", "blocks"), "nth")
        .withColumns({"block": F.expr("rank % blocks"), "round": F.expr("rank div blocks")})
        .withColumn("until", F.col("quota") - F.col("round") * F.col("source_size"))
        .select("slot", "nth", "block", "until")
    )
    cut = placed.where("size > 0").withColumn("block", F.explode(F.expr(f"sequence(start div {block}, (start + size - 1) div {block})")))
    low, high = F.greatest("start", F.col("block") * block), F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block, "until")
    taken = (
        cut.join(slots, ["nth", "block"]).withColumns({"low": low, "high": high}).where("high > low")
        .groupBy("nth", "piece", "copy")
        .agg(F.sum(F.expr("high - low")).alias("taken"), F.array_sort(F.collect_list(F.struct("slot", F.expr("low - start").alias("first"), F.expr("high - low").alias("words")))).alias("places"))
    )
    return placed.join(taken, ["nth", "piece", "copy"], "left").select(
        F.col("id").alias(id), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "places",
        *([F.col("row").alias(row)] if key else []),
    )
