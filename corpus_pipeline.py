"""Turns raw documents into a training mix, stage by stage.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is what the stage
before kept and ``folder`` holds the other tables, and returns a DataFrame.
All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallysheet.llm.decontaminate import remove_contamination
from tallysheet.llm.language import keep_identified, train
from tallysheet.llm.lines import without_repeated_lines
from tallysheet.llm.mixing import mix
from tallysheet.llm.simhash import keep_one
from tallysheet.llm.texts import stored

# Languages that the mix is made for.
LANGUAGES = ["de", "en", "es", "fr"]


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents written in one of ``LANGUAGES``, whatever their label says; those without a letter go."""
    return keep_identified(docs, train(docs), languages=LANGUAGES)


def dedup_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts lines that nearly repeat an earlier line."""
    return without_repeated_lines(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return keep_one(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages of benchmark items, and drops documents that mostly consist of them."""
    return remove_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the places that they take in the mix; those that it doesn't take go.

    The mix's columns ``taken``, ``target`` and ``places`` replace any of those names.
    """
    docs = stored(docs.drop("taken", "target", "places").withColumn("_row", F.monotonically_increasing_id()), "corpus-rows")
    places = mix(docs, row="_row").where("taken > 0").select("_row", "taken", "target", "places")
    return docs.join(places, "_row").drop("_row")


STAGES = [
    ("language ID", identify_languages),
    ("line dedup", dedup_lines),
    ("near-duplicate documents", dedup_documents),
    ("benchmark decontamination", decontaminate),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each stored before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
