"""Jobs over a folder of tables: each applies one operator, with its default parameters, to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallysheet.llm.decontaminate import contamination
from tallysheet.llm.language import identify, train
from tallysheet.llm.licences import scan_licences
from tallysheet.llm.lines import repeated_lines
from tallysheet.llm.minhash import near_duplicates as similar_texts
from tallysheet.llm.mixing import mix
from tallysheet.llm.neighbours import nearest
from tallysheet.llm.phrases import collocations
from tallysheet.llm.simhash import near_duplicates
from tallysheet.llm.substrings import remove_repeated_words
from tallysheet.llm.suffixes import remove_repeated_bytes
from tallysheet.llm.whitening import whitened


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document occurs in the benchmark, and in which items."""
    found = contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["first"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash and the group of near-duplicates that it belongs to."""
    found = near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names or quotes."""
    return scan_licences(_table(spark, folder, "documents"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document an earlier one has in a long passage, and a digest of the rest."""
    found = remove_repeated_words(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each document nearly repeat an earlier line, and which."""
    docs = _table(spark, folder, "documents")
    lines = F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long")
    found = docs.select("doc_id", F.when(F.col("text").isNull(), F.lit(0)).otherwise(lines).alias("n_lines")).join(repeated_lines(docs).drop("row"), "doc_id", "left")
    repeats = F.coalesce(F.array_sort("repeats"), F.array().cast("array<int>"))
    return found.select("doc_id", "n_lines", F.size(repeats).cast("long").alias("n_removed"), repeats.alias("removed_lines"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    return nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, by a model that never saw a quarter of the documents."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    named = identify(docs, train(docs.where(~held_out)))
    return named.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document lie in long strings that occur elsewhere too, and a digest of the rest."""
    found = remove_repeated_bytes(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    return mix(_table(spark, folder, "documents")).drop("places")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of each document among those that share 80 % of their word pairs, and whether it stays."""
    return similar_texts(_table(spark, folder, "documents"), shingle=2)


def language_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(_table(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 32 strongest components of all, at unit variance."""
    return whitened(_table(spark, folder, "embeddings"))
