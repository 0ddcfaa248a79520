"""From raw documents to packed training sequences.

Each stage takes what the stage before it kept, and all but the last return the columns of the documents.
Ids may be missing or repeated: stages tell documents apart by id and text, so each is treated by its own text.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.llm import contamination, language, packing, similar, substrings
from fleetlog.session import materialize
from fleetlog.sources.tables import read_table


def with_key(docs: DataFrame) -> DataFrame:
    """Adds ``_key``, which only rows with equal id and text share."""
    return docs.withColumn("_key", F.xxhash64("doc_id", "text"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are in none of the languages the labelled documents teach."""
    return language.drop_unidentified(docs, language.train(docs))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of every group of near-duplicates: that with the smallest id, or any if none has one."""
    keyed = with_key(docs)
    groups = similar.near_duplicates(keyed, "_key").select("_key", "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_key"))["_key"].alias("_key")
    kept = keyed.select("_key", "doc_id").join(groups, "_key").groupBy("component_id").agg(first).select("_key")
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts long passages that occur more than once."""
    return substrings.cut_repeats(with_key(docs), "_key").drop("_key").withColumn("n_chars", F.char_length("text").cast("long"))


def cut_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts the words of benchmark phrases."""
    keyed = with_key(docs)
    found = contamination.find_contamination(keyed, read_table(spark, sf_dir, "benchmark"), "_key")
    found = found.where(F.size("spans") > 0).dropDuplicates(["_key"])
    return contamination.remove_spans(keyed, found, "_key").drop("_key").withColumn("n_chars", F.char_length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the tokens of all documents in sequences for training."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("benchmark text", cut_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each stored before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
