"""Prepares a document corpus for training, stage by stage.

Each stage takes the documents that its predecessor kept and returns what it keeps.
``run`` writes every stage's result to the shared work folder before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.decontaminate import find_contamination
from rillet.llm.language import keep_known_languages, learn_languages
from rillet.llm.mixing import mix_sources
from rillet.llm.near_copies import near_copies
from rillet.llm.secrets import learn_formats, mask_secrets
from rillet.llm.tables import join_small, read_table, stash


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a known language; those without a label get one."""
    return keep_known_languages(docs, learn_languages(docs.select("text", "lang")))


def one_of_each_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near copies (five-word shingles, similarity 0.8)."""
    found = stash(near_copies(docs).groupBy("doc_id").agg(F.count("*").alias("rows"), F.first("kept").alias("kept")), "copies")
    gone = found.where("not kept or (rows > 1 and doc_id is not null)").select("doc_id")
    once = join_small(docs, gone, "left_anti")
    repeated = found.where("kept and rows > 1 and doc_id is not null").select("doc_id")
    if repeated.isEmpty():
        return once
    return once.unionByName(join_small(docs, repeated, "left_semi").dropDuplicates(["doc_id"]))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not contaminated with benchmark passages."""
    found = stash(find_contamination(docs, read_table(spark, sf_dir, "benchmark")).where("contaminated")
                  .select("doc_id").distinct(), "contaminated")
    return join_small(docs, found, "left_anti")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, credentials in their texts masked."""
    return mask_secrets(docs, learn_formats(docs)).withColumn("n_chars", F.length("text").cast("long"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, with the number of copies it takes of each."""
    taken = stash(mix_sources(docs).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies")), "mix")
    return join_small(docs.drop("copies"), taken, "inner")


STAGES = [
    ("language identification", known_languages),
    ("near copies", one_of_each_copy),
    ("benchmark decontamination", without_benchmarks),
    ("secrets", without_secrets),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stash(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
