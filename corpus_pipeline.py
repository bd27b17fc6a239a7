"""Turns the documents of a folder into packed training sequences.

The stages, in order: drop documents that a classifier finds bad, drop those that break
the quality rules, keep one of each group of near-duplicates, remove long strings that
still repeat, and pack what is left. Each stage is a function of the session, the
documents that the stage before it kept, and the folder of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replytone.llm import near_duplicates, packing, quality_model, quality_rules, repeated_spans
from replytone.llm.jobs import GOOD_SCORE, train_quality
from replytone.llm.storage import written
from replytone.llm.tokenizing import default_tokenizer
from replytone.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, trained on the folder's labels."""
    return quality_model.keep_good(docs, train_quality(spark, sf_dir), GOOD_SCORE)


def keep_regular_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    keyed = docs.withColumn("_row_key", F.xxhash64("doc_id", "text"))
    judged = quality_rules.judge(keyed.select("_row_key", "text", "lang"), id_col="_row_key")
    return keyed.join(judged.where("kept").select("_row_key"), "_row_key", "left_semi").select(*docs.columns)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.drop_copies(docs)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without strings of 200 bytes that occur more than once."""
    return repeated_spans.clean(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences."""
    return packing.pack(docs, default_tokenizer())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("quality rules", keep_regular_texts),
    ("near-duplicates", keep_first_copies),
    ("repeated strings", cut_repeated_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written, then read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
