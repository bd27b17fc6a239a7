"""The operators applied to the tables of one folder: ``job(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replytone.llm import (
    language_model, lexical_search, mixing, near_duplicates, packing, pieces, quality_model, quality_rules,
    repeated_spans, token_counts, top_scores, warc)
from replytone.llm.tokenizing import default_tokenizer
from replytone.session import run_folder
from replytone.sources.tables import read_table

# Scores from this on count as good; one in seven labelled texts is bad.
GOOD_SCORE = 0.3


def remainder(id_col: str, divisor: int):
    """A fixed fold for each id: the CRC-32 of the id as text, modulo ``divisor``."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % divisor


def train_quality(spark: SparkSession, tables_dir: str):
    """Quality weights learned from the labelled documents outside fold 0 of 5."""
    labels = (read_table(spark, tables_dir, "labels").where("quality IS NOT NULL")
              .groupBy("doc_id").agg(F.max("quality").alias("label"))
              .where(remainder("doc_id", 5) != 0)
              .orderBy(F.xxhash64("doc_id")).limit(quality_model.MAX_EXAMPLES))
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality_model.train(documents.join(F.broadcast(labels), "doc_id"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good each document's text is, by a classifier that never saw fold 0 of the labels."""
    documents = read_table(spark, tables_dir, "documents")
    return quality_model.score(documents, train_quality(spark, tables_dir)).select(
        "doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def context_limit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each context limit would keep of the documents, in documents and tokens."""
    documents = read_table(spark, tables_dir, "documents")
    return token_counts.context_limits(token_counts.length_histogram(documents, default_tokenizer()))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    documents = read_table(spark, tables_dir, "documents")
    return packing.pack(documents, default_tokenizer()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind each verdict."""
    return quality_rules.judge(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return top_scores.top_k(vectors.where("vec_id % 50 = 0"), vectors)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC files in the shared folder, and list the records read back."""
    folder = run_folder(spark, "warc")
    warc.write(read_table(spark, tables_dir, "pages"), folder)
    return warc.read(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are copies or near copies of each other, and which of each group to keep."""
    return near_duplicates.group(read_table(spark, tables_dir, "documents"))


def repeated_span_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur elsewhere."""
    removed = repeated_spans.remove(read_table(spark, tables_dir, "documents"))
    return removed.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each document is predicted by models that never saw fold 2 of 7."""
    scored = language_model.score(read_table(spark, tables_dir, "documents"), remainder("doc_id", 7) != 2)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of each document, and the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], pieces.PIECE_FILE)
    encoded = pieces.encode(read_table(spark, tables_dir, "documents"), model)
    return encoded.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", "decoded")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into a mix of all sources by weight."""
    drawn = mixing.copies(read_table(spark, tables_dir, "documents"))
    return drawn.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that share most with each benchmark item, by their words."""
    return lexical_search.search(read_table(spark, tables_dir, "benchmark"),
                                 read_table(spark, tables_dir, "documents"))
