"""Jobs that start from raw files, against the same jobs on Parquet tables."""

from __future__ import annotations

import csv
import os

import pytest
from pyspark.sql import functions as F

from replytone import jobs
from replytone.plans.report import report_from_raw_files, reply_sentiment_report
from replytone.schemas import CSV_TABLES, POST_FIELDS
from replytone.sources import csv_lines
from replytone.sources.csv_io import write_csv
from replytone.sources.csv_lines import read_raw_lines
from replytone.sources.stages import StageFiles
from replytone.sources.tables import Tables
from tests.conftest import rows_of, tables


def test_large_files_are_numbered_across_splits(spark, scratch):
    os.makedirs(f"{scratch}/in/sub")
    texts = {"a.csv": "\n".join(f"line {i}" + " x" * (i % 50) for i in range(3000)), "b.csv": "one\r\n\ntwo\n",
             "sub/c.csv": "\n\n", "empty.csv": ""}
    for name, text in texts.items():
        with open(f"{scratch}/in/{name}", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        lines = read_raw_lines(spark, f"{scratch}/in")
        found = sorted((r["file_name"].split("/in/")[1], r["line_no"], r["line"]) for r in lines.collect())
        assert spark.read.text(f"{scratch}/in/a.csv").rdd.getNumPartitions() > 5
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    expected = []
    for name, text in texts.items():
        parts = text.removesuffix("\n").split("\n") if text else []
        expected += [(name, i, line.removesuffix("\r")) for i, line in enumerate(parts, 1)]
    assert found == sorted(expected)


def test_stage_values_come_back_unchanged(spark, scratch):
    rows = [(2**53 + 1, ' a,"b"\n\r\n c '), (2**63 - 1, ""), (None, None)]
    kept = StageFiles(spark, scratch).keep("odd", spark.createDataFrame(rows, "id bigint, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(rows, key=str)
    assert StageFiles(spark, f"{scratch}/b").keep("none", kept.where("id = 0")).count() == 0


def test_jobs_run_from_csv_files(spark, scratch):
    """Clean corpus and document jobs on a folder of CSV files equal those on Parquet tables."""
    source = Tables(spark, tables("sf0.001"))
    # Line-by-line reading loses posts with line breaks, and CSV can't tell empty from missing.
    kept = source.tweets.where(~F.coalesce(F.col("tweet").rlike(r"[\n\r]"), F.lit(False)) & (F.col("tweet") != ""))
    kept.write.parquet(f"{scratch}/parquet/tweets.parquet")
    files = {}
    for row in kept.collect():
        files.setdefault(row["source_file"], []).append(["" if row[c] is None else row[c] for c in POST_FIELDS])
    for name, rows in files.items():
        path = f"{scratch}/csv/tweets.csv/{name}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as file:
            csv.writer(file, lineterminator="\n").writerows([POST_FIELDS, *rows])
    for name in ("questions", "answers", "lexicon"):
        table = getattr(source, name)
        assert table.columns == [c.split()[0] for c in CSV_TABLES[name].split(", ")]
        table.write.parquet(f"{scratch}/parquet/{name}.parquet")
        write_csv(table, f"{scratch}/csv/{name}.csv", header=True)
    for job in (jobs.clean_corpus, jobs.keyword_sentiment, jobs.document_sentiment, jobs.answer_sentiment,
                jobs.duplicate_scrape_audit):
        expected = rows_of(job(spark, f"{scratch}/parquet"))
        assert expected and rows_of(job(spark, f"{scratch}/csv")) == expected


def test_posts_without_line_numbers_are_the_same(spark, scratch):
    # Made-up lines: a header, two records, one of them with a quoted comma, and a fragment.
    record = ",".join(["7", "7", *["x"] * 34])
    quoted = ",".join(["8", "7", *["x"] * 8, '"a, b"', *["x"] * 25])
    header = ",".join(["id", "conversation_id", "created_at", "date", *["h"] * 32])
    spark.createDataFrame([(f"{header}\n{record}\r\n{quoted}\ncut off,",)], "value string").coalesce(1).write.text(f"{scratch}/raw")
    plain = csv_lines.read_posts(spark, f"{scratch}/raw", numbered=False)
    assert "line_no" not in plain.columns
    assert rows_of(plain) == rows_of(csv_lines.read_posts(spark, f"{scratch}/raw").drop("line_no"))
    assert {r["tweet"] for r in plain.collect()} == {"x", "a, b"}
    assert "Window" not in plain._jdf.queryExecution().optimizedPlan().toString()
