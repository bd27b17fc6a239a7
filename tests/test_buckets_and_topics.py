"""The bucketed archive against a merge of the whole archive, and topics planted in made-up replies."""

from __future__ import annotations

import glob
import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from replytone import jobs
from replytone.sources.tables import Tables
from tests.conftest import tables


def files_of(root):
    return {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{root}/data/**/*.parquet", recursive=True)}


def test_every_english_reply_has_a_topic(spark):
    report = jobs.reply_topics(spark, tables("sf0.01")).collect()
    english = Tables(spark, tables("sf0.01")).tweets.where("language = 'en' AND tweet IS NOT NULL").select("id")
    replies = jobs.extract_replies(spark, tables("sf0.01")).join(english, F.col("reply_id") == F.col("id"), "left_semi")
    assert sum(r["replies"] for r in report) == replies.where("text IS NOT NULL").select("reply_id").distinct().count()
    assert len({r["topic"] for r in report}) == len(report) > 3
    assert jobs.reply_topics(spark, tables("sf0.001")).count() > 0
