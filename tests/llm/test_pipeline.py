"""The corpus pipeline from start to end, on documents with odd rows and an extra column."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from replytone.llm import packing, tokenizing
from replytone.llm.text_arrays import buffer_of
from tests.conftest import tables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("pipeline"))
    source = spark.read.parquet(f"{tables('odd')}/documents.parquet").where("doc_id < 400")
    repeated = source.where("doc_id % 40 = 0")
    odd = source.limit(3).withColumn("text", F.lit(None).cast("string")).union(source.limit(3).withColumn("text", F.lit("")))
    documents = source.union(repeated).union(odd).withColumn("key", F.lit("an extra column"))
    documents.write.parquet(f"{path}/documents.parquet")
    spark.read.parquet(f"{tables('odd')}/labels.parquet").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_works_on_what_the_one_before_kept(spark, folder):
    kept = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, kept, folder)
        rows = spark.createDataFrame(result.collect(), result.schema)
        assert rows.columns == kept.columns, name
        assert 0 < rows.count() <= kept.count(), name
        assert rows.select("doc_id").exceptAll(kept.select("doc_id")).isEmpty(), name
        kept = rows
    assert kept.count() == kept.select("doc_id").distinct().count()  # copies are gone
    texts = [r["text"] for r in kept.collect()]
    _, offsets = tokenizing.load(tokenizing.default_tokenizer()).encode(*buffer_of(pa.array(texts)))
    packed = corpus_pipeline.run(spark, folder)
    assert packed.agg(F.sum("length")).first()[0] == offsets[-1] + len(texts)
    assert packed.where(F.col("offset") + F.col("length") > packing.MAX_TOKENS).isEmpty()
    assert packed.select("doc_id").distinct().count() == len(texts)
