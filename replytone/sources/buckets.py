"""A post archive in buckets of ids, where a merge rewrites only the buckets that it changes.

Post ids grow with time, so newly landed posts fall into few buckets. A manifest tells which
folder holds each bucket; every merge appends a new version of it and leaves all earlier files as
they are, so readers see either the archive before a merge or the one after it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MANIFEST_SCHEMA = "version int, bucket int, low bigint, path string"
BUCKETS = 64


def _manifest(spark: SparkSession, root: str) -> list[tuple[int, int, int | None, str]]:
    """The rows of the newest version, one per bucket, in order of ids."""
    rows = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root}/manifest")
    newest = rows.agg(F.max("version")).first()[0]
    return sorted((tuple(row) for row in rows.where(F.col("version") == newest).collect()), key=lambda row: row[1])


def _publish(spark: SparkSession, root: str, rows: list[tuple[int, int, int | None, str]]) -> None:
    spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/manifest")


def _bucket(bounds: list[int]) -> Column:
    """The bucket of a row's id; ``bounds`` are the least ids of all buckets but the first."""
    return F.aggregate(F.array(*[F.lit(b) for b in bounds]).cast("array<bigint>"), F.lit(0),
                       lambda n, low: n + (F.col("id") >= low).cast("int"))


def _write(posts: DataFrame, bounds: list[int], path: str) -> dict[int, str]:
    """Write posts in one folder per bucket; returns the folders, which empty buckets don't have.

    Posts are not dealt anew: each partition writes one file for every bucket it has posts of.
    """
    posts.withColumn("bucket", _bucket(bounds)).write.mode("errorifexists").partitionBy("bucket").parquet(path)
    written = posts.sparkSession.read.schema("id bigint, bucket int").parquet(path).select("bucket").distinct()
    return {row[0]: f"{path}/bucket={row[0]}" for row in written.collect()}


def create_archive(posts: DataFrame, root: str, buckets: int = BUCKETS) -> None:
    """Write ``posts`` to the new folder ``root`` in buckets of about equal size; rows without an id are left out.

    Partitions of ``posts`` should be ranges of ids, as those of a merge are; others give more and smaller files.
    """
    posts = posts.where(F.col("id").isNotNull())
    cuts = posts.stat.approxQuantile("id", [i / buckets for i in range(1, buckets)], 0.2 / buckets)
    bounds = sorted({int(cut) for cut in cuts})
    folders = _write(posts, bounds, f"{root}/data/{uuid.uuid4().hex}")
    _publish(posts.sparkSession, root, [(0, i, low, folders.get(i)) for i, low in enumerate([None, *bounds])])


def read_archive(spark: SparkSession, root: str, schema: StructType, only: set[int] | None = None) -> DataFrame:
    """The posts of the newest version, in the columns of ``schema``; of some buckets if ``only`` names them."""
    paths = [path for _, bucket, _, path in _manifest(spark, root) if path and (only is None or bucket in only)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge_into_archive(spark: SparkSession, root: str, schema: StructType, new_ids: DataFrame,
                       merge: Callable[[DataFrame], DataFrame]) -> set[int]:
    """Replace the buckets that hold one of ``new_ids`` (column id) by ``merge`` of their posts.

    ``merge`` gets the posts of these buckets alone and returns posts in the same columns, with ids
    of these buckets only, best in ranges of ids. Returns the buckets that were replaced.
    """
    manifest = _manifest(spark, root)
    bounds = [low for _, _, low, _ in manifest[1:]]
    found = new_ids.where(F.col("id").isNotNull()).select(_bucket(bounds).alias("bucket")).distinct()
    touched = {row[0] for row in found.collect()}
    if touched:
        merged = merge(read_archive(spark, root, schema, touched))
        folders = _write(merged, bounds, f"{root}/data/{uuid.uuid4().hex}")
        _publish(spark, root, [(version + 1, i, low, folders.get(i) if i in touched else old)
                               for version, i, low, old in manifest])
    return touched
