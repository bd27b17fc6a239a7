"""Mixing sources to target weights, by systematic sampling of whole documents.

Each source has a weight and gets its share of the words that the mix may hold, but no
more than so many times what it has. Its documents are put in order, and each adds the same
expected number of copies to a running total that starts at a random offset. A document is
taken once for each whole number that the total passes with it: a rate of 1.5 takes one copy and
two in turn. Documents are in order of size, so long and short ones are taken alike, and the words
of a source miss its target by about the size of its longest document at most.

Everything runs in built-in expressions. Running totals need no task to see a whole source: rows
are dealt by range, and each range starts from the number of rows in those before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replytone.llm.storage import written

# Sources in order of their names take these weights in turn.
WEIGHTS = (3, 1, 2)
# Words of the mix over words there are, and how often a document may be taken.
SHARE, MOST_COPIES = 1.5, 2
# Expected copies are counted in so many parts, as whole numbers add up exactly.
PARTS = 1 << 28
# A source's offset is the first of so many random ones whose words miss the target by no more than
# this share of it; if none is, the one that comes nearest.
OFFSETS, MISS = 16, 0.02

_SPACES = " \t\n\x0b\f\r"


def word_count(text: Column) -> Column:
    """Number of longest runs of characters other than ASCII white space; 0 for null."""
    # Each word becomes one letter, with the white space after it; that before the first one stays.
    letters = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+", "x")
    return F.length(F.translate(letters, _SPACES, "")).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most: int = MOST_COPIES) -> DataFrame:
    """Adds ``target`` to rows ``source, source_size``, one for each source: the words to take from it.

    Targets are in proportion to the weights, except that none exceeds ``most`` times the
    source's size; what is over goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)
    limited = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
    # Sources that reach their limit first come first. What is left for the others, for each unit of
    # their weight, grows until the first source that stays below its limit.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * float(share) - before
    levels = limited.withColumn("level", left / weight_left)
    level = F.max("level").over(everything)
    return levels.withColumn("target", F.least("limit", level * F.col("weight"))).drop(
        "weight", "limit", "level")


def _copies(offset: Column) -> Column:
    """Whole numbers that the running total passes with a row at ``place``."""
    end = offset + F.col("rate") * F.col("place")
    return F.floor(end / PARTS) - F.floor((end - F.col("rate")) / PARTS)


def _drawn(rows: DataFrame, weights: Sequence[float], share: float, most: int, seed: int) -> DataFrame:
    """``row, size, source_size, target, copies`` for rows ``row, source, size, tie``."""
    order = ["source", "size", "tie", "row"]
    dealt = written(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "mix-ranges")
    parts = dealt.groupBy("source", "part").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    sources = source_targets(parts.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, share, most)
    rate = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") * PARTS))
    sources = sources.withColumn("rate", F.coalesce(rate, F.lit(0)).cast("long"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source", F.col("part").alias("of"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    parts = parts.withColumnRenamed("source", "name").join(sources, F.col("name").eqNullSafe(F.col("source"))).drop("source")
    place = F.row_number().over(Window.partitionBy("part", "source").orderBy("size", "tie", "row"))
    placed = dealt.withColumn("place", place).join(
        parts, (F.col("part") == F.col("of")) & F.col("source").eqNullSafe(F.col("name"))).select(
        "row", "source", "size", "source_size", "target", "rate", (F.col("before") + F.col("place")).alias("place"))

    offsets = [F.pmod(F.xxhash64("source", F.lit(seed), F.lit(i)), F.lit(PARTS)).cast("long") for i in range(OFFSETS)]
    tried = placed.groupBy("source").agg(
        F.first("target").alias("target"), *[F.sum(F.col("size") * _copies(o)).alias(f"words{i}") for i, o in enumerate(offsets)])
    misses = [F.abs(F.col(f"words{i}") - F.col("target")) for i in range(OFFSETS)]
    nearest = F.array_min(F.array(*[
        F.struct(F.when(miss > F.col("target") * MISS, miss).otherwise(F.lit(0.0)), F.lit(i), o.alias("offset"))
        for i, (miss, o) in enumerate(zip(misses, offsets, strict=True))]))
    chosen = tried.select(F.col("source").alias("name"), nearest["offset"].alias("offset"))
    return placed.join(chosen, F.col("source").eqNullSafe(F.col("name"))).select(
        "row", "size", "source_size", "target", _copies(F.col("offset")).alias("copies"))


def _numbered(documents: DataFrame, kept: Column, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """``doc`` as given, and what the draw needs, written once so that row numbers stay as they are."""
    return written(documents.select(
        kept.alias("doc"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
        F.xxhash64(id_col, text_col).alias("tie"), F.monotonically_increasing_id().alias("row")), "mix-rows")


def copies(documents: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
           most: int = MOST_COPIES, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
           source_col: str = "source") -> DataFrame:
    """How often the mix takes each document: id, ``size``, ``source_size``, ``target`` and ``copies``.

    Sizes are in words. ``target`` is what the document's source should give. A null source is a
    source like others, the last one. Null and empty texts have no words, whatever their copies.
    Repeated rows are documents of their own. The same rows and seed give the same mix.
    """
    rows = _numbered(documents, F.col(id_col), id_col, text_col, source_col)
    drawn = _drawn(rows.drop("doc"), weights, share, most, seed)
    return rows.select("row", F.col("doc").alias(id_col)).join(drawn, "row").drop("row")


def mix(documents: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
        most: int = MOST_COPIES, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source") -> DataFrame:
    """The documents of the mix in all their columns, each as often as :func:`copies` says."""
    rows = _numbered(documents, F.struct(*[F.col(f"`{c}`") for c in documents.columns]),
                     id_col, text_col, source_col)
    drawn = _drawn(rows.drop("doc"), weights, share, most, seed).where("copies > 0")
    return rows.select("row", "doc").join(drawn.select("row", "copies"), "row").select(
        "doc", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select("doc.*")
