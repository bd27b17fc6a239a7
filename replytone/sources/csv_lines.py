"""Raw CSV lines of scraped post files: field counts, header detection and decoding.

A landed file is read as one row per physical line ``(file_name, line_no,
line)``. A line is a record when it has exactly 36 fields, counted on the raw
text before any parsing: 1 plus the commas outside double-quoted spans, where a
line with an odd number of quotes is read as if one quote were prepended. That
single rule rejects the fragments of multi-line posts, cut-off lines, HTML
error pages, empty lines and lines that lost or gained a field. Records are
then decoded with ``from_csv`` (``"`` as quote and escape, empty fields null,
no trimming), a linear, codegen-friendly parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replytone.functions.times import valid_date
from replytone.schemas import POST_FIELDS, RAW_POST_DDL

N_POST_FIELDS = len(POST_FIELDS)
QUOTED_SPAN = r'"[^"]*"'
CSV_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"}

MALFORMED, HEADER, ACCEPTED, OTHER_LANGUAGE = "malformed", "header", "accepted", "other_language"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def field_count(line: str | Column) -> Column:
    """1 plus the commas outside double-quoted spans; odd quote counts read with one quote prepended."""
    raw = F.coalesce(_col(line), F.lit(""))
    quotes = F.length(raw) - F.length(F.regexp_replace(raw, '"', ""))
    balanced = F.when(quotes % 2 == 1, F.concat(F.lit('"'), raw)).otherwise(raw)
    outside = F.regexp_replace(balanced, QUOTED_SPAN, "")
    return (F.length(outside) - F.length(F.regexp_replace(outside, ",", "")) + 1).cast("int")


def decode_fields(line: str | Column) -> Column:
    """The 36 fields of a line as a struct of strings, decoded as CSV."""
    return F.from_csv(_col(line), RAW_POST_DDL, CSV_OPTIONS)


def classify_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``fields`` (the raw count), ``rec`` (decoded struct, null unless 36 fields) and ``status``.

    ``status`` is 'malformed' (not 36 fields), 'header' (fourth field is the
    word 'date'), 'accepted' (language field exactly 'en') or 'other_language'.
    The count and the decode are evaluated once per line inside a one-row
    generator, so filters on ``status`` are not rewritten into repeated
    parsing of the raw line.
    """
    from replytone.operators.ordering import spread
    n = field_count(line)
    once = F.struct(n.alias("fields"), F.when(n == N_POST_FIELDS, decode_fields(line)).alias("rec"))
    staged = spread(lines).select("*", F.inline(F.array(once)))
    status = (F.when(F.col("fields") != N_POST_FIELDS, F.lit(MALFORMED))
              .when(F.col("rec.date").eqNullSafe("date"), F.lit(HEADER))
              .when(F.col("rec.language") == "en", F.lit(ACCEPTED))
              .otherwise(F.lit(OTHER_LANGUAGE)))
    return staged.withColumn("status", status)


def filter_field_count(lines: DataFrame, n: int = N_POST_FIELDS, line: str = "line") -> DataFrame:
    """Keep lines with exactly ``n`` fields by the raw count."""
    return lines.where(field_count(line) == n)


def parse_records(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no"),
                  line: str = "line") -> DataFrame:
    """Record lines decoded into the 36 named string fields; headers and non-records dropped."""
    recs = classify_lines(lines, line).where(F.col("status").isin(ACCEPTED, OTHER_LANGUAGE))
    return recs.select(*keep, *[F.col(f"rec.`{n}`").alias(n) for n in POST_FIELDS])


def _text_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    return spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(paths)


def _line_text() -> Column:
    return F.regexp_replace("value", r"\r\z", "").alias("line")


def read_raw_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw text files as ``(file_name, line_no, line)``, one row per physical line.

    Folders are read with all folders in them. Large files are read by many tasks: each counts
    the lines of its own block of a file, and a line's number is its place in the block plus the
    lines of the blocks before. A final line break does not start another line; a trailing ``\\r``
    and a byte-order mark are removed.
    """
    text = _text_files(spark, paths)
    rows = text.select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), _line_text())
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = text.groupBy(F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block")).agg(
        F.count(F.lit(1)).alias("n"))
    before = blocks.select("file_name", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("file_name", "block").orderBy("at"))
    return rows.withColumn("place", place).join(before, ["file_name", "block"]).select(
        "file_name", (F.col("before") + F.col("place")).alias("line_no"), "line")


def cast_post_types(records: DataFrame) -> DataFrame:
    """Parsed records with the archive's integer fields cast to bigint (null where they do not cast)."""
    from replytone.schemas import POST_BIGINT_FIELDS
    out = records
    for name in POST_BIGINT_FIELDS:
        if name in out.columns:
            out = out.withColumn(name, F.col(name).try_cast("bigint"))
    return out


def read_posts(spark: SparkSession, paths: str | list[str], numbered: bool = True) -> DataFrame:
    """Raw scraped CSV files as the 36-field post table (plus ``file_name`` and ``line_no``).

    Lines without exactly 36 fields (fragments of multi-line posts, cut-off
    lines) and header lines anywhere in a file are dropped. Numbering lines takes a
    second pass over the files and a shuffle; without ``numbered`` there is no ``line_no``.
    """
    if numbered:
        return parse_records(read_raw_lines(spark, paths))
    lines = _text_files(spark, paths).select(F.col("_metadata.file_path").alias("file_name"), _line_text())
    return parse_records(lines, keep=("file_name",))


def read_archive(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw scraped CSV files as the post archive: typed posts with the search that returned them.

    ``search_since`` and ``search_keyword`` come from the file's name, ``source_file`` is its name with
    the folder it lies in.
    """
    posts = cast_post_types(read_posts(spark, paths, numbered=False)).withColumn("video", F.col("video").try_cast("int"))
    name = F.url_decode("file_name")
    return posts.select(
        *POST_FIELDS, F.nullif(F.regexp_extract(name, r"keyword=([^/]*)\.csv", 1), F.lit("")).alias("search_keyword"),
        valid_date(F.regexp_extract(name, r"([0-9]{4}-[0-9]{2}-[0-9]{2})_[^/]*$", 1)).alias("search_since"),
        F.regexp_extract(name, r"([^/]*/[^/]*)$", 1).alias("source_file"))


def union_archives(*archives: DataFrame) -> DataFrame:
    """All rows of overlapping archives (``UNION ALL`` by column name); duplicates stay for dedup."""
    out = archives[0]
    for df in archives[1:]:
        out = out.unionByName(df)
    return out
