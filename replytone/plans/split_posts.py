"""Recovery of landed posts whose text has line breaks.

Ingest reads landed files line by line, so a post with line breaks arrives as fragments. Here
quotation marks tell where such a post ends: it starts on a line with an odd number of them, and
ends on the first later line that makes their total even.

Whether a line belongs to an open post follows from running totals over its file: of lines, of
quotation marks, and of the last line that starts a record. A file is cut into chunks of lines,
and each chunk starts from the totals of those before it, so no task needs a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replytone.schemas import POST_FIELDS
from replytone.sources.csv_lines import HEADER, N_POST_FIELDS, classify_lines, decode_fields, field_count

RECORD_START = r"^[0-9]+,[0-9]+,"
CHUNK_LINES = 50_000


def _with_last_start(lines: DataFrame, chunk_lines: int) -> DataFrame:
    """``file_name, line_no, line`` and, for lines from a file's first start on, ``start`` and ``here``.

    Both hold a line's number, the number of lines and of quotation marks up to it; ``start`` is the
    last line up to this one that starts a record or is a header, with ``opens``: whether a
    record stays open behind it.
    """
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    marked = classify_lines(lines.where(F.col("line").isNotNull())).select(
        "file_name", "line_no", "line", quotes.cast("bigint").alias("quotes"),
        (F.col("status") == HEADER).alias("header"), F.col("line").rlike(RECORD_START).alias("begins"),
        F.floor(F.col("line_no") / chunk_lines).alias("chunk"))

    def running(window):
        return F.sum(F.lit(1).cast("bigint")).over(window), F.sum("quotes").over(window)

    # Totals within each chunk; its last line has those of the chunk.
    within = Window.partitionBy("file_name", "chunk").orderBy("line_no")
    n, q = running(within)
    counted = marked.withColumn("n", n).withColumn("q", q)
    opens = F.col("begins") & ~F.col("header") & (F.col("quotes") % 2 == 1)
    start = F.when(F.col("begins") | F.col("header"), F.struct("line_no", "n", "q", opens.alias("opens")))
    counted = counted.withColumn("start", F.max(start).over(within))

    chunks = counted.groupBy("file_name", "chunk").agg(
        F.max("n").alias("n"), F.max("q").alias("q"), F.max("start").alias("start"))
    earlier = Window.partitionBy("file_name").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before_n, before_q = (F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in ("n", "q"))
    chunks = chunks.withColumn("before_n", before_n).withColumn("before_q", before_q)

    def shifted(start, n, q):
        return F.when(start.isNotNull(), F.struct(
            start["line_no"].alias("line_no"), (start["n"] + n).alias("n"), (start["q"] + q).alias("q"), start["opens"].alias("opens")))

    chunks = chunks.withColumn("start", shifted(F.col("start"), F.col("before_n"), F.col("before_q")))
    chunks = chunks.select("file_name", "chunk", "before_n", "before_q", F.max("start").over(earlier).alias("carried"))
    return counted.join(chunks, ["file_name", "chunk"]).select(
        "file_name", "line_no", "line",
        F.coalesce(shifted(F.col("start"), F.col("before_n"), F.col("before_q")), "carried").alias("start"),
        F.struct("line_no", (F.col("n") + F.col("before_n")).alias("n"), (F.col("q") + F.col("before_q")).alias("q")).alias("here"))


def recover_split_posts(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Posts that spread over several lines: ``file_name, first_line, last_line`` and the 36 fields as text.

    A post starts on a line that begins with two numbers and has an odd number of quotation marks. It
    takes in the lines up to the first that makes their number even. It is given up if a line number is
    missing by then, the file ends, or another record or a header starts. What is left must have
    exactly 36 fields. Lines are told apart by file and number; null lines count as missing.
    """
    open_lines = _with_last_start(lines, chunk_lines).where("start.opens")
    # Even since the start: the record is complete with this line.
    complete = (F.col("here.q") - F.col("start.q")) % 2 == 1
    record = Window.partitionBy("file_name", "start.line_no")
    end = F.min(F.when(complete, F.struct(F.col("here.line_no").alias("line_no"), F.col("here.n").alias("n")))).over(record)
    whole = open_lines.withColumn("end", end).where(
        (F.col("line_no") <= F.col("end.line_no"))
        & (F.col("end.line_no") - F.col("start.line_no") == F.col("end.n") - F.col("start.n")))
    text = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]), "\n")
    posts = whole.groupBy("file_name", F.col("start.line_no").alias("first_line")).agg(
        F.max("line_no").alias("last_line"), text.alias("text"))
    # A one-row generator, so that the text is decoded once and not for every field.
    decoded = posts.where(field_count("text") == N_POST_FIELDS).select(
        "file_name", "first_line", "last_line", F.inline(F.array(F.struct(decode_fields("text").alias("post")))))
    return decoded.select("file_name", "first_line", "last_line", *[F.col(f"post.`{c}`").alias(c) for c in POST_FIELDS])
