"""Declared-schema CSV readers and CSV/line writers.

CSV exists only at the edges. Writers quote with ``"`` and escape by doubling
it, never trim, and keep Spark's part-file layout; arrays are joined into one
string column first (labels with ``|``). No save mode is implied: an existing
path is an error unless the caller passes ``mode``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WRITE_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
                 "ignoreTrailingWhiteSpace": "false", "nullValue": "", "emptyValue": '""'}
READ_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false"}


def scan_csv_schema(spark: SparkSession, path: str | list[str], schema: StructType | str,
                    header: bool = False, multiline: bool = False) -> DataFrame:
    """Read CSV files (a file, folder or ``part*`` glob) with a declared schema.

    ``multiline`` is for files whose texts may hold line breaks, as written replies and
    corpus posts do; each file is then read by one task.
    """
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path, header=header, multiLine=multiline)


def scan_csv_multiline(spark: SparkSession, path: str | list[str], schema: StructType | str | None = None,
                       partitions: int | None = None) -> DataFrame:
    """Read CSV with a header and line breaks inside quoted fields.

    A multi-line file cannot be split, so each file is read by one task; pass
    ``partitions`` to spread the rows afterwards. Without a schema, types are
    inferred (one extra pass over the files).
    """
    reader = spark.read.options(**READ_OPTIONS).option("multiLine", "true").option("header", "true")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    df = reader.csv(path)
    return df.repartition(partitions) if partitions else df


def join_array(col: str | Column, sep: str = "|") -> Column:
    """An array column as one string joined by ``sep``."""
    return F.concat_ws(sep, F.col(col) if isinstance(col, str) else col)


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "errorifexists",
              partitions: int | None = None) -> None:
    """Write CSV part files; ``partitions`` sets the number of files (round-robin)."""
    out = df.repartition(partitions) if partitions else df
    out.write.mode(mode).options(**WRITE_OPTIONS).option("header", str(header).lower()).csv(path)


def csv_line(cols: Sequence[str]) -> Column:
    """Each row's columns as one CSV line."""
    return F.to_csv(F.struct(*[F.col(c) for c in cols]), WRITE_OPTIONS)


def write_lines(df: DataFrame, cols: Sequence[str], path: str, mode: str = "errorifexists") -> None:
    """Write each row as one comma-joined text line."""
    df.select(csv_line(cols).alias("value")).write.mode(mode).text(path)
