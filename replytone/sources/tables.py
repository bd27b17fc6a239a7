"""Loading the input tables of a run from one folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from replytone.schemas import CSV_TABLES
from replytone.sources.csv_io import scan_csv_multiline
from replytone.sources.csv_lines import read_archive, read_raw_lines


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A table from its CSV form: scraped files for posts and landed lines, else a file with a header.

    Columns of a file with a header are those of the table, in order; texts may hold line breaks.
    """
    if name in ("tweets", "timeline"):
        return read_archive(spark, path)
    if name == "landing_lines":
        return read_raw_lines(spark, path)
    return scan_csv_multiline(spark, path, CSV_TABLES.get(name))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` or, where there is none, the CSV file or folder ``<name>.csv``."""
    base = f"{tables_dir.rstrip('/')}/{name}"
    try:
        return spark.read.parquet(f"{base}.parquet")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    return read_csv_table(spark, f"{base}.csv", name)


class Tables:
    """Lazy access to the named tables of one folder.

    Each attribute is a fresh, lazy DataFrame, so a job only scans the tables
    (and, after pruning, the columns) its plan actually uses.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
