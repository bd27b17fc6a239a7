"""Files that carry rows from one stage of a job to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


class StageFiles:
    """Writes each stage's rows as Parquet under one new folder and hands on what the files hold.

    ``rows`` has the number of rows that each stage wrote. Files that hold another number are an
    error, so a lost or repeated part can't reach the next stage unseen.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.rows: dict[str, int] = {}

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as stage ``name`` and return it read back from its files."""
        path = f"{self.folder}/{name}"
        seen = Observation(name)
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
        self.rows[name] = seen.get["rows"]
        back = self.spark.read.schema(df.schema).parquet(path)
        found = back.count()  # from the files' footers
        if found != self.rows[name]:
            raise RuntimeError(f"stage {name} wrote {self.rows[name]} rows, but {path} holds {found}")
        return back
