"""Intermediate results in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from replytone.session import ensure_checkpoint_dir, run_folder


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` now and keep it in the shared folder, with no lineage to repeat."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new sub-folder of the shared folder and read it back."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
