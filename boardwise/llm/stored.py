"""Intermediate tables in the cluster's shared folder, which cut lineage and outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from boardwise.session import scratch_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint root and read it back."""
    path = scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
