"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sitecast.sources.tables import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet under the shared folder and read it back.

    The work behind `df` runs once however often the result is read, and a lost
    executor re-reads the table instead of repeating that work. Column names must
    differ in more than case.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
