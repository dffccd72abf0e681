"""Table access by folder and name, and the shared folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table `name` inside `tables_dir`."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """Path of the same table for a streaming reader, whether it is one file or a folder of files.

    It is a pattern that matches this table alone, because a stream refuses the plain path of a single file."""
    return table_path(tables_dir, f"{{{name}}}")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table. Nothing is materialised: Catalyst prunes columns and
    pushes filters into the scan of whatever the caller selects."""
    return spark.read.parquet(table_path(tables_dir, name))


def input_version(spark: SparkSession, tables_dir: str, name: str) -> int:
    """A number that changes with the files of a table: their names, sizes and modification times.

    Only the file listing is read, by Spark, so any file system will do."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_path(tables_dir, name))
    return files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0] or 0


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by spark.checkpoint.dir (or the context's checkpoint dir).

    A local-mode session without one (a test or a laptop run) gets a fresh
    temporary folder; a cluster session without one is an error, because a
    machine-local folder is not visible to the other executors.
    """
    sc = spark.sparkContext
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    sc_dir = sc.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "No shared folder configured: set spark.checkpoint.dir to a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="sitecast-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return local


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for tables a job writes; unique per call,
    so a job never replaces output it did not make in this run."""
    return f"{shared_dir(spark)}/sitecast/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared checkpoint folder and cut its lineage.

    Used for small intermediate tables (panels, feature tables, per-file headers)
    that several later steps read: they are computed once, and a lost executor
    re-reads the checkpoint instead of recomputing the work behind it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
