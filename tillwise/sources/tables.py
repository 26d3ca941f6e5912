"""Reading named Parquet tables from a folder, and tolerant multi-path reads."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillwise.session import scratch_path


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_parquet_if_exists(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """Read a Parquet folder (or glob) with a fixed schema; ``None`` when nothing is there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet folder with a fixed schema; a folder not yet written is empty."""
    df = read_parquet_if_exists(spark, path, schema)
    return df if df is not None else spark.createDataFrame([], schema)


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose write has ended, by the ``_SUCCESS`` file that Spark adds last."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def read_finished(spark: SparkSession, pattern: str, schema: T.StructType) -> DataFrame:
    """All finished Parquet folders matching ``pattern``; what a stopped write left behind is not read."""
    folders = finished_folders(spark, pattern)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_union(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    """Union of several Parquet locations under one schema, skipping missing ones."""
    frames = [read_parquet_or_empty(spark, p, schema) for p in paths]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared scratch area and read back.

    For intermediate results that several later steps read: they are computed
    once, and stay the same when executors are lost.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
