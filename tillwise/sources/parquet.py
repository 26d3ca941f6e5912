"""Parquet sinks and the month-partitioned warehouse layout."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.sources.tables import read_parquet_or_empty


def parquet_overwrite(df: DataFrame, path: str) -> None:
    """Replace a snapshot.  Never point this at a path ``df`` reads from."""
    df.write.mode("overwrite").parquet(path)


def month_filter(column: str, months: Iterable[int | None]) -> Column:
    """Predicate selecting the given month keys; ``None`` selects the NULL month."""
    months = list(months)
    keys = [m for m in months if m is not None]
    cond = F.col(column).isin(keys) if keys else F.lit(False)
    if any(m is None for m in months):
        cond = cond | F.col(column).isNull()
    return cond


def partitioned_write(df: DataFrame, path: str, partition_col: str, sort_cols: list[str],
                      cluster_cols: list[str] | None = None, mode: str = "append") -> None:
    """Write ``df`` laid out by ``partition_col`` with rows sorted inside files.

    Rows are range-partitioned on the partition column plus ``cluster_cols``:
    each task holds a contiguous run of months (few, large files per month),
    a large month still spreads over many tasks, and all rows sharing the
    cluster key land in the same file (a file commit is atomic, so a stopped
    write never leaves half of such a group).  ``mode="overwrite"`` replaces
    only the partitions present in ``df`` (dynamic partition overwrite).
    """
    keys = [partition_col] + list(cluster_cols or [])
    out = df.repartitionByRange(*keys).sortWithinPartitions(partition_col, *sort_cols)
    writer = out.write.partitionBy(partition_col)
    if mode == "overwrite":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode(mode)
    writer.parquet(path)


def warehouse_scan(spark: SparkSession, path: str, schema: T.StructType, months: Iterable[int | None] | None = None,
                   partition_col: str = "yyyymm") -> DataFrame:
    """Read a month-partitioned table; ``months`` prunes partitions at listing time."""
    df = read_parquet_or_empty(spark, path, schema)
    if months is not None:
        df = df.where(month_filter(partition_col, months))
    return df
