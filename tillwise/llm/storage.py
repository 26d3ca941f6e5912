"""Intermediate tables and running totals shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read back.

    Later steps then read the same rows even after executors are lost, and
    nothing before this point runs again.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """Inside, Spark hands long rows to Python about ``size`` bytes at a time.

    By default ten thousand whole texts are in memory at once, in Spark's process and
    again in Python's, for each running task.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def running_start(df: DataFrame, out: str, amount: Column, key: Column, group: list[str] | None = None,
                  rows_per_part: int = 50_000) -> DataFrame:
    """Add ``out``: the sum of ``amount`` over all rows before this one, within ``group``.

    Rows are dealt to parts by a hash of ``key`` and ordered by it inside a part,
    so no task sorts a whole group: a small table of part totals gives where each
    part starts.  ``key`` should tell rows apart; ``df`` must give the same rows
    each time it is read (see :func:`stored`).
    """
    group = group or []
    parts = max(1, -(-df.count() // rows_per_part))
    dealt = df.withColumns({"_amount": amount.cast("long"), "_key": key}).withColumn(
        "_part", F.pmod(F.xxhash64("_key"), F.lit(parts)))
    totals = dealt.groupBy(*group, "_part").agg(F.sum("_amount").alias("_total"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*(F.col(g).alias(f"_g{i}") for i, g in enumerate(group)), F.col("_part").alias("_p"),
                           F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*group, "_part").orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    same = F.col("_part") == F.col("_p")
    for i, g in enumerate(group):
        same &= F.col(g).eqNullSafe(F.col(f"_g{i}"))
    return (dealt.withColumn("_inside", F.coalesce(F.sum("_amount").over(inside), F.lit(0)))
            .join(starts, same).withColumn(out, F.col("_start") + F.col("_inside"))
            .select(*(c for c in df.columns if c != out), out))


def join_spread(rows: DataFrame, table: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Inner join of ``rows`` with ``table``, whose column ``size`` (dropped) says how many rows each of its keys meets.

    Keys that meet over a ten-thousandth of all rows are broadcast, so no task
    gets all rows of a hot key; there can be at most ten thousand of them.
    ``keys`` must not be null.
    """
    total = table.agg(F.sum(size)).first()[0] or 0
    hot = F.col(size) * 10_000 > total
    common, others = F.broadcast(table.where(hot).drop(size)), table.where(~hot).drop(size)
    return rows.join(common, keys).unionByName(rows.join(common.select(keys), keys, "left_anti").join(others, keys))


def filter_by_keys(rows: DataFrame, keys: DataFrame, key: str, keep: bool, most_broadcast: int = 5_000_000) -> DataFrame:
    """``rows`` whose ``key`` is (``keep``) or is not in the table ``keys`` of different keys of eight bytes.

    Up to ``most_broadcast`` keys are broadcast, so that long rows stay where
    they are; beyond that both sides are shuffled.
    """
    keys = keys.select(key)
    few = keys.limit(most_broadcast + 1).count() <= most_broadcast
    return rows.join(F.broadcast(keys) if few else keys, key, "left_semi" if keep else "left_anti")


def row_key() -> Column:
    """Tells documents apart by ``doc_id`` and ``text``, whichever of them is null or repeated."""
    return F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("?")), F.coalesce("text", F.lit("\u0000")))
