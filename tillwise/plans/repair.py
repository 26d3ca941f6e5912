"""Repair of a staging table to which invoices were appended twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.schemas import STAGING, STAGING_COLUMNS


def split_restaged(lines: DataFrame) -> DataFrame:
    """``lines`` with ``kept``: false where the invoice was first staged by an earlier ingest batch.

    Lines without an invoice number or ingest stamp are kept.  Only invoices of
    several batches are joined, so lines need not shuffle while these are few.
    """
    stamps = lines.where(F.col("invoiceno").isNotNull()).groupBy("invoiceno").agg(F.min("ingested_at").alias("_first"), F.max("ingested_at").alias("_last"))
    several = stamps.where("_first < _last").drop("_last")
    return lines.join(several, "invoiceno", "left").select(*STAGING_COLUMNS, F.coalesce(F.col("ingested_at") <= F.col("_first"), F.lit(True)).alias("kept"))


def repair_staging(lines: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Write the repaired table and the removed lines to the new folder ``target`` in one pass; return both.

    They are its partitions ``kept=true`` and ``kept=false``, and together hold every line of the input.
    """
    split_restaged(lines).write.mode("errorifexists").partitionBy("kept").parquet(target)
    both = lines.sparkSession.read.schema(T.StructType([*STAGING.fields, T.StructField("kept", T.BooleanType())])).parquet(target)
    return both.where("kept").drop("kept"), both.where("NOT kept").drop("kept")
