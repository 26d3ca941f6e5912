"""Per-file and per-day checks of landing exports, as the ingest gate sees them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions import local_day
from tillwise.sources.csv import parse_export_lines


def _flags(parsed: DataFrame):
    data = F.col("is_data")
    keyed = data & F.col("invoiceno").isNotNull()
    return data, keyed, keyed & (F.col("quantity") < 0), keyed & (F.col("unitprice") < 0)


def landing_file_gate(lines: DataFrame) -> DataFrame:
    """Per landing file: data lines, keyless lines, negative counts, and whether
    the file alone would pass the gate.  Header-only files are listed."""
    return file_gate(parse_export_lines(lines, keep_all=True))


def file_gate(parsed: DataFrame) -> DataFrame:
    """:func:`landing_file_gate` of lines that are parsed already, headers and empty lines included."""
    data, keyed, neg_q, neg_p = _flags(parsed)
    return (
        parsed.groupBy("file_key")
        .agg(
            F.max("landed_at").alias("landed_at"),
            F.count_if(data).alias("data_lines"),
            F.count_if(data & F.col("invoiceno").isNull()).alias("null_invoice"),
            F.count_if(neg_q).alias("neg_qty"),
            F.count_if(neg_p).alias("neg_price"),
        )
        .withColumn("passes", (F.col("neg_qty") == 0) & (F.col("neg_price") == 0))
    )


def first_deliveries(rows: DataFrame) -> DataFrame:
    """``rows`` without invoices that an earlier file of theirs delivered too.

    Files are ordered by ``landed_at``, which is equal in all rows of a file, then
    ``file_key``.  Repeats inside a file stay, and so do rows without an invoice
    number.  Only the few invoices with several files are joined.
    """
    files = rows.where(F.col("invoiceno").isNotNull()).select("invoiceno", "landed_at", "file_key").distinct()
    order = F.struct("landed_at", "file_key")
    several = files.groupBy("invoiceno").agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = files.join(several, "invoiceno").where(order != F.col("first")).select("invoiceno", "file_key")
    return rows.join(later, ["invoiceno", "file_key"], "left_anti").select(rows.columns)


def landing_day_quality(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per landing day: files, data lines, keyless lines and files failing the gate.

    Files are reduced first (one row per file), then per day.
    """
    per_file = landing_file_gate(lines)
    return (
        per_file.groupBy(local_day("landed_at", tz).alias("landing_day"))
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("data_lines").cast("bigint").alias("data_lines"),
            F.sum("null_invoice").cast("bigint").alias("keyless"),
            F.count_if(~F.col("passes")).alias("failing_files"),
        )
    )
