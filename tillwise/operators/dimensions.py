"""Dimensions: batch rows, type-1 upserts and the calendar.

"Latest wins" everywhere is the max of a struct of ordering columns, which
Spark aggregates partially on the map side: a customer holding a large share
of the lines is combined inside each task before the shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions import latest_value


def latest_by_key(lines: DataFrame, key: str, value: str, out_key: str, out_value: str) -> DataFrame:
    """Per key the value of its latest line.

    Lines are first reduced to one row per key, value and ingest stamp by a hash
    aggregation; only these few rows are compared as wholes, which needs a sort.
    """
    stamps = lines.groupBy(F.col(key).alias(out_key), F.col(value).alias(out_value), "ingested_at").agg(F.max("invoicedate").alias("invoicedate"))
    return stamps.groupBy(out_key).agg(latest_value(out_value, "ingested_at", "invoicedate").alias(out_value))


def batch_dim_customer(lines: DataFrame, key: str = "customerid", value: str = "country",
                       out_key: str = "CustomerID", out_value: str = "customer_country") -> DataFrame:
    """One country per known customer of a batch, taken before validity filtering.

    The country is the one of the line with the latest ``ingested_at``, then
    latest ``invoicedate``, then greatest country, NULLs last at each step.
    """
    return latest_by_key(lines.where(F.col(key).isNotNull()), key, value, out_key, out_value)


def batch_dim_product(lines: DataFrame, key: str = "stockcode", value: str = "description",
                      out_key: str = "StockCode", out_value: str = "product_desc") -> DataFrame:
    """One description per stock code of a batch; a NULL code forms one row.

    Same ordering as :func:`batch_dim_customer`; the description is NULL only
    when every line of the code lacks one.
    """
    return latest_by_key(lines, key, value, out_key, out_value)


def current_dimension(stored: DataFrame, key: str, value: str, loaded_col: str = "loaded_at") -> DataFrame:
    """Merge stored dimension rows: per key the row with the latest load stamp
    (ties: greatest value).  This is what a replacing table shows once merged."""
    return stored.groupBy(key).agg(latest_value(value, loaded_col).alias(value))


def upsert_latest(current: DataFrame, updates: DataFrame, key: str, value: str) -> DataFrame:
    """Type-1 upsert: keys in ``updates`` take its value (even NULL), others keep theirs.

    Both inputs hold one row per key.  Keys compare NULL-safely (a NULL key is
    one key).  Done as one aggregation over the union, ranking update rows
    above current rows, so it costs one shuffle and no join.
    """
    ranked = current.select(key, value, F.lit(0).alias("_src")).unionByName(
        updates.select(key, value, F.lit(1).alias("_src")))
    return ranked.groupBy(key).agg(F.max(F.struct("_src", value)).getField(value).alias(value))


def stamp_loaded(df: DataFrame, at: _dt.datetime | None = None, column: str = "loaded_at") -> DataFrame:
    value = F.current_timestamp() if at is None else F.lit(
        at if at.tzinfo else at.replace(tzinfo=_dt.timezone.utc)).cast("timestamp")
    return df.withColumn(column, value)


def date_spine(spark: SparkSession, start: _dt.date | str, end: _dt.date | str) -> DataFrame:
    """One row per day from ``start`` up to, not including, ``end``.

    Built from ``spark.range`` (an empty or reversed range yields no rows).
    """
    s = start if isinstance(start, _dt.date) else _dt.date.fromisoformat(start)
    e = end if isinstance(end, _dt.date) else _dt.date.fromisoformat(end)
    n = max((e - s).days, 0)
    return spark.range(n).select(F.date_add(F.lit(s), F.col("id").cast("int")).alias("date"))


def missing_dates(spine: DataFrame, calendar: DataFrame, column: str = "date") -> DataFrame:
    """Days of ``spine`` that ``calendar`` does not hold (a per-date anti-join)."""
    return spine.join(calendar.select(column).distinct(), column, "left_anti")
