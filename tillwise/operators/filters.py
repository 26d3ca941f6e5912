"""Row filters, projections and stamps on staging lines."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions import is_valid_sale, parse_bound

log = logging.getLogger(__name__)

INCREMENTAL = "incremental"
BACKFILL = "backfill"

Bound = str | _dt.datetime | _dt.date | Column | None


def drop_null_keys(df: DataFrame, key: str | list[str]) -> DataFrame:
    """Drop rows whose key is NULL (keyless rows are dropped, not failed)."""
    keys = [key] if isinstance(key, str) else key
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def backfill_window(df: DataFrame, start: Bound, end: Bound, column: str = "invoicedate") -> DataFrame:
    """Event-time window, closed at both ends: ``start <= column <= end``.

    A bare end date means its midnight, so the rest of that day is out.
    """
    c = F.col(column)
    return df.where((c >= parse_bound(start)) & (c <= parse_bound(end)))


def incremental_window(df: DataFrame, start: Bound, end: Bound, column: str = "ingested_at") -> DataFrame:
    """Processing-time window, half-open: ``start <= column < end``.

    Adjacent windows split the table without overlap.
    """
    c = F.col(column)
    return df.where((c >= parse_bound(start)) & (c < parse_bound(end)))


def load_window(df: DataFrame, mode: str | None = INCREMENTAL, start: Bound = None, end: Bound = None,
                event_column: str = "invoicedate", ingest_column: str = "ingested_at") -> DataFrame:
    """Select the lines of one load.

    ``incremental`` (the default, also for ``None``) windows on ingestion
    time, ``backfill`` on invoice time.  When either bound is missing the
    whole table is loaded, in both modes, with a warning.
    """
    mode = (mode or INCREMENTAL).lower()
    if mode not in (INCREMENTAL, BACKFILL):
        raise ValueError(f"unknown load mode {mode!r}")
    if start is None or end is None:
        log.warning("load window has a missing bound (start=%r, end=%r): loading the whole table", start, end)
        return df
    if mode == BACKFILL:
        return backfill_window(df, start, end, event_column)
    return incremental_window(df, start, end, ingest_column)


def valid_sales(df: DataFrame, quantity: str = "quantity", price: str = "unitprice") -> DataFrame:
    """Lines that are sales: quantity >= 0 and price >= 0 (zeros kept, NULL out, NaN in)."""
    return df.where(is_valid_sale(quantity, price))


def stamp_ingested(df: DataFrame, at: _dt.datetime | str | None = None, column: str = "ingested_at") -> DataFrame:
    """Add one ingest stamp for the whole batch (default: the current time)."""
    value = F.current_timestamp() if at is None else parse_bound(at)
    return df.withColumn(column, value)


def rejection_reasons(quantity: str = "quantity", price: str = "unitprice") -> Column:
    """Why a line is not a valid sale, in a fixed order; empty for valid lines."""
    q, p = F.col(quantity), F.col(price)
    return F.array_compact(F.array(
        F.when(q.isNull(), F.lit("null_quantity")),
        F.when(q < 0, F.lit("negative_quantity")),
        F.when(p.isNull(), F.lit("null_price")),
        F.when(p < 0, F.lit("negative_price")),
    ))
