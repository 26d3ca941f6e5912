"""Keyed anti-joins: skipping known invoices and stored fact lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.aggregates import distinct_keys


def new_invoices(batch: DataFrame, existing: DataFrame | None, keys: str | list[str] = "invoiceno") -> DataFrame:
    """Lines of ``batch`` whose invoice is not in ``existing``.

    Works on whole invoices: a later line of a known invoice is skipped too,
    while repeated lines inside the batch all stay.  ``existing=None`` (no
    staging table yet) keeps everything.  The known keys are reduced to a
    set of the batch's own keys first.  While the batch's keys are few, Spark
    broadcasts them and the history is only scanned; otherwise each known
    invoice moves once, not once per line.  Tasks hold known keys in memory
    and let the lines pass by: whole lines are never sorted.
    """
    if existing is None:
        return batch
    keys = [keys] if isinstance(keys, str) else list(keys)
    known = distinct_keys(existing, keys).join(distinct_keys(batch, keys), keys, "left_semi")
    return batch.join(known.hint("shuffle_hash"), keys, "left_anti").select(*batch.columns)


def null_safe_condition(left: DataFrame, right: DataFrame, keys: list[str], prefix: str = ""):
    """Join condition: ``left[k]`` equals ``right[prefix + k]`` for every key, NULL equal to NULL.

    Give the right side's keys a prefix when both sides come from the same
    table, so each side's columns resolve unambiguously.
    """
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[f"{prefix}{k}"])
        cond = c if cond is None else cond & c
    return cond


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys])
    return left.join(r, null_safe_condition(left, r, keys, "_r_"), how)


def null_safe_semi_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``left`` whose key tuple, NULL equal to NULL, is in ``right``."""
    return _null_safe_join(left, right, keys, "left_semi")


def null_safe_anti_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``left`` whose key tuple, NULL equal to NULL, is not in ``right``."""
    return _null_safe_join(left, right, keys, "left_anti")


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    For small tables derived from configuration (not from the data), whose
    size is checked here instead of assumed; beyond the bound the join is
    left to the planner.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
