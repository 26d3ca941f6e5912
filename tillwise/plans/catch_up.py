"""Catching up on loads that the schedule missed."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions import is_valid_sale, local_day
from tillwise.operators.joins import null_safe_semi_join
from tillwise.plans.warehouse import FACT_PAIR, LoadResult, Warehouse, load_lines


def catch_up(staging: DataFrame, wh: Warehouse, now: _dt.datetime) -> LoadResult:
    """Load every staged line ingested before ``now`` whose invoice and time no earlier load stored.

    Dimensions and daily revenue follow, as with any load; a second catch-up adds no facts.
    """
    return load_lines(staging.where(F.col("ingested_at") < F.lit(now)), wh, note=f"catch-up until {now:%Y-%m-%d %H:%M}")


def missed_days(staging: DataFrame, wh: Warehouse, load: int, now: _dt.datetime) -> DataFrame:
    """``day, lines``: the ingestion days whose lines the catch-up with number ``load`` had to add."""
    added = wh.facts_of_load(staging.sparkSession, load).select(*FACT_PAIR).distinct()
    lines = staging.where(is_valid_sale() & (F.col("ingested_at") < F.lit(now))).withColumnsRenamed({"invoiceno": "InvoiceNo", "invoicedate": "InvoiceDate"})
    counts = lines.groupBy(*FACT_PAIR, local_day("ingested_at").alias("day")).agg(F.count("*").alias("lines"))
    return null_safe_semi_join(counts, added, FACT_PAIR).groupBy("day").agg(F.sum("lines").alias("lines"))
