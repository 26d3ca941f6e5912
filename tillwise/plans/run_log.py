"""Applying a log of requested loads to a warehouse that lasts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators import runs
from tillwise.operators.facts import fact_sales
from tillwise.plans.warehouse import FACT_PAIR, LoadResult, Warehouse, add_load, unstored
from tillwise.sources.tables import stored


def apply_runs(staging: DataFrame, resolved: DataFrame, wh: Warehouse, runs_per_load: int = 100,
               on_step: Callable[[str], None] | None = None) -> list[LoadResult]:
    """Apply the requested runs that the warehouse has not applied yet, in order.

    ``resolved`` comes from :func:`~tillwise.operators.runs.resolve_runs`.
    Consecutive runs are applied together, ``runs_per_load`` at a time, as one
    load whose result equals theirs: a run leaves out invoices that an earlier one
    stored, and each invoice is judged on its own.  Invoices are judged before lines
    are read, so a load moves only the lines that it adds.  After a stop, calling
    this again continues behind the last committed load.
    """
    done = wh.last_run(staging.sparkSession)
    waiting = sorted(r[0] for r in resolved.select("run_id").collect() if done is None or r[0] > done)
    groups = stored(runs.line_groups(staging), "line-groups") if waiting else None
    results = []
    for begin in range(0, len(waiting), runs_per_load):
        first, last = waiting[begin], waiting[min(begin + runs_per_load, len(waiting)) - 1]
        some = resolved.where(F.col("run_id").between(first, last))
        accepted = stored(runs.replayed_groups(groups, some), "groups-accepted")
        pairs = accepted.select(*(F.col(c).alias(name) for c, name in zip(runs.PAIR, FACT_PAIR, strict=True)), "ingested_at")
        kept = stored(unstored(wh, pairs, pairs.select(*FACT_PAIR).distinct()).toDF(*runs.GROUP), "groups-kept")
        new = fact_sales(runs.lines_of_groups(staging, groups, kept), with_month=True)
        customers = runs.replay_dimension(staging, some, "customerid", "country", "CustomerID", "customer_country")
        products = runs.replay_dimension(staging, some, "stockcode", "description", "StockCode", "product_desc", drop_null_key=False)
        results.append(add_load(wh, new, customers, products, note=f"runs {first} to {last}", last_run=last, on_step=on_step))
    return results
