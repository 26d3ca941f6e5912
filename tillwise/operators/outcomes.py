"""Customer features as they were known at a time, with what each customer did next."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions import is_valid_sale, line_amount, local_day, money_merge, money_sum, money_to_double


def month_starts(first: _dt.date, last: _dt.date) -> list[_dt.date]:
    """The first day of each month from ``first`` to ``last``, both included."""
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    return [_dt.date(m // 12, m % 12 + 1, 1) for m in months]


def customer_features_with_outcome(lines: DataFrame, snapshots: list[_dt.date], horizon_days: int = 90) -> DataFrame:
    """One row per snapshot and customer known by then: features before it, purchases in the days after it.

    A snapshot is midnight UTC.  Its features use only lines dated and ingested
    before it, so a line that arrives late never changes them; the outcome counts
    every purchase of the next ``horizon_days``, whenever it was ingested.

    Each line is added to the first snapshot that knows it.  Later snapshots follow
    by running sums over these few rows per customer, not by reading lines again.
    """
    days = F.array(*(F.lit(s) for s in sorted(snapshots)))
    sales = lines.where(is_valid_sale() & F.col("customerid").isNotNull() & F.col("invoicedate").isNotNull()).select(
        F.col("customerid").cast("bigint").alias("CustomerID"), "invoiceno", "invoicedate", "ingested_at", line_amount().alias("amount"))

    complete = local_day(F.greatest("invoicedate", "ingested_at"))
    known = sales.where(F.col("ingested_at").isNotNull()).withColumn("since", F.array_min(F.filter(days, lambda s: s > complete)))
    invoices = known.where(F.col("since").isNotNull()).groupBy("CustomerID", "invoiceno", "since").agg(
        F.max("invoicedate").alias("last"), money_sum("amount").alias("spent"))
    first = F.min("since").over(Window.partitionBy("CustomerID", "invoiceno"))
    gained = invoices.withColumn("new", F.col("invoiceno").isNotNull() & (F.col("since") == first)).groupBy("CustomerID", "since").agg(
        F.max("last").alias("last"), money_merge("spent").alias("spent"), F.count_if("new").alias("new"))
    order = Window.partitionBy("CustomerID").orderBy("since")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = gained.select(
        "CustomerID", "since", F.lead("since").over(order).alias("until"), F.max("last").over(so_far).alias("last"), F.sum("new").over(so_far).alias("frequency"),
        F.struct(*(F.sum(f"spent.{part}").over(so_far).alias(part) for part in ("finite", "infinite"))).alias("spent"))
    valid_at = F.filter(days, lambda s: (s >= F.col("since")) & (F.col("until").isNull() | (s < F.col("until"))))
    features = totals.select("CustomerID", F.explode(valid_at).alias("snapshot"), "last", "frequency", money_to_double("spent").alias("monetary"))

    daily = sales.groupBy("CustomerID", local_day("invoicedate").alias("day")).agg(money_sum("amount").alias("spent"))
    awaited = F.filter(days, lambda s: (s <= F.col("day")) & (F.col("day") < F.date_add(s, horizon_days)))
    outcomes = daily.select("CustomerID", F.explode(awaited).alias("snapshot"), "spent").groupBy("CustomerID", "snapshot").agg(
        money_to_double(money_merge("spent")).alias("next_revenue"))
    return features.join(outcomes, ["CustomerID", "snapshot"], "left").select(
        "snapshot", "CustomerID", F.datediff("snapshot", local_day("last")).alias("recency_days"), "frequency", "monetary",
        F.col("next_revenue").isNotNull().alias("buys_again"), F.coalesce("next_revenue", F.lit(0.0)).alias("next_revenue"))
