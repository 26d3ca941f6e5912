"""Aggregations: gate counts, revenue rollups and per-customer features.

Money is summed exactly as decimals (see ``tillwise.functions``) and cast to
double at the end, so a total never depends on partitioning.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions import money_total, month_key, recency_days


def violation_counts(df: DataFrame, key: str = "invoiceno", quantity: str = "quantity",
                     price: str = "unitprice") -> DataFrame:
    """One row: keyless rows, and negative quantities and prices among keyed rows.

    Computed in one pass.  A NULL or NaN measure is not negative.
    ``gate_passes`` is true when there is no negative value.
    """
    keyed = F.col(key).isNotNull()
    return df.agg(
        F.count_if(~keyed).alias("null_invoice"),
        F.count_if(keyed & (F.col(quantity) < 0)).alias("neg_qty"),
        F.count_if(keyed & (F.col(price) < 0)).alias("neg_price"),
    ).withColumn("gate_passes", (F.col("neg_qty") == 0) & (F.col("neg_price") == 0))


def distinct_keys(df: DataFrame, keys: str | list[str]) -> DataFrame:
    """The set of non-NULL key values (strings compare exactly)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond).select(*keys).distinct()


def daily_revenue(facts: DataFrame, date_col: str = "date", amount_col: str = "amount") -> DataFrame:
    """``sum(amount)`` per day; days without facts have no row, zero days stay."""
    return facts.groupBy(date_col).agg(money_total(amount_col).alias("revenue"))


def monthly_revenue(facts: DataFrame, date_col: str = "date", amount_col: str = "amount") -> DataFrame:
    """Revenue and line count per ``yyyymm`` (a NULL date forms one NULL month)."""
    return facts.groupBy(month_key(date_col).alias("yyyymm")).agg(
        money_total(amount_col).alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
    )


def merge_rollup(current: DataFrame, delta: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Add partial sums to stored ones: the union, summed per key.

    Applying the same delta twice counts it twice; callers apply a delta once
    (or recompute from facts, as the star load does).
    """
    both = current.select(*keys, *measures).unionByName(delta.select(*keys, *measures))
    return both.groupBy(*keys).agg(*[money_total(m).alias(m) for m in measures])


def last_purchase(facts: DataFrame, key: str = "CustomerID", ts: str = "InvoiceDate") -> DataFrame:
    return facts.groupBy(key).agg(F.max(ts).alias("last_purchase"))


def purchase_frequency(facts: DataFrame, key: str = "CustomerID", invoice: str = "InvoiceNo") -> DataFrame:
    """Exact number of distinct non-NULL invoices per customer group (0 if none)."""
    return facts.groupBy(key).agg(F.count_distinct(invoice).alias("frequency"))


def monetary_value(facts: DataFrame, key: str = "CustomerID", amount: str = "amount") -> DataFrame:
    return facts.groupBy(key).agg(money_total(amount).alias("monetary"))


def rfm_features(facts: DataFrame, as_of: str | _dt.date | Column | None = None, key: str = "CustomerID",
                 tz: str = "UTC") -> DataFrame:
    """Recency, frequency and monetary value per customer group, in one aggregation.

    All NULL-customer lines form one group.  ``as_of`` defaults to today.
    Spark plans the single distinct count as a partial aggregation on
    (customer, invoice) followed by one on customer, so a heavy customer is
    combined map-side and never shuffled whole.
    """
    agg = facts.groupBy(key).agg(
        F.max("InvoiceDate").alias("_last"),
        F.count_distinct("InvoiceNo").alias("frequency"),
        money_total("amount").alias("monetary"),
    )
    return agg.select(
        F.col(key).alias("CustomerID"),
        recency_days("_last", as_of, tz).alias("recency_days"),
        F.col("frequency"),
        F.col("monetary"),
    )
