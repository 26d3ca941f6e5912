"""Analytical reports over staging lines.

All reports read the staging table (lower-case columns).  "Valid" lines are
sales (quantity >= 0 and price >= 0).  Reports that need a per-customer or
per-invoice figure aggregate to that grain first, so the hot anonymous group
and heavy customers are combined map-side before any shuffle, and joins run
between pre-aggregated tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions import (
    is_valid_sale, latest_value, line_amount, local_day, money_merge, money_sum, money_to_double, money_total,
    month_key, months_between_keys, parse_bound,
)
from tillwise.operators.dimensions import current_dimension
from tillwise.schemas import STAGING_COLUMNS


def _valid(lines: DataFrame) -> DataFrame:
    return lines.where(is_valid_sale("quantity", "unitprice"))


def _amount():
    return line_amount("quantity", "unitprice")


def invoice_totals(lines: DataFrame) -> DataFrame:
    """One row per invoice: valid lines, units, value, time span and customers."""
    return (
        _valid(lines).where(F.col("invoiceno").isNotNull())
        .groupBy("invoiceno")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").cast("bigint").alias("units"),
            money_total(_amount()).alias("amount"),
            F.min("invoicedate").alias("first_time"),
            F.max("invoicedate").alias("last_time"),
            F.count_distinct("customerid").alias("customers"),
        )
    )


def basket_stats_by_month(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per month: invoices, mean invoice value and mean lines per invoice.

    An invoice belongs to the month of its earliest invoice time.
    """
    per_invoice = (
        _valid(lines).where(F.col("invoiceno").isNotNull())
        .groupBy("invoiceno")
        .agg(F.min("invoicedate").alias("_first"), money_sum(_amount()).alias("_amount"), F.count(F.lit(1)).alias("_lines"))
        .where(F.col("_first").isNotNull())
    )
    return (
        per_invoice.groupBy(month_key(local_day("_first", tz)).alias("yyyymm"))
        .agg(F.count(F.lit(1)).alias("invoices"), money_merge("_amount").alias("_total"), F.sum("_lines").alias("_lines"))
        .select(
            "yyyymm", "invoices",
            (money_to_double("_total") / F.col("invoices").cast("double")).alias("avg_amount"),
            (F.col("_lines").cast("double") / F.col("invoices").cast("double")).alias("avg_lines"),
        )
    )


def _customer_months(lines: DataFrame, tz: str) -> DataFrame:
    """(customerid, yyyymm) of known customers' valid dated lines, with the month's amount."""
    return (
        _valid(lines).where(F.col("customerid").isNotNull() & F.col("invoicedate").isNotNull())
        .groupBy("customerid", month_key(local_day("invoicedate", tz)).alias("yyyymm"))
        .agg(money_sum(_amount()).alias("_amount"))
    )


def customer_first_purchase_cohorts(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """New customers per month of first valid purchase, and their revenue in that month."""
    cm = _customer_months(lines, tz)
    first = cm.groupBy("customerid").agg(F.min("yyyymm").alias("yyyymm"))
    return (
        cm.join(first, ["customerid", "yyyymm"])
        .groupBy(F.col("yyyymm").alias("cohort"))
        .agg(F.count(F.lit(1)).alias("new_customers"), money_to_double(money_merge("_amount")).alias("first_month_revenue"))
    )


def cohort_retention(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """Active customers per (first-purchase month, months since)."""
    cm = _customer_months(lines, tz).select("customerid", "yyyymm")
    first = cm.groupBy("customerid").agg(F.min("yyyymm").alias("cohort"))
    return (
        cm.join(first, "customerid")
        .groupBy("cohort", months_between_keys("yyyymm", "cohort").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )


def top_products_by_month(lines: DataFrame, k: int = 10, tz: str = "UTC") -> DataFrame:
    """The ``k`` stock codes with the highest revenue per month (ties: code ascending)."""
    per_code = (
        _valid(lines).where(F.col("invoicedate").isNotNull() & F.col("stockcode").isNotNull())
        .groupBy(month_key(local_day("invoicedate", tz)).alias("yyyymm"), F.col("stockcode").alias("StockCode"))
        .agg(money_total(_amount()).alias("revenue"), F.sum("quantity").cast("bigint").alias("units"))
    )
    w = Window.partitionBy("yyyymm").orderBy(F.col("revenue").desc(), F.col("StockCode").asc())
    return (
        per_code.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("yyyymm", "rank", "StockCode", "revenue", "units")
    )


def top_customers_by_revenue(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` known customers with the highest revenue and their share of all revenue.

    The total includes anonymous lines.  Ranking uses Spark's top-k
    (``orderBy`` + ``limit``): each task keeps its own best ``k`` and only
    those are merged.
    """
    per_customer = _valid(lines).groupBy("customerid").agg(money_sum(_amount()).alias("_rev"))
    total = per_customer.agg(money_to_double(money_merge("_rev"))).collect()[0][0]
    top = (
        per_customer.where(F.col("customerid").isNotNull())
        .select(F.col("customerid").alias("CustomerID"), money_to_double("_rev").alias("revenue"))
        .orderBy(F.col("revenue").desc(), F.col("CustomerID").asc())
        .limit(k)
    )
    w = Window.orderBy(F.col("revenue").desc(), F.col("CustomerID").asc())
    share = F.try_divide(F.col("revenue"), F.lit(total).cast("double"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "CustomerID", "revenue", share.alias("share"))


def revenue_by_country_month(lines: DataFrame, customer_rows: DataFrame, tz: str = "UTC") -> DataFrame:
    """Revenue and customers per (country, month), country from the merged customer dimension.

    Facts are first reduced to (customer, month); that small table is joined
    to the dimension, so the heavy customers never meet the join unreduced.
    """
    dim = current_dimension(customer_rows, "CustomerID", "customer_country")
    cm = (
        _valid(lines)
        .groupBy(F.col("customerid").alias("CustomerID"), month_key(local_day("invoicedate", tz)).alias("yyyymm"))
        .agg(money_sum(_amount()).alias("_rev"))
    )
    return (
        cm.join(dim, "CustomerID", "left")
        .groupBy(F.col("customer_country").alias("country"), "yyyymm")
        .agg(money_to_double(money_merge("_rev")).alias("revenue"), F.count("CustomerID").alias("customers"))
    )


def revenue_reconciliation(lines: DataFrame, tolerance: float = 1e-6, tz: str = "UTC") -> DataFrame:
    """Per month: fact amount, sum of daily revenue, sum of customer totals, and agreement.

    The three figures come from three rollups of one (month, day, customer)
    pre-aggregate, each summed exactly, so they agree unless a rollup is
    wrong.
    """
    grain = (
        _valid(lines)
        .withColumn("date", local_day("invoicedate", tz))
        .groupBy(month_key("date").alias("yyyymm"), "date", "customerid")
        .agg(money_sum(_amount()).alias("_amt"))
    )
    facts = grain.groupBy("yyyymm").agg(money_merge("_amt").alias("_fact"))
    daily = (grain.groupBy("yyyymm", "date").agg(money_merge("_amt").alias("_day"))
             .groupBy(F.col("yyyymm").alias("_m1")).agg(money_merge("_day").alias("_daily")))
    cust = (grain.groupBy("yyyymm", "customerid").agg(money_merge("_amt").alias("_c"))
            .groupBy(F.col("yyyymm").alias("_m2")).agg(money_merge("_c").alias("_cust")))
    j = facts.join(daily, F.col("yyyymm").eqNullSafe(F.col("_m1")), "left")
    j = j.join(cust, F.col("yyyymm").eqNullSafe(F.col("_m2")), "left")
    fa, dr, ct = money_to_double("_fact"), money_to_double("_daily"), money_to_double("_cust")
    tol = F.when(fa == 0, F.lit(tolerance)).otherwise(F.abs(fa) * tolerance)
    return j.select(
        "yyyymm", fa.alias("fact_amount"), dr.alias("daily_revenue_total"), ct.alias("customer_total"),
        (((fa == dr) | (F.abs(fa - dr) <= tol)) & ((fa == ct) | (F.abs(fa - ct) <= tol))).alias("agree"),
    )


def late_arrivals_by_ingest_day(lines: DataFrame, late_after: int = 1, very_late_after: int = 28,
                                tz: str = "UTC") -> DataFrame:
    """Per ingestion day: lines, late lines, very late lines and the largest lag in days."""
    lag = F.datediff(local_day("ingested_at", tz), local_day("invoicedate", tz))
    return (
        lines.where(F.col("ingested_at").isNotNull() & F.col("invoicedate").isNotNull())
        .select(local_day("ingested_at", tz).alias("ingest_day"), lag.alias("_lag"))
        .groupBy("ingest_day")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("_lag") > late_after).alias("late_lines"),
            F.count_if(F.col("_lag") > very_late_after).alias("very_late_lines"),
            F.max("_lag").cast("int").alias("max_lag_days"),
        )
    )


def late_revenue_restatement(lines: DataFrame, start, end, before: _dt.date | str, tz: str = "UTC") -> DataFrame:
    """Sale days before ``before`` that gain revenue from lines ingested in ``[start, end)``.

    One aggregation: per day, the window's added revenue and line count, and
    the revenue already ingested before the window.
    """
    s, e = parse_bound(start), parse_bound(end)
    cutoff = before if isinstance(before, _dt.date) else _dt.date.fromisoformat(str(before))
    ing = F.col("ingested_at")
    in_window = (ing >= s) & (ing < e)
    amt = _amount()
    per_day = (
        _valid(lines)
        .withColumn("date", local_day("invoicedate", tz))
        .where((F.col("date") < F.lit(cutoff)) & (ing < e))
        .groupBy("date")
        .agg(
            money_sum(F.when(ing < s, amt)).alias("_prior"),
            money_sum(F.when(in_window, amt)).alias("_added"),
            F.count_if(in_window).alias("lines"),
        )
        .where(F.col("lines") > 0)
    )
    return per_day.select(
        "date",
        F.coalesce(money_to_double("_prior"), F.lit(0.0)).alias("prior_revenue"),
        F.coalesce(money_to_double("_added"), F.lit(0.0)).alias("added_revenue"),
        "lines",
    )


def duplicate_line_report(lines: DataFrame) -> DataFrame:
    """Lines occurring more than once with all columns equal (NULL = NULL, NaN = NaN)."""
    return (
        lines.groupBy(*STAGING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def restaged_invoices(lines: DataFrame) -> DataFrame:
    """Invoices appended by two or more ingest batches (a NULL stamp is a batch of its own)."""
    per_batch = lines.where(F.col("invoiceno").isNotNull()).groupBy("invoiceno", "ingested_at").agg(
        F.count(F.lit(1)).alias("_lines"))
    return (
        per_batch.groupBy("invoiceno")
        .agg(F.count(F.lit(1)).alias("batches"), F.min("ingested_at").alias("first_batch"),
             F.max("ingested_at").alias("last_batch"), F.sum("_lines").alias("lines"))
        .where(F.col("batches") >= 2)
    )


def ingest_batch_summary(lines: DataFrame) -> DataFrame:
    """Per ingest batch: lines, invoices, keyless lines, invoice-time span, negative lines."""
    negative = (F.col("quantity") < 0) | (F.col("unitprice") < 0)
    return lines.groupBy("ingested_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("invoiceno").alias("invoices"),
        F.count_if(F.col("invoiceno").isNull()).alias("null_invoice"),
        F.min("invoicedate").alias("min_invoice_time"),
        F.max("invoicedate").alias("max_invoice_time"),
        F.count_if(F.coalesce(negative, F.lit(False))).alias("negative_lines"),
    )


def customer_country_conflicts(lines: DataFrame) -> DataFrame:
    """Customers whose lines name two or more countries, with the country latest-wins picks.

    Countries are first reduced to distinct (customer, country) pairs, so the
    list gathered per customer is bounded by the distinct countries, not by
    the customer's lines.
    """
    pairs = (
        lines.where(F.col("customerid").isNotNull() & F.col("country").isNotNull())
        .groupBy("customerid", "country")
        .agg(F.max(F.struct("ingested_at", "invoicedate")).alias("_latest"))
    )
    return (
        pairs.groupBy(F.col("customerid").alias("CustomerID"))
        .agg(
            F.sort_array(F.collect_list("country")).alias("countries"),
            latest_value("country", F.col("_latest.ingested_at"), F.col("_latest.invoicedate")).alias("latest_country"),
        )
        .where(F.size("countries") >= 2)
    )


def fold_text(c):
    """Trim edge white space (non-breaking space included), fold inner runs to one space, upper-case."""
    return F.upper(F.trim(F.regexp_replace(c, r"(?U)\s+", " ")))


def product_description_conflicts(lines: DataFrame) -> DataFrame:
    """Stock codes with two or more distinct description texts, and how many remain after folding."""
    per_text = (
        lines.where(F.col("stockcode").isNotNull() & F.col("description").isNotNull())
        .groupBy("stockcode", "description").agg(F.count(F.lit(1)).alias("_lines"))
    )
    return (
        per_text.groupBy(F.col("stockcode").alias("StockCode"))
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.count_distinct(fold_text(F.col("description"))).alias("variants_folded"),
            F.sum("_lines").alias("lines"),
        )
        .where(F.col("variants") >= 2)
    )


def days_without_sales(lines: DataFrame, calendar: DataFrame, start: _dt.date, end: _dt.date,
                       tz: str = "UTC") -> DataFrame:
    """Calendar days in ``[start, end]`` with no valid sale, with the ISO weekday."""
    days = calendar.where(F.col("date").between(F.lit(start), F.lit(end))).select("date").distinct()
    sale_days = _valid(lines).select(local_day("invoicedate", tz).alias("date")).where(
        F.col("date").between(F.lit(start), F.lit(end))).distinct()
    return days.join(sale_days, "date", "left_anti").select("date", (F.weekday("date") + 1).cast("int").alias("weekday"))
