"""The countries that customers have had, with their dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions import is_valid_sale, latest_value, line_amount, local_day, money_merge, money_sum, money_to_double, month_key


def _changes(seen: DataFrame, *keys: str) -> DataFrame:
    """Rows whose country differs from the one before in time within ``keys``, and the first ones."""
    before = F.lag("country").over(Window.partitionBy(*keys).orderBy("time"))
    return seen.withColumn("_before", before).where(F.col("_before").isNull() | (F.col("_before") != F.col("country"))).drop("_before")


def customer_country_history(lines: DataFrame) -> DataFrame:
    """One row per customer and period with one country, with the valid sales made in it.

    Countries compare trimmed and upper-cased.  A period lasts from the first line
    that names its country to the first that names another; the last one has no end.
    Sales count by their time, whatever country they name.

    A customer with a large share of all lines is worked on month by month: each
    month is reduced to its changes and sums before anything is ordered per customer.
    """
    country = F.upper(F.regexp_replace("country", r"(?U)^\s+|\s+$", ""))
    dated = lines.where(F.col("customerid").isNotNull() & F.col("invoicedate").isNotNull()).select(
        F.col("customerid").cast("bigint").alias("CustomerID"), F.col("invoicedate").alias("time"), month_key(local_day("invoicedate")).alias("month"),
        country.alias("country"), "ingested_at", is_valid_sale().alias("valid"), line_amount().alias("amount"))
    seen = dated.where("country != ''").groupBy("CustomerID", "month", "time").agg(latest_value("country", "ingested_at").alias("country"))
    starts = _changes(_changes(seen, "CustomerID", "month"), "CustomerID")
    until = F.lead("time").over(Window.partitionBy("CustomerID").orderBy("time"))
    periods = starts.select("CustomerID", "month", "time", F.struct(F.col("time").alias("valid_from"), until.alias("valid_to"), "country").alias("period"))

    sales = dated.where("valid").groupBy("CustomerID", "month", "time").agg(F.count("*").alias("lines"), money_sum("amount").alias("spent"))
    both = periods.unionByName(sales, allowMissingColumns=True)
    in_month = both.withColumn("period", F.max("period").over(Window.partitionBy("CustomerID", "month").orderBy("time")))
    monthly = in_month.groupBy("CustomerID", "month", "period").agg(F.sum("lines").alias("lines"), money_merge("spent").alias("spent"))
    # Sales before a month's first change belong to the period that an earlier month began.
    earlier = F.max("period").over(Window.partitionBy("CustomerID").orderBy("month").rangeBetween(Window.unboundedPreceding, -1))
    return (monthly.withColumn("period", F.coalesce("period", earlier)).where(F.col("period").isNotNull())
            .groupBy("CustomerID", "period").agg(F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"), money_to_double(money_merge("spent")).alias("revenue"))
            .select("CustomerID", "period.valid_from", "period.valid_to", F.col("period.country").alias("customer_country"), "lines",
                    F.coalesce("revenue", F.lit(0.0)).alias("revenue")))
