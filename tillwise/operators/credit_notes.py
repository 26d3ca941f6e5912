"""Credit-note lines and the sales they most likely reverse: an as-of join with a minimum quantity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions import local_day
from tillwise.sources.tables import stored

GOODS = ["customerid", "stockcode"]
#: Length of the time blocks that one customer's sales of one product are split into.
BLOCK_DAYS = 30


def latest_before(events: DataFrame, asked: DataFrame, keys: list[str], time: str, value: str) -> DataFrame:
    """``asked`` with ``value``: the greatest ``value`` of the ``events`` with equal ``keys`` up to the row's ``time``.

    ``value`` must rise with ``time`` (a struct that starts with it).  Each key is
    split into blocks of time: a window looks back inside the block, and a small
    table with one row per key and block covers all earlier ones.
    """
    block = F.floor(F.unix_seconds(time) / (BLOCK_DAYS * 86_400))
    both = events.unionByName(asked, allowMissingColumns=True).withColumn("_block", block)
    inside = Window.partitionBy(*keys, "_block").orderBy(time).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = both.groupBy(*keys, "_block").agg(F.max(value).alias("_best")).select(*keys, "_block", F.max("_best").over(earlier).alias("_earlier"))
    return (both.withColumn("_inside", F.max(value).over(inside)).where(F.col(value).isNull()).join(blocks, [*keys, "_block"])
            .select(*asked.columns, F.coalesce("_inside", "_earlier").alias(value)))


def match_credit_notes(lines: DataFrame) -> DataFrame:
    """One row per credit-note line with the latest earlier sale that it can reverse, if there is one.

    A sale fits if customer and product are equal, it is not later than the
    credit, and its quantity is at least the units returned; at equal times the
    greatest invoice number wins.  Quantities in use per customer and product
    are few, so the latest sale is looked up for each quantity that is large
    enough, and the latest of these is the match.
    """
    credit = F.col("invoiceno").startswith("C")
    credits = stored(lines.where(credit & (F.col("quantity") < 0)).select(
        F.col("invoiceno").alias("credit_invoice"), *GOODS, F.col("invoicedate").alias("credit_time"), (-F.col("quantity").cast("bigint")).alias("units")), "credits")
    asked = credits.dropna(subset=[*GOODS, "credit_time"]).select(*GOODS, "units", F.col("credit_time").alias("time")).distinct()
    sales = lines.where(~credit & (F.col("quantity") > 0) & (F.col("unitprice") >= 0) & F.col("invoicedate").isNotNull())
    sales = stored(sales.join(asked.select(*GOODS).distinct(), GOODS, "left_semi").select(
        *GOODS, F.col("quantity").cast("bigint").alias("sold"), F.col("invoicedate").alias("time"), "invoiceno").distinct(), "sales")
    events = sales.select(*GOODS, "sold", "time", F.struct("time", "invoiceno").alias("sale"))
    enough = asked.join(sales.select(*GOODS, "sold").distinct(), GOODS).where("sold >= units")
    found = latest_before(events, enough, [*GOODS, "sold"], "time", "sale").groupBy(*GOODS, "units", F.col("time").alias("credit_time")).agg(F.max("sale").alias("sale"))
    sale_time = F.col("sale.time")
    return credits.join(found, [*GOODS, "units", "credit_time"], "left").select(
        "credit_invoice", F.col("customerid").alias("CustomerID"), F.col("stockcode").alias("StockCode"), "credit_time", "units",
        F.col("sale.invoiceno").alias("sale_invoice"), sale_time.alias("sale_time"), F.datediff(local_day("credit_time"), local_day(sale_time)).alias("days_after"))
