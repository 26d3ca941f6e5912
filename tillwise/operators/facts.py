"""The fact transform: staging lines to fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions import is_valid_sale, line_amount, local_day, month_key


def fact_sales(lines: DataFrame, tz: str = "UTC", with_month: bool = False) -> DataFrame:
    """Fact rows of the valid lines: sale date and unrounded line amount.

    Duplicate lines and NULL customers are kept; text is copied as stored.
    A narrow projection and filter: no shuffle.
    """
    out = lines.where(is_valid_sale("quantity", "unitprice")).select(
        F.col("invoiceno").alias("InvoiceNo"),
        F.col("customerid").cast("bigint").alias("CustomerID"),
        F.col("stockcode").alias("StockCode"),
        F.col("invoicedate").alias("InvoiceDate"),
        local_day("invoicedate", tz).alias("date"),
        F.col("quantity").alias("Quantity"),
        F.col("unitprice").alias("UnitPrice"),
        line_amount("quantity", "unitprice").alias("amount"),
    )
    if with_month:
        out = out.withColumn("yyyymm", month_key("date"))
    return out
