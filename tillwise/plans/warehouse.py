"""The warehouse as Parquet folders, and the star load that adds to it.

Layout under one root, where ``N`` numbers the loads from 1::

    fact_sales/load=N/yyyymm=.../   facts by month, sorted in files by
                                    (CustomerID, StockCode, date, InvoiceNo)
    daily_revenue/load=N/           what the load adds to each day
    dim_customer/load=N/            rows (CustomerID, customer_country, loaded_at)
    dim_product/load=N/             rows (StockCode, product_desc, loaded_at)
    commits/load=N/                 written last: the load counts from here on
    dim_date/                       the calendar
    customer_country_history/       periods of each customer's countries
    quarantine/                     staging lines the fact load rejected, with reasons

Readers see only committed loads, so facts, revenue and dimensions of a load
appear together.  A load that stopped part way left no commit: the next one takes
its number and replaces what it wrote.  One load runs at a time.

Dimensions behave like a replacing table: readers merge their rows to the latest
per key.  Revenue is the sum of what the loads added; no load reads or rewrites
earlier months.

Loads are idempotent: fact lines whose ``(InvoiceNo, InvoiceDate)`` pair
(NULL-safe) an earlier load stored are left out, so repeating a window, or
overlapping a backfill with daily loads, adds nothing.
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.functions import local_day, money_merge, money_sum, money_to_double, month_key
from tillwise.operators.dimensions import current_dimension, stamp_loaded
from tillwise.operators.facts import fact_sales
from tillwise.operators.filters import Bound, load_window, rejection_reasons
from tillwise.operators.joins import null_safe_anti_join, null_safe_semi_join
from tillwise.schemas import DIM_CUSTOMER_STORED, DIM_DATE, DIM_PRODUCT_STORED, FACT_COLUMNS, FACT_SALES_STORED, STAGING
from tillwise.sources.parquet import month_filter
from tillwise.sources.tables import finished_folders, read_parquet_or_empty, stored

log = logging.getLogger(__name__)

FACT_SORT = ["CustomerID", "StockCode", "date", "InvoiceNo"]
FACT_PAIR = ["InvoiceNo", "InvoiceDate"]
COMMIT = T.StructType([T.StructField("note", T.StringType()), T.StructField("last_run", T.LongType()),
                       T.StructField("loaded_at", T.TimestampType()), T.StructField("lines", T.LongType())])
REVENUE_ADDED = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("added", T.StructType([T.StructField("finite", T.DecimalType(38, 6)), T.StructField("infinite", T.DoubleType())])),
    T.StructField("lines", T.LongType()),
])


@dataclass(frozen=True)
class Warehouse:
    root: str

    @property
    def fact_path(self) -> str:
        return f"{self.root}/fact_sales"

    @property
    def revenue_path(self) -> str:
        return f"{self.root}/daily_revenue"

    @property
    def customer_path(self) -> str:
        return f"{self.root}/dim_customer"

    @property
    def product_path(self) -> str:
        return f"{self.root}/dim_product"

    @property
    def country_history_path(self) -> str:
        return f"{self.root}/customer_country_history"

    @property
    def commit_path(self) -> str:
        return f"{self.root}/commits"

    @property
    def calendar_path(self) -> str:
        return f"{self.root}/dim_date"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    def last_load(self, spark: SparkSession) -> int:
        """Number of the last committed load; 0 for an empty warehouse."""
        return max((int(folder.rsplit("=", 1)[1]) for folder in finished_folders(spark, f"{self.commit_path}/load=*")), default=0)

    def last_run(self, spark: SparkSession) -> int | None:
        """Greatest number of a requested run that a committed load applied; None before the first."""
        return self._committed(spark, self.commit_path, COMMIT).agg(F.max("last_run")).first()[0]

    def _committed(self, spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
        rows = read_parquet_or_empty(spark, path, T.StructType([*schema.fields, T.StructField("load", T.LongType())]))
        return rows.where(F.col("load") <= self.last_load(spark)).drop("load")

    def facts(self, spark: SparkSession, months=None) -> DataFrame:
        """Stored facts with their month; ``months`` reads only those partitions."""
        facts = self._committed(spark, self.fact_path, FACT_SALES_STORED)
        return facts if months is None else facts.where(month_filter("yyyymm", months))

    def facts_of_load(self, spark: SparkSession, load: int) -> DataFrame:
        """Facts that one load added."""
        return read_parquet_or_empty(spark, f"{self.fact_path}/load={load}", FACT_SALES_STORED)

    def revenue(self, spark: SparkSession) -> DataFrame:
        """Stored revenue per day."""
        return self.revenue_lines(spark).drop("lines")

    def revenue_lines(self, spark: SparkSession) -> DataFrame:
        """Stored revenue per day and the number of fact lines that it adds up."""
        added = self._committed(spark, self.revenue_path, REVENUE_ADDED)
        return added.groupBy("date").agg(money_to_double(money_merge("added")).alias("revenue"), F.sum("lines").alias("lines"))

    def customer_rows(self, spark: SparkSession) -> DataFrame:
        return self._committed(spark, self.customer_path, DIM_CUSTOMER_STORED)

    def product_rows(self, spark: SparkSession) -> DataFrame:
        return self._committed(spark, self.product_path, DIM_PRODUCT_STORED)

    def customers(self, spark: SparkSession) -> DataFrame:
        return current_dimension(self.customer_rows(spark), "CustomerID", "customer_country")

    def products(self, spark: SparkSession) -> DataFrame:
        return current_dimension(self.product_rows(spark), "StockCode", "product_desc")

    def calendar(self, spark: SparkSession) -> DataFrame:
        return read_parquet_or_empty(spark, self.calendar_path, DIM_DATE)


class LoadInterruptedError(RuntimeError):
    """Raised by a step hook to stop a load between two of its writes."""


class RevenueMismatchError(RuntimeError):
    """Stored revenue differs from the stored facts."""


@dataclass
class LoadResult:
    """Number of the load, and how many fact lines it added."""

    load: int
    lines: int


def window_keys(lines: DataFrame) -> DataFrame:
    """The different customers, products and invoices of a load window, found in one pass over its lines.

    ``kind`` tells them apart; ``number`` is a customer, ``code`` a product or
    invoice.  Per key there is a row for each ``value`` (country or description)
    and ingest stamp, with the latest invoice time; an invoice has a row per time.
    """
    types = {"number": "bigint", "code": "string", "value": "string", "stamp": "timestamp", "time": "timestamp", "latest": "timestamp"}

    def entry(kind: str, **columns: str) -> Column:
        return F.struct(F.lit(kind).alias("kind"), *((F.col(columns[c]) if c in columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()))

    entries = F.array(entry("customer", number="customerid", value="country", stamp="ingested_at", latest="invoicedate"),
                      entry("product", code="stockcode", value="description", stamp="ingested_at", latest="invoicedate"),
                      entry("invoice", code="invoiceno", time="invoicedate"))
    return lines.select(F.inline(entries)).groupBy("kind", "number", "code", "value", "stamp", "time").agg(F.max("latest").alias("latest"))


def add_load(wh: Warehouse, facts: DataFrame, customers: DataFrame, products: DataFrame, loaded_at: _dt.datetime | None = None,
             note: str = "", last_run: int | None = None, on_step: Callable[[str], None] | None = None) -> LoadResult:
    """Store facts (with ``yyyymm``), their revenue and dimension rows as one load, visible all at once.

    The commit keeps ``note`` and, for loads of a run log, the number of the last run applied.

    ``on_step`` is called after each write (``dimensions``, ``facts``,
    ``revenue``, ``commit``) and may raise to stop the load.
    """
    spark, step = facts.sparkSession, on_step or (lambda name: None)
    load = wh.last_load(spark) + 1
    stamp = loaded_at or _dt.datetime.now(_dt.timezone.utc)
    stamp_loaded(customers, stamp).write.mode("overwrite").parquet(f"{wh.customer_path}/load={load}")
    stamp_loaded(products, stamp).write.mode("overwrite").parquet(f"{wh.product_path}/load={load}")
    step("dimensions")
    # Few, large files per month: adaptive execution joins small months' parts and splits large ones.
    (facts.hint("rebalance", F.col("yyyymm")).sortWithinPartitions("yyyymm", *FACT_SORT)
     .write.mode("overwrite").partitionBy("yyyymm").parquet(f"{wh.fact_path}/load={load}"))
    step("facts")
    written = read_parquet_or_empty(spark, f"{wh.fact_path}/load={load}", FACT_SALES_STORED)
    added = written.groupBy("date").agg(money_sum("amount").alias("added"), F.count("*").alias("lines"))
    added.write.mode("overwrite").parquet(f"{wh.revenue_path}/load={load}")
    step("revenue")
    lines = read_parquet_or_empty(spark, f"{wh.revenue_path}/load={load}", REVENUE_ADDED).agg(F.coalesce(F.sum("lines"), F.lit(0))).first()[0]
    commit = spark.createDataFrame([(note, last_run, stamp, lines)], COMMIT)
    commit.write.mode("overwrite").parquet(f"{wh.commit_path}/load={load}")
    step("commit")
    return LoadResult(load, lines)


def unstored(wh: Warehouse, facts: DataFrame, pairs: DataFrame, tz: str = "UTC") -> DataFrame:
    """``facts`` without those whose invoice and time an earlier load stored; ``pairs`` are their different ones.

    ``facts`` may be any rows with the columns of a pair.
    """
    spark = facts.sparkSession
    if not wh.last_load(spark):
        return facts
    months = [r[0] for r in pairs.select(month_key(local_day("InvoiceDate", tz))).distinct().collect()]
    known = null_safe_semi_join(wh.facts(spark, months).select(*FACT_PAIR).distinct(), pairs, FACT_PAIR)
    return null_safe_anti_join(facts, known, FACT_PAIR)


def load_star(staging: DataFrame, wh: Warehouse, mode: str | None = "incremental", start: Bound = None,
              end: Bound = None, loaded_at: _dt.datetime | None = None, tz: str = "UTC",
              on_step: Callable[[str], None] | None = None) -> LoadResult:
    """Load one window of staging into both dimensions, the facts and daily revenue.

    ``mode`` is ``incremental`` (ingestion-time window, half-open) or
    ``backfill`` (invoice-time window, closed); a missing bound loads the
    whole table with a warning.
    """
    return load_lines(load_window(staging, mode, start, end), wh, loaded_at, tz, f"{mode} {start} {end}", on_step)


def load_lines(lines: DataFrame, wh: Warehouse, loaded_at: _dt.datetime | None = None, tz: str = "UTC", note: str = "",
               on_step: Callable[[str], None] | None = None) -> LoadResult:
    """Load staging lines into both dimensions, the facts and daily revenue.

    The lines are read twice: for their keys, and for their facts.
    """
    window = lines.select(*STAGING.fieldNames())
    keys = stored(window_keys(window), "window-keys")
    order = F.struct("stamp", "latest", "value")
    customers = keys.where("kind = 'customer' AND number IS NOT NULL").groupBy(F.col("number").alias("CustomerID")).agg(F.max(order)["value"].alias("customer_country"))
    products = keys.where("kind = 'product'").groupBy(F.col("code").alias("StockCode")).agg(F.max(order)["value"].alias("product_desc"))
    pairs = keys.where("kind = 'invoice'").select(F.col("code").alias("InvoiceNo"), F.col("time").alias("InvoiceDate"))
    facts = unstored(wh, fact_sales(window, tz, with_month=True), pairs, tz)
    return add_load(wh, facts, customers, products, loaded_at, note, on_step=on_step)


def checked_revenue(spark: SparkSession, wh: Warehouse, tolerance: float = 1e-9) -> DataFrame:
    """``date, revenue, fact_revenue, lines``: stored revenue beside the sum of the stored facts.

    Raises :class:`RevenueMismatchError` if they disagree on any day.
    """
    sums = wh.facts(spark).groupBy(F.col("date").alias("day")).agg(money_to_double(money_sum("amount")).alias("fact_revenue"), F.count("*").alias("fact_lines"))
    revenue = wh.revenue_lines(spark)
    both = stored(revenue.join(sums, revenue["date"].eqNullSafe(sums["day"]), "full"), "revenue-check")
    near = F.abs(F.col("revenue") - F.col("fact_revenue")) <= F.abs("fact_revenue") * tolerance
    agree = F.col("lines").eqNullSafe(F.col("fact_lines")) & (F.col("revenue").eqNullSafe(F.col("fact_revenue")) | F.coalesce(near, F.lit(False)))
    wrong = both.where(~agree).count()
    if wrong:
        raise RevenueMismatchError(f"stored revenue and facts disagree on {wrong} days")
    return both.select("date", "revenue", "fact_revenue", "lines")


def described_facts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Stored facts with the customer's country and the product's description from the dimensions."""
    facts, products = wh.facts(spark), wh.products(spark).withColumnRenamed("StockCode", "_code")
    return (facts.join(wh.customers(spark), "CustomerID", "left").join(products, F.col("StockCode").eqNullSafe(F.col("_code")), "left")
            .select("InvoiceNo", "CustomerID", "customer_country", "StockCode", "product_desc", "InvoiceDate", "date", "Quantity", "UnitPrice", "amount"))


def compact_dimension(rows: DataFrame, key: str, value: str, target_path: str) -> None:
    """Write a dimension log to a new folder with one row per key: its latest, with its own load time."""
    latest = F.max(F.struct("loaded_at", value))
    merged = rows.groupBy(key).agg(latest.alias("_row")).select(key, f"_row.{value}", "_row.loaded_at")
    merged.write.mode("errorifexists").parquet(target_path)


def quarantine_rejects(staging: DataFrame, wh: Warehouse) -> DataFrame:
    """Write the lines the fact load rejects, each with its reasons, next to the facts.

    The quarantine is a snapshot of ``staging``'s rejects, replaced on each
    run (it is never read by the write), so running it again duplicates
    nothing.  Every staged line is either a valid fact or here.
    """
    reasons = rejection_reasons("quantity", "unitprice")
    rejected = staging.select(*STAGING.fieldNames(), reasons.alias("reasons")).where(F.size("reasons") > 0)
    rejected.write.mode("overwrite").parquet(wh.quarantine_path)
    return staging.sparkSession.read.parquet(wh.quarantine_path)


def stored_facts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return wh.facts(spark).select(*FACT_COLUMNS)
