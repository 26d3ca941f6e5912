"""Streaming pipelines.

Every stream writes through ``foreachBatch`` into a folder named after the
micro-batch id, in overwrite mode.  Spark replays an unfinished micro-batch
with the same id and the same input after a restart, so a replay rewrites
exactly the folder it wrote before: restarts neither lose nor double rows.
Progress (the files already read, the aggregation state) lives in the
checkpoint folder.

* :func:`stream_ingest` - landing export lines to staging, each file once,
  skipping invoices staged before or by earlier micro-batches, validating
  staging after every micro-batch;
* :func:`stream_daily_revenue` - daily revenue kept current with no watermark,
  so a sale arriving a year late still raises its day;
* :func:`stream_files_to_revenue` - real CSV files to staging and daily revenue;
* :func:`stream_customer_dim` - latest country per customer;
* :func:`stream_landing_file_stats` - per-file gate counts of landing files,
  summarised per landing day by :func:`landing_day_summary`.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions import local_day, money_merge, money_sum, money_to_double, money_total
from tillwise.operators.facts import fact_sales
from tillwise.operators.filters import stamp_ingested
from tillwise.operators.joins import new_invoices
from tillwise.operators.landing import first_deliveries
from tillwise.operators.quality import COUNTS_SCHEMA, Rule, add_counts, finish_report, rule_counts
from tillwise.plans.ingest import StagingArea
from tillwise.schemas import STAGING_COLUMNS
from tillwise.sources.csv import parse_export_lines, read_export_files
from tillwise.sources.tables import finished_folders, read_finished, read_parquet_or_empty, stored


#: Sums that can be added to: see :func:`tillwise.functions.money_sum`.
REVENUE_TOTALS = "date date, amount struct<finite: decimal(38,6), infinite: double>, lines bigint"


def _start(df: DataFrame, fn, checkpoint: str, available_now: bool, name: str, output_mode: str = "append"):
    w = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).outputMode(output_mode).queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="60 seconds")
    return w.start()


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch-{batch_id:08d}"


def ingest_landing_batch(lines: DataFrame, staging: StagingArea, batch_id: int, tz: str = "UTC") -> DataFrame:
    """The staging rows one micro-batch of landing lines appends.

    Landing days are the logical batches: inside a micro-batch an invoice is
    kept only from its earliest landing day (a later redelivery is skipped,
    as it would be by a later batch), repeats within that day all stay, and
    each day's rows are stamped with that day's greatest ``landed_at``.  The
    result is therefore the same however days are grouped into micro-batches,
    as long as they arrive in day order.
    """
    days = lines.groupBy(local_day("landed_at", tz).alias("_day")).agg(F.max("landed_at").alias("ingested_at"))
    parsed = parse_export_lines(lines).where(F.col("invoiceno").isNotNull()).withColumn("_day", local_day("landed_at", tz))
    first = parsed.groupBy("invoiceno").agg(F.min("_day").alias("_day"))
    own = batch_folder(staging.append_root, batch_id)
    staged = staging.read_with_paths().where(~F.col("_path").contains(own + "/")).drop("_path")
    kept = new_invoices(parsed.join(first, ["invoiceno", "_day"]), staged, "invoiceno")
    return kept.join(days, "_day").select("file_key", "line_no", *STAGING_COLUMNS)


def stream_ingest(landing: DataFrame, staging: StagingArea, checkpoint: str, rules: list[Rule] | None = None,
                  report_root: str | None = None, available_now: bool = True, tz: str = "UTC") -> StreamingQuery:
    """Ingest a stream of landing lines ``(file_key, line_no, landed_at, line)``.

    Each micro-batch is appended to staging as its own folder, then, when
    ``rules`` are given, the whole staging table is validated and the report
    is written under ``report_root`` (see :func:`validate_after_append`).
    The ingest gate is off.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        rows = ingest_landing_batch(batch, staging, batch_id, tz)
        path = staging.append(rows, f"batch-{batch_id:08d}")
        if rules and report_root:
            validate_after_append(staging, path, rules, report_root, batch_id)

    return _start(landing, process, checkpoint, available_now, "stream_ingest")


def validate_after_append(staging: StagingArea, batch_path: str, rules: list[Rule], report_root: str,
                          batch_id: int) -> DataFrame:
    """Validate all of staging after one appended batch, scanning only that batch.

    Every rule is judged on counts that add up over disjoint parts of the
    table.  The totals after each batch are kept in the sibling folder
    ``<report_root>-counts``, under a name made from the rules, and the next
    batch adds its own counts to them.  Without finished totals of the same
    rules for the batch before (the first batch, changed rules, a stopped
    write) the whole table is counted.  The result equals validating the
    whole table, as long as only this stream appends to it.
    """
    spark = staging.spark
    rules_name = hashlib.sha256(json.dumps([asdict(r) for r in rules], sort_keys=True).encode()).hexdigest()[:16]
    totals_root = f"{report_root}-counts/{rules_name}"
    before = finished_folders(spark, batch_folder(totals_root, batch_id - 1))
    if before:
        counts = read_parquet_or_empty(spark, before[0], COUNTS_SCHEMA).unionByName(
            rule_counts(staging.read_batch(batch_path), rules))
    else:
        counts = rule_counts(staging.read(), rules)
    add_counts(counts).write.mode("overwrite").parquet(batch_folder(totals_root, batch_id))
    totals = read_parquet_or_empty(spark, batch_folder(totals_root, batch_id), COUNTS_SCHEMA)
    report = finish_report(totals).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    report.write.mode("overwrite").parquet(batch_folder(report_root, batch_id))
    return spark.read.parquet(batch_folder(report_root, batch_id))


def stream_daily_revenue(staged_stream: DataFrame, target_root: str, checkpoint: str, available_now: bool = True,
                         tz: str = "UTC") -> StreamingQuery:
    """Keep daily revenue current from a stream of staging lines.

    A streaming aggregation without watermark: its state holds one running
    total per day (bounded by the calendar), so late lines of any age still
    count.  Each micro-batch writes the days it changed; the current table
    is the latest value per day (:func:`read_latest_by_key`).
    """
    totals = fact_sales(staged_stream, tz).groupBy("date").agg(money_total("amount").alias("revenue"))

    def process(batch: DataFrame, batch_id: int) -> None:
        (batch.select("date", "revenue", F.lit(batch_id).cast("bigint").alias("batch_id"))
         .write.mode("overwrite").parquet(batch_folder(target_root, batch_id)))

    return _start(totals, process, checkpoint, available_now, "stream_daily_revenue", "update")


def stream_files_to_revenue(folder: str, staging: StagingArea, revenue_root: str, checkpoint: str, files_per_batch: int | None = None,
                            on_step: Callable[[str], None] | None = None, available_now: bool = True) -> StreamingQuery:
    """Stage CSV export files as they arrive below ``folder`` and keep daily revenue current.

    Each micro-batch appends the invoices that are not staged and that no earlier
    file delivered, then writes the revenue of all staged lines as of this batch:
    the totals after the batch before, plus the new lines.  Without totals (the first
    batch) all of staging is summed.  A batch replayed after a stop leaves
    its own earlier output out of account and writes it again.  ``on_step`` is
    called after each write (``staging``, ``revenue``) and may raise.  Read the
    result with :func:`current_revenue`.
    """
    spark, step = staging.spark, on_step or (lambda name: None)

    def process(batch: DataFrame, batch_id: int) -> None:
        own = batch_folder("", batch_id).strip("/")
        arrived = stored(batch.where(F.col("invoiceno").isNotNull()), "arrived")
        new = new_invoices(first_deliveries(arrived), staging.read(without=own), "invoiceno")
        path = staging.append(stamp_ingested(new).select("file_key", *STAGING_COLUMNS), own)
        step("staging")
        before = [f for f in finished_folders(spark, f"{revenue_root}/batch-*") if f.rsplit("/", 1)[1] < own]
        lines = staging.read_batch(path) if before else staging.read()
        sums = fact_sales(lines).groupBy("date").agg(money_sum("amount").alias("amount"), F.count("*").alias("lines"))
        if before:
            sums = sums.unionByName(spark.read.schema(REVENUE_TOTALS).parquet(before[-1]))
        totals = sums.groupBy("date").agg(money_merge("amount").alias("amount"), F.sum("lines").alias("lines"))
        totals.write.mode("overwrite").parquet(batch_folder(revenue_root, batch_id))
        step("revenue")

    files = read_export_files(spark, folder, stream=True, files_per_batch=files_per_batch)
    return _start(files, process, checkpoint, available_now, "stream_files_to_revenue")


def current_revenue(spark: SparkSession, revenue_root: str) -> DataFrame:
    """``date, revenue, lines`` after the last finished micro-batch of :func:`stream_files_to_revenue`."""
    last = finished_folders(spark, f"{revenue_root}/batch-*")[-1:]
    totals = spark.read.schema(REVENUE_TOTALS).parquet(*last) if last else spark.createDataFrame([], REVENUE_TOTALS)
    return totals.select("date", money_to_double("amount").alias("revenue"), "lines")


def stream_customer_dim(staged_stream: DataFrame, target_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain the customer dimension from a stream of staging lines.

    The state keeps, per customer, the greatest ``(ingested_at, invoicedate,
    country)``, so the result does not depend on arrival order.  Each
    micro-batch upserts the customers it changed.
    """
    latest = (
        staged_stream.where(F.col("customerid").isNotNull())
        .groupBy(F.col("customerid").alias("CustomerID"))
        .agg(F.max(F.struct("ingested_at", "invoicedate", "country")).alias("_best"))
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        (batch.select("CustomerID", F.col("_best.country").alias("customer_country"),
                      F.lit(batch_id).cast("bigint").alias("batch_id"))
         .write.mode("overwrite").parquet(batch_folder(target_root, batch_id)))

    return _start(latest, process, checkpoint, available_now, "stream_customer_dim", "update")


def stream_landing_file_stats(landing: DataFrame, target_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per landing file: landing time, data lines, keyless lines and gate counts, as files stream in."""
    parsed = parse_export_lines(landing, keep_all=True)
    data = F.col("is_data")
    keyed = data & F.col("invoiceno").isNotNull()
    stats = parsed.groupBy("file_key").agg(
        F.max("landed_at").alias("landed_at"),
        F.count_if(data).alias("data_lines"),
        F.count_if(data & F.col("invoiceno").isNull()).alias("keyless"),
        F.count_if(keyed & ((F.col("quantity") < 0) | (F.col("unitprice") < 0))).alias("negative_lines"),
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            batch_folder(target_root, batch_id))

    return _start(stats, process, checkpoint, available_now, "stream_landing_file_stats", "update")


def read_latest_by_key(spark: SparkSession, root: str, schema, key: str) -> DataFrame:
    """Current table of an upserted stream output: per key, the row of the latest micro-batch."""
    rows = read_finished(spark, f"{root}/*", schema)
    value_cols = [c for c in rows.columns if c not in (key, "batch_id")]
    best = F.max(F.struct("batch_id", *value_cols))
    return rows.groupBy(key).agg(best.alias("_b")).select(key, *[F.col(f"_b.{c}").alias(c) for c in value_cols])


def landing_day_summary(file_stats: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per landing day: files, data lines, keyless lines and files that would fail the gate."""
    return file_stats.groupBy(local_day("landed_at", tz).alias("landing_day")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("data_lines").cast("bigint").alias("data_lines"),
        F.sum("keyless").cast("bigint").alias("keyless"),
        F.count_if(F.col("negative_lines") > 0).alias("failing_files"),
    )
