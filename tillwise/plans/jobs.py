"""Jobs over a folder of tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the tables as ``<name>.parquet``: ``staged_lines`` (the
staging table), ``landing_lines`` (landing export files as text lines),
``customer_dim`` / ``product_dim`` (stored dimension rows), ``revenue_daily``
(stored daily partial sums), ``calendar_days``, ``quality_rules`` and
``load_runs``.  Jobs that write (staging appends, warehouse loads, snapshots)
write under a fresh folder of the session's checkpoint root and return what
they read back, so the input folder is never modified.

The parameters below are the ones the daily operation uses; each job's
docstring says what it computes.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions import money_total
from tillwise.operators import aggregates as agg
from tillwise.operators import approx, landing, reports, runs
from tillwise.operators import dimensions as dims
from tillwise.operators import filters as flt
from tillwise.operators import quality as dq
from tillwise.operators.baskets import products_bought_together as pairs_in_baskets
from tillwise.operators.credit_notes import match_credit_notes as matched_credits
from tillwise.operators.demand import forecast_product_demand as demand_forecast
from tillwise.operators.facts import fact_sales
from tillwise.operators.history import customer_country_history as country_periods
from tillwise.operators.outcomes import customer_features_with_outcome as features_and_outcomes
from tillwise.operators.outcomes import month_starts
from tillwise.operators.recommend import recommend_products as recommended
from tillwise.operators.segments import customer_segments as segments_of
from tillwise.plans import warehouse as wh
from tillwise.plans.catch_up import catch_up, missed_days
from tillwise.plans.corrections import correct_resent_invoices as corrected_by_landed
from tillwise.plans.ingest import (
    StagingArea, at_utc, ingest_batch, ingest_then_validate, landing_has_files, select_new_lines,
)
from tillwise.plans.ingest import ingest_passing_files as stage_passing_files
from tillwise.plans.nightly import nightly_run
from tillwise.plans.repair import repair_staging
from tillwise.plans.run_log import apply_runs
from tillwise.schemas import (
    DAILY_REVENUE, DIM_CUSTOMER, DIM_CUSTOMER_STORED, DIM_DATE, DIM_PRODUCT, FACT_COLUMNS, FACT_SALES, FACT_SALES_STORED, STAGING_COLUMNS,
    conform_schema,
)
from tillwise.session import scratch_path
from tillwise.sources.csv import malformed_export_lines, parse_export_lines
from tillwise.sources.parquet import parquet_overwrite, partitioned_write, warehouse_scan
from tillwise.sources.tables import read_table, read_union, table_path

log = logging.getLogger(__name__)

# The weekly ingestion window used by the upsert, rollup and restatement jobs.
WEEK_START = "2011-11-01T00:00:00+00:00"
WEEK_END = "2011-11-08T00:00:00+00:00"
# Sale days before this date count as "earlier" days in the restatement report.
RESTATE_BEFORE = _dt.date(2011, 10, 31)
# The daily star load's ingestion window.
DAILY_START = "2011-06-01T00:00:00+00:00"
DAILY_END = "2011-06-08T00:00:00+00:00"
# The standard backfill of the trading span (the end date means its midnight).
BACKFILL_START = "2010-01-01"
BACKFILL_END = "2011-12-31"
# Loads that follow each other in one warehouse.
CHOSEN_WINDOWS = [("backfill", "2011-01-01", "2011-06-30"), ("incremental", "2011-06-01", "2011-08-01")]
# A one-month backfill selection.
MONTH_BACKFILL_START = "2011-03-01"
MONTH_BACKFILL_END = "2011-03-31"
# Reference day of recency, and the year the windowed features cover.
RFM_AS_OF = _dt.date(2012, 1, 1)
RFM_YEAR_START = "2011-01-01T00:00:00+00:00"
RFM_YEAR_END = "2012-01-01T00:00:00+00:00"
# Stamp given to lines appended by the landing ingest.
INGEST_STAMP = "2012-02-01T00:00:00+00:00"
# Calendar top-up range (end excluded) and the audit range of missing days.
CALENDAR_START, CALENDAR_END = _dt.date(2010, 1, 1), _dt.date(2030, 1, 1)
AUDIT_START, AUDIT_END = _dt.date(2009, 1, 1), _dt.date(2013, 1, 1)
# The trading span checked for days without sales (both ends included).
TRADING_START, TRADING_END = _dt.date(2010, 1, 1), _dt.date(2011, 12, 31)
# Monthly feature snapshots, and the whole weeks (from a Monday) that demand is forecast from.
SNAPSHOTS = month_starts(_dt.date(2010, 4, 1), _dt.date(2011, 10, 1))
DEMAND_START, DEMAND_END = _dt.date(2010, 1, 4), _dt.date(2011, 12, 26)
# When the warehouse catches up on missed loads.
CATCH_UP_AT = _dt.datetime(2012, 1, 1, tzinfo=_dt.timezone.utc)
# The staging suite.
STAGING_SUITE = "stage_lines_v1"


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_lines").select(*STAGING_COLUMNS)


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export files in the landing area, as text lines."""
    return read_table(spark, data_dir, "landing_lines").select("file_key", "line_no", "landed_at", "line")


def facts_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_sales(staged(spark, data_dir))


# --- staging selections -------------------------------------------------------------------------

def drop_keyless_staged(spark, data_dir):
    """Staging lines that carry an invoice number (keyless lines are dropped, not failed)."""
    return flt.drop_null_keys(staged(spark, data_dir), "invoiceno")


def valid_sales_lines(spark, data_dir):
    """Staging lines that are valid sales (quantity and price >= 0, zeros kept)."""
    return flt.valid_sales(staged(spark, data_dir))


def backfill_window_lines(spark, data_dir):
    """Staging lines of a closed invoice-time window (March 2011; the end is midnight)."""
    return flt.backfill_window(staged(spark, data_dir), MONTH_BACKFILL_START, MONTH_BACKFILL_END)


def incremental_window_lines(spark, data_dir):
    """Staging lines of a half-open ingestion-time window (one week of November 2011)."""
    return flt.incremental_window(staged(spark, data_dir), WEEK_START, WEEK_END)


def staged_invoice_keys(spark, data_dir):
    """The distinct invoice numbers already staged."""
    return agg.distinct_keys(staged(spark, data_dir), "invoiceno")


# --- facts and revenue --------------------------------------------------------------------------

def fact_sales_lines(spark, data_dir):
    """All staging lines turned into fact rows (valid lines, sale date, line amount)."""
    return facts_of(spark, data_dir)


def conform_fact_schema(spark, data_dir):
    """Fact rows with NULLs replaced by the warehouse's type defaults."""
    return conform_schema(facts_of(spark, data_dir), FACT_SALES, fill_defaults=True)


def daily_revenue(spark, data_dir):
    """Revenue per sale day over all valid staging lines."""
    return agg.daily_revenue(facts_of(spark, data_dir))


def monthly_revenue(spark, data_dir):
    """Revenue and lines per month key over all valid staging lines."""
    return agg.monthly_revenue(facts_of(spark, data_dir))


def revenue_daily_final(spark, data_dir):
    """Stored daily partial sums merged: one total per date."""
    stored = read_table(spark, data_dir, "revenue_daily")
    empty = spark.createDataFrame([], DAILY_REVENUE)
    return agg.merge_rollup(stored, empty, ["date"], ["revenue"])


def revenue_rollup_merge(spark, data_dir):
    """Stored daily revenue plus the daily partial sums of one ingestion week."""
    stored = read_table(spark, data_dir, "revenue_daily")
    window = flt.incremental_window(staged(spark, data_dir), WEEK_START, WEEK_END)
    delta = agg.daily_revenue(fact_sales(window))
    return agg.merge_rollup(stored, delta, ["date"], ["revenue"])


def fact_month_partitions(spark, data_dir):
    """Write all facts laid out by month, replacing only the months they touch; report each as read back."""
    path = scratch_path(spark, "facts-by-month")
    partitioned_write(fact_sales(staged(spark, data_dir), with_month=True), path, "yyyymm", wh.FACT_SORT, mode="overwrite")
    return warehouse_scan(spark, path, FACT_SALES_STORED).groupBy("yyyymm").agg(
        F.count(F.lit(1)).alias("rows"),
        money_total("amount").alias("amount"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
    )


def staging_rejects_quarantine(spark, data_dir):
    """Staging lines the fact load rejects, with reasons, written next to the facts."""
    w = wh.Warehouse(scratch_path(spark, "warehouse"))
    return wh.quarantine_rejects(staged(spark, data_dir), w).select(*STAGING_COLUMNS, "reasons")


# --- customer features --------------------------------------------------------------------------

def last_purchase(spark, data_dir):
    """Latest invoice time per customer group over valid sales."""
    return agg.last_purchase(facts_of(spark, data_dir))


def purchase_frequency(spark, data_dir):
    """Exact distinct invoices per customer group over valid sales."""
    return agg.purchase_frequency(facts_of(spark, data_dir))


def monetary_value(spark, data_dir):
    """Total amount per customer group over valid sales."""
    return agg.monetary_value(facts_of(spark, data_dir))


def rfm_features(spark, data_dir):
    """Recency, frequency and monetary value per customer group, written as a Parquet snapshot."""
    path = scratch_path(spark, "rfm")
    parquet_overwrite(agg.rfm_features(facts_of(spark, data_dir), RFM_AS_OF), path)
    return spark.read.parquet(path)


def rfm_features_window(spark, data_dir):
    """RFM over one year of invoice time, as of its end."""
    lines = staged(spark, data_dir)
    year = lines.where((F.col("invoicedate") >= F.lit(at_utc(RFM_YEAR_START)))
                       & (F.col("invoicedate") < F.lit(at_utc(RFM_YEAR_END))))
    return agg.rfm_features(fact_sales(year), RFM_AS_OF)


# --- dimensions -----------------------------------------------------------------------------------

def customer_dim_current(spark, data_dir):
    """Stored customer dimension merged: latest loaded row per customer."""
    return dims.current_dimension(read_table(spark, data_dir, "customer_dim"), "CustomerID", "customer_country")


def product_dim_current(spark, data_dir):
    """Stored product dimension merged: latest loaded row per stock code."""
    return dims.current_dimension(read_table(spark, data_dir, "product_dim"), "StockCode", "product_desc")


def batch_dim_customer(spark, data_dir):
    """Customer rows of a batch (the whole staging table), taken before validity filtering."""
    return dims.batch_dim_customer(staged(spark, data_dir))


def batch_dim_product(spark, data_dir):
    """Product rows of a batch (the whole staging table); NULL code and description kept."""
    return dims.batch_dim_product(staged(spark, data_dir))


def _upsert_job(spark, data_dir, table, key, value, batch_fn, schema):
    current = dims.current_dimension(read_table(spark, data_dir, table), key, value)
    window = flt.incremental_window(staged(spark, data_dir), WEEK_START, WEEK_END)
    merged = dims.upsert_latest(current, batch_fn(window), key, value)
    path = scratch_path(spark, table)
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.schema(schema).parquet(path)


def customer_dim_upsert(spark, data_dir):
    """Type-1 upsert of one ingestion week's customers into the stored customer dimension."""
    return _upsert_job(spark, data_dir, "customer_dim", "CustomerID", "customer_country", dims.batch_dim_customer, DIM_CUSTOMER)


def product_dim_upsert(spark, data_dir):
    """Type-1 upsert of one ingestion week's products into the stored product dimension."""
    return _upsert_job(spark, data_dir, "product_dim", "StockCode", "product_desc", dims.batch_dim_product, DIM_PRODUCT)


def compact_customer_dim(spark, data_dir):
    """The customer dimension's log compacted into a new folder: the latest row per customer."""
    path = scratch_path(spark, "customers")
    wh.compact_dimension(read_table(spark, data_dir, "customer_dim"), "CustomerID", "customer_country", path)
    return spark.read.schema(DIM_CUSTOMER_STORED).parquet(path)


# --- calendar -------------------------------------------------------------------------------------

def missing_calendar_dates(spark, data_dir):
    """Days of 2009-2012 the stored calendar lacks."""
    return dims.missing_dates(dims.date_spine(spark, AUDIT_START, AUDIT_END), read_table(spark, data_dir, "calendar_days"))


def top_up_calendar(spark: SparkSession, calendar_paths: list[str], append_path: str, start, end) -> DataFrame:
    """Append to the calendar every day of ``[start, end)`` it lacks; return the appended days.

    Runs again append nothing.
    """
    present = read_union(spark, calendar_paths + [f"{append_path}/*"], DIM_DATE)
    missing = dims.missing_dates(dims.date_spine(spark, start, end), present)
    batch = f"{append_path}/batch-{uuid.uuid4().hex[:12]}"
    missing.write.mode("errorifexists").parquet(batch)
    return spark.read.schema(DIM_DATE).parquet(batch)


def populate_dim_date(spark, data_dir):
    """Top up the stored calendar with the days of 2010-2029 it lacks; return the appended days."""
    return top_up_calendar(spark, [table_path(data_dir, "calendar_days")], scratch_path(spark, "dim_date"),
                           CALENDAR_START, CALENDAR_END)


def days_without_sales(spark, data_dir):
    """Calendar days of the trading span with no valid sale, with ISO weekday."""
    return reports.days_without_sales(staged(spark, data_dir), read_table(spark, data_dir, "calendar_days"),
                                      TRADING_START, TRADING_END)


# --- quality --------------------------------------------------------------------------------------

def validate_all_suites(spark, data_dir):
    """Every rule of every suite in quality_rules, evaluated over staging in one scan."""
    rules = dq.rules_from_table(read_table(spark, data_dir, "quality_rules"))
    return dq.evaluate_rules(staged(spark, data_dir), rules)


def suite_gate_outcome(spark, data_dir):
    """Pass or fail per suite over staging."""
    return dq.suite_outcomes(validate_all_suites(spark, data_dir))


def validate_staging_suite(spark, data_dir):
    """The staging suite's report over the whole staging table (the job fails when a rule fails)."""
    rules = dq.rules_from_table(read_table(spark, data_dir, "quality_rules"), [STAGING_SUITE])
    report = dq.evaluate_rules(staged(spark, data_dir), rules).drop("suite_name")
    return report


def staging_column_profile(spark, data_dir):
    """Rows, NULLs, distinct values and range of every staging column."""
    return dq.column_profile(staged(spark, data_dir))


# --- landing and ingest ---------------------------------------------------------------------------

def parse_landing_csv(spark, data_dir):
    """Every landing export line parsed with the fixed eight-field schema."""
    return parse_export_lines(landing_lines(spark, data_dir)).drop("landed_at")


def landing_malformed_lines(spark, data_dir):
    """Landing data lines with a wrong field count or unparseable typed fields."""
    return malformed_export_lines(landing_lines(spark, data_dir))


def landing_violation_counts(spark, data_dir):
    """Keyless, negative-quantity and negative-price lines of the landing batch, in one pass."""
    return agg.violation_counts(parse_export_lines(landing_lines(spark, data_dir)))


def landing_file_gate(spark, data_dir):
    """Per landing file: the gate's counts and whether the file alone would pass."""
    return landing.landing_file_gate(landing_lines(spark, data_dir))


def landing_day_quality(spark, data_dir):
    """Per landing day: files, data lines, keyless lines and files failing the gate."""
    return landing.landing_day_quality(landing_lines(spark, data_dir))


def landing_new_invoice_lines(spark, data_dir):
    """Parsed landing lines whose invoice is not staged yet (whole invoices skipped)."""
    parsed = parse_export_lines(landing_lines(spark, data_dir)).drop("landed_at")
    return select_new_lines(parsed, staged(spark, data_dir))


def _staging_area(spark, data_dir) -> StagingArea:
    return StagingArea(spark, [table_path(data_dir, "staged_lines")], scratch_path(spark, "staging"))


def _ingest_job(spark, data_dir, gate: bool):
    area = _staging_area(spark, data_dir)
    parsed = parse_export_lines(landing_lines(spark, data_dir))
    try:
        result = ingest_batch(parsed, area, at_utc(INGEST_STAMP), gate=gate)
    except dq.QualityGateError:
        return area.read_appended().select(*STAGING_COLUMNS)
    return area.read_batch(result.batch_path).select(*STAGING_COLUMNS)


def ingest_landing_to_staging(spark, data_dir):
    """Daily ingest with the negative-value gate on; returns the appended lines (none if the gate fails)."""
    return _ingest_job(spark, data_dir, gate=True)


def ingest_landing_ungated(spark, data_dir):
    """Daily ingest with the gate off; returns the appended lines."""
    return _ingest_job(spark, data_dir, gate=False)


def daily_ingest_then_validate(spark, data_dir, poke_interval: float = 60.0, timeout: float = 3600.0):
    """Wait for landing files, ingest them ungated, validate staging with the staging suite.

    Returns the suite report; the pipeline raises when a rule fails, and the
    report travels with the error.
    """
    area = _staging_area(spark, data_dir)
    lines = landing_lines(spark, data_dir)
    rules = dq.rules_from_table(read_table(spark, data_dir, "quality_rules"), [STAGING_SUITE])
    try:
        report = ingest_then_validate(parse_export_lines(lines), area, rules, at_utc(INGEST_STAMP),
                                      probe=landing_has_files(lines), poke_interval=poke_interval, timeout=timeout)
    except dq.SuiteFailedError as failed:
        report = failed.report
    return report.drop("suite_name")


def ingest_passing_files(spark, data_dir):
    """Stage the landing files that pass the negative-value gate on their own; returns the appended lines.

    The files held back are reported beside the staging folder, with their counts.
    """
    area = _staging_area(spark, data_dir)
    path = stage_passing_files(landing_lines(spark, data_dir), area, f"{area.append_root}-held-back", at_utc(INGEST_STAMP))
    return area.read_batch(path, with_lineage=True).select("file_key", "line_no", *STAGING_COLUMNS)


def repair_restaged_staging(spark, data_dir):
    """Staging without lines of invoices that an earlier ingest batch had staged; those go to a quarantine."""
    kept, _removed = repair_staging(staged(spark, data_dir), scratch_path(spark, "repaired-staging"))
    return kept


def landing_to_features(spark, data_dir):
    """The nightly run from landed export lines to customer features, on an empty warehouse."""
    rules = dq.rules_from_table(read_table(spark, data_dir, "quality_rules"), [STAGING_SUITE])
    parsed = parse_export_lines(landing_lines(spark, data_dir))
    stamp = at_utc(INGEST_STAMP)
    return nightly_run(parsed, _staging_area(spark, data_dir), rules, scratch_path(spark, "nightly"), f"{stamp:%Y-%m-%d}", stamp.date(), stamp)


# --- star loads and the run log -------------------------------------------------------------------

def _load_job(spark, data_dir, mode, start, end):
    w = wh.Warehouse(scratch_path(spark, "warehouse"))
    wh.load_star(staged(spark, data_dir), w, mode, start, end)
    return wh.stored_facts(spark, w)


def load_star_incremental(spark, data_dir):
    """Daily star load of one ingestion week into an empty warehouse; returns the stored facts."""
    return _load_job(spark, data_dir, flt.INCREMENTAL, DAILY_START, DAILY_END)


def load_star_backfill(spark, data_dir):
    """Backfill of 2010-2011 invoice time into an empty warehouse; returns the stored facts."""
    return _load_job(spark, data_dir, flt.BACKFILL, BACKFILL_START, BACKFILL_END)


def load_star_full(spark, data_dir):
    """A load without window bounds: the whole staging table, with a warning."""
    return _load_job(spark, data_dir, flt.INCREMENTAL, None, None)


def load_chosen_windows(spark, data_dir):
    """A backfill of half a year and a later load of two months of ingestion, in one warehouse.

    Returns its facts with the customer's country and the product's description.
    ``python -m tillwise.load`` does one such load from the command line.
    """
    w = wh.Warehouse(scratch_path(spark, "warehouse"))
    for mode, start, end in CHOSEN_WINDOWS:
        wh.load_star(staged(spark, data_dir), w, mode, start, end)
    return wh.described_facts(spark, w)


def _resolved_runs(spark, data_dir):
    return runs.resolve_runs(read_table(spark, data_dir, "load_runs"))


def load_run_bounds(spark, data_dir):
    """Each requested load's effective mode and parsed window."""
    return _resolved_runs(spark, data_dir)


def load_run_window_sizes(spark, data_dir):
    """Per requested load, judged alone: selected lines, valid lines and invoices."""
    return runs.run_window_sizes(staged(spark, data_dir), _resolved_runs(spark, data_dir))


def replay_load_runs(spark, data_dir):
    """Final fact table after applying every requested load in order to an empty warehouse.

    The warehouse after any prefix of the log is the same computation over
    the runs up to it, so a stop and restart part way through the log lands
    on the same state; dimensions and daily revenue follow from the same
    replay (:func:`replay_customer_dim`, :func:`replay_daily_revenue`).
    """
    return runs.replay_facts(staged(spark, data_dir), _resolved_runs(spark, data_dir))


def replay_daily_revenue(spark, data_dir):
    """Daily revenue held after replaying every requested load."""
    return agg.daily_revenue(replay_load_runs(spark, data_dir))


def replay_customer_dim(spark, data_dir):
    """Customer dimension after replaying every requested load (latest run wins per customer)."""
    return runs.replay_dimension(staged(spark, data_dir), _resolved_runs(spark, data_dir),
                                 "customerid", "country", "CustomerID", "customer_country")


def replay_product_dim(spark, data_dir):
    """Product dimension after replaying every requested load (a NULL stock code is one key)."""
    return runs.replay_dimension(staged(spark, data_dir), _resolved_runs(spark, data_dir),
                                 "stockcode", "description", "StockCode", "product_desc", drop_null_key=False)


# --- reports --------------------------------------------------------------------------------------

def invoice_totals(spark, data_dir):
    """One row per invoice: valid lines, units, value, time span, customers."""
    return reports.invoice_totals(staged(spark, data_dir))


def basket_stats_by_month(spark, data_dir):
    """Per month: invoices, average invoice value and size."""
    return reports.basket_stats_by_month(staged(spark, data_dir))


def customer_first_purchase_cohorts(spark, data_dir):
    """New customers per month of first purchase and their first-month revenue."""
    return reports.customer_first_purchase_cohorts(staged(spark, data_dir))


def cohort_retention(spark, data_dir):
    """Active customers per first-purchase cohort and months since."""
    return reports.cohort_retention(staged(spark, data_dir))


def top_products_by_month(spark, data_dir):
    """The ten highest-revenue stock codes of each month."""
    return reports.top_products_by_month(staged(spark, data_dir), 10)


def top_customers_by_revenue(spark, data_dir):
    """The twenty highest-revenue known customers and their revenue share."""
    return reports.top_customers_by_revenue(staged(spark, data_dir), 20)


def revenue_by_country_month(spark, data_dir):
    """Revenue per customer country (merged dimension) and month."""
    return reports.revenue_by_country_month(staged(spark, data_dir), read_table(spark, data_dir, "customer_dim"))


def revenue_reconciliation(spark, data_dir):
    """Per month: facts, daily revenue and customer totals, and whether they agree."""
    return reports.revenue_reconciliation(staged(spark, data_dir))


def late_arrivals_by_ingest_day(spark, data_dir):
    """Per ingestion day: lines, late lines, very late lines, largest lag."""
    return reports.late_arrivals_by_ingest_day(staged(spark, data_dir))


def late_revenue_restatement(spark, data_dir):
    """Earlier sale days raised by late lines of one ingestion week."""
    return reports.late_revenue_restatement(staged(spark, data_dir), WEEK_START, WEEK_END, RESTATE_BEFORE)


def duplicate_line_report(spark, data_dir):
    """Staging lines present more than once, with their copy count."""
    return reports.duplicate_line_report(staged(spark, data_dir))


def restaged_invoices(spark, data_dir):
    """Invoices appended by more than one ingest batch."""
    return reports.restaged_invoices(staged(spark, data_dir))


def ingest_batch_summary(spark, data_dir):
    """Per ingest batch: size, invoices, keyless lines, invoice-time span, negatives."""
    return reports.ingest_batch_summary(staged(spark, data_dir))


def customer_country_conflicts(spark, data_dir):
    """Customers whose lines name several countries, with the latest one."""
    return reports.customer_country_conflicts(staged(spark, data_dir))


def product_description_conflicts(spark, data_dir):
    """Stock codes with several description texts, before and after folding."""
    return reports.product_description_conflicts(staged(spark, data_dir))


# --- approximate ----------------------------------------------------------------------------------

def approx_distinct_customers_by_month(spark, data_dir):
    """Estimated distinct known customers per month."""
    return approx.approx_distinct_customers_by_month(staged(spark, data_dir))


def approx_purchase_frequency(spark, data_dir):
    """Estimated distinct invoices per customer group."""
    return approx.approx_purchase_frequency(staged(spark, data_dir))


def approx_amount_quantiles_by_month(spark, data_dir):
    """Approximate median, 90th and 99th percentile of line amount per month."""
    return approx.approx_amount_quantiles_by_month(staged(spark, data_dir))


def approx_top_stock_codes(spark, data_dir):
    """Stock codes on at least 1 % of valid lines, with their line counts."""
    return approx.heavy_stock_codes(staged(spark, data_dir), 0.01)


# --- analyses -------------------------------------------------------------------------------------

def match_credit_notes(spark, data_dir):
    """Every credit-note line with the sale it most likely reverses."""
    return matched_credits(staged(spark, data_dir))


def products_bought_together(spark, data_dir):
    """Pairs of products that share at least a hundred invoices, with support, confidence and lift."""
    return pairs_in_baskets(staged(spark, data_dir), 100)


def customer_segments(spark, data_dir):
    """Known customers in five segments by recency, frequency and monetary value before 2012."""
    return segments_of(staged(spark, data_dir), RFM_AS_OF, 5)


def recommend_products(spark, data_dir):
    """Five products per known customer that sell together with what they have bought."""
    return recommended(staged(spark, data_dir), 5)


def forecast_product_demand(spark, data_dir):
    """Units expected of every product in the week after the last whole one of 2011."""
    return demand_forecast(staged(spark, data_dir), DEMAND_START, DEMAND_END)


def customer_features_with_outcome(spark, data_dir):
    """Monthly customer features as known at the time and the purchases of the next 90 days, written as a Parquet snapshot."""
    path = scratch_path(spark, "features-with-outcome")
    rows = features_and_outcomes(staged(spark, data_dir), SNAPSHOTS, 90)
    parquet_overwrite(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


def customer_country_history(spark, data_dir):
    """Every country that each customer has had, with its dates and sales, written next to the warehouse's dimensions."""
    w = wh.Warehouse(scratch_path(spark, "warehouse"))
    rows = country_periods(staged(spark, data_dir))
    parquet_overwrite(rows, w.country_history_path)
    return spark.read.schema(rows.schema).parquet(w.country_history_path)


def catch_up_missed_loads(spark, data_dir):
    """Facts that the requested loads missed, added to the warehouse that those loads filled.

    The ingestion days that had been missed are logged.
    """
    w, lines = wh.Warehouse(scratch_path(spark, "warehouse")), staged(spark, data_dir)
    requested = read_table(spark, data_dir, "load_runs").where(F.col("requested_at") < F.lit(CATCH_UP_AT))
    apply_runs(lines, runs.resolve_runs(requested, as_requested=True), w, runs_per_load=1000)
    done = catch_up(lines, w, CATCH_UP_AT)
    for day in missed_days(lines, w, done.load, CATCH_UP_AT).orderBy("day").toLocalIterator():
        log.warning("%s was missed: %d lines added", day["day"], day["lines"])
    return w.facts_of_load(spark, done.load).select(*FACT_COLUMNS)


def correct_resent_invoices(spark, data_dir):
    """Invoices that landed again after they were staged, each with what its correction changed."""
    parsed = parse_export_lines(landing_lines(spark, data_dir))
    return corrected_by_landed(parsed, staged(spark, data_dir), scratch_path(spark, "corrected-staging"))
