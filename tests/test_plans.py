"""Physical plans: filters and columns reach the scan, no Python in any job."""

import pytest

from tests.compare import plan_text
from tillwise.plans import jobs
from tillwise.plans.warehouse import Warehouse, load_star

READ_ONLY_JOBS = [
    "drop_keyless_staged", "valid_sales_lines", "backfill_window_lines", "incremental_window_lines", "staged_invoice_keys",
    "fact_sales_lines", "conform_fact_schema", "daily_revenue", "monthly_revenue", "revenue_daily_final",
    "revenue_rollup_merge", "last_purchase", "purchase_frequency", "monetary_value", "rfm_features_window",
    "customer_dim_current", "product_dim_current", "batch_dim_customer", "batch_dim_product", "missing_calendar_dates",
    "days_without_sales", "validate_all_suites", "suite_gate_outcome", "staging_column_profile", "parse_landing_csv",
    "landing_malformed_lines", "landing_violation_counts", "landing_file_gate", "landing_new_invoice_lines",
    "load_run_bounds", "load_run_window_sizes", "replay_load_runs", "replay_daily_revenue", "replay_customer_dim",
    "invoice_totals", "basket_stats_by_month", "customer_first_purchase_cohorts", "cohort_retention",
    "top_products_by_month", "top_customers_by_revenue", "revenue_by_country_month", "revenue_reconciliation",
    "late_arrivals_by_ingest_day", "late_revenue_restatement", "duplicate_line_report", "restaged_invoices",
    "ingest_batch_summary", "customer_country_conflicts", "product_description_conflicts",
    "approx_distinct_customers_by_month", "approx_purchase_frequency", "approx_amount_quantiles_by_month",
    "approx_top_stock_codes",
]


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_in_plan(spark, sf0001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf0001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan, name


def test_window_filters_reach_the_scan(spark, sf0001):
    plan = plan_text(jobs.incremental_window_lines(spark, sf0001))
    assert "PushedFilters: [IsNotNull(ingested_at), GreaterThanOrEqual(ingested_at" in plan
    plan = plan_text(jobs.backfill_window_lines(spark, sf0001))
    assert "GreaterThanOrEqual(invoicedate" in plan and "LessThanOrEqual(invoicedate" in plan


def test_revenue_reads_only_its_columns(spark, sf0001):
    plan = plan_text(jobs.daily_revenue(spark, sf0001))
    assert "ReadSchema: struct<quantity:int,invoicedate:timestamp,unitprice:double>" in plan
    assert "PushedFilters: [IsNotNull(quantity), IsNotNull(unitprice), GreaterThanOrEqual(quantity,0)" in plan


def test_month_filter_prunes_fact_partitions(spark, sf0001, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"))
    load_star(jobs.staged(spark, sf0001), wh, "backfill", "2010-01-01", "2011-12-31")
    filters = [line for line in plan_text(wh.facts(spark, [201011])).splitlines() if "PartitionFilters" in line]
    assert filters and all("isnotnull(yyyymm" in line and "201011" in line for line in filters)


def test_rfm_has_no_expand_and_combines_map_side(spark, sf0001):
    plan = plan_text(jobs.rfm_features_window(spark, sf0001))
    assert "Expand" not in plan
    assert plan.count("HashAggregate") >= 4
