"""Hand-worked results on a twelve-line staging table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.fixtures import edge_staging
from tillwise.operators import aggregates as agg
from tillwise.operators import dimensions as dims
from tillwise.operators import filters as flt
from tillwise.operators import quality as dq
from tillwise.operators.facts import fact_sales
from tillwise.operators.joins import new_invoices
from tillwise.operators.runs import resolve_runs
from tillwise.plans.warehouse import Warehouse, load_star


@pytest.fixture()
def lines(spark):
    return flt.drop_null_keys(edge_staging(spark), "invoiceno")


def test_keyless_line_is_dropped(spark, lines):
    assert edge_staging(spark).count() == 12
    assert lines.count() == 11


def test_violation_counts_ignore_keyless_and_null_values(spark, lines):
    row = agg.violation_counts(lines).collect()[0]
    assert (row.null_invoice, row.neg_qty, row.neg_price, row.gate_passes) == (0, 1, 1, False)
    raw = agg.violation_counts(edge_staging(spark)).collect()[0]
    assert (raw.null_invoice, raw.neg_qty, raw.neg_price) == (1, 1, 1)
    with pytest.raises(dq.QualityGateError):
        dq.hard_gate(lines)


def test_known_invoices_are_skipped_whole(spark, lines):
    known = spark.createDataFrame([("1001",), ("1002",)], "invoiceno string")
    assert new_invoices(lines, known).count() == 7
    assert new_invoices(lines, None).count() == 11


def test_known_invoices_move_once_and_not_once_per_line(spark):
    known = spark.range(1000).select(F.lit("A").alias("invoiceno"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = new_invoices(spark.createDataFrame([("A",), ("B",)], "invoiceno string"), known)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    lines = plan.splitlines()
    assert "Aggregate" in lines[next(i for i, x in enumerate(lines) if "Join LeftSemi" in x) + 1]


def test_incremental_window_is_half_open(lines):
    assert flt.incremental_window(lines, "2012-01-01", "2012-01-02").count() == 8


def test_backfill_end_is_midnight(lines):
    got = flt.backfill_window(lines, "2010-01-01", "2011-12-31")
    ids = {r.invoiceno for r in got.collect()}
    assert got.count() == 10 and "1007" in ids and "1008" not in ids


def test_missing_bound_loads_everything(lines):
    assert flt.load_window(lines, "backfill", "2010-01-01", None).count() == 11
    with pytest.raises(ValueError):
        flt.load_window(lines, "sideways", "2010-01-01", "2011-01-01")


def test_customer_dimension_latest_wins(lines):
    got = sorted(tuple(r) for r in dims.batch_dim_customer(lines).collect())
    assert got == [(1, "Ireland"), (2, "France"), (3, "Spain")]


def test_product_dimension_keeps_null_description(lines):
    got = sorted(tuple(r) for r in dims.batch_dim_product(lines).collect())
    assert got == [("A1", "RED MUG"), ("B2", "LAMP"), ("C3", None), ("D4", "ADJUST")]


def test_fact_transform_keeps_duplicates_and_zero_prices(lines):
    facts = fact_sales(lines)
    assert facts.count() == 8
    assert facts.agg(F.sum("amount")).collect()[0][0] == pytest.approx(72.5)


def test_daily_revenue_keeps_zero_days(lines):
    got = {r.date: r.revenue for r in agg.daily_revenue(fact_sales(lines)).collect()}
    assert got == {dt.date(2011, 1, 10): 37.5, dt.date(2011, 2, 1): 0.0, dt.date(2011, 12, 31): 35.0}


def test_rollup_merge_raises_an_old_day(spark, lines):
    first = agg.daily_revenue(fact_sales(flt.incremental_window(lines, "2012-01-01", "2012-01-02")))
    assert {r.date: r.revenue for r in first.collect()}[dt.date(2011, 1, 10)] == 35.0
    delta = agg.daily_revenue(fact_sales(flt.incremental_window(lines, "2012-01-02", "2012-01-03")))
    merged = agg.merge_rollup(first, delta, ["date"], ["revenue"])
    assert {r.date: r.revenue for r in merged.collect()}[dt.date(2011, 1, 10)] == 37.5


def test_rfm_counts_distinct_invoices_and_one_anonymous_group(lines):
    got = sorted((tuple(r) for r in agg.rfm_features(fact_sales(lines), dt.date(2012, 1, 10)).collect()),
                 key=lambda r: (r[0] is None, r[0]))
    assert got == [(1, 10, 2, 40.0), (2, 10, 2, 30.0), (None, 343, 2, 2.5)]


def test_staging_suite_outcomes(lines):
    suite = {
        "expectation_suite_name": "twelve_lines",
        "expectations": [
            {"expectation_type": "expect_column_values_to_not_be_null", "kwargs": {"column": "Description"}},
            {"expectation_type": "expect_column_values_to_be_between", "kwargs": {"column": "UnitPrice", "max_value": 10}},
            {"expectation_type": "expect_column_values_to_be_between", "kwargs": {"column": "Quantity", "min_value": 1, "max_value": 4}},
            {"expectation_type": "expect_column_values_to_be_between", "kwargs": {"column": "Quantity", "min_value": 1, "max_value": 4, "mostly": 0.8}},
            {"expectation_type": "expect_column_values_to_be_of_type", "kwargs": {"column": "Country", "type_": "StringType"}},
            {"expectation_type": "expect_table_row_count_to_be_greater_than", "kwargs": {"value": 11}},
        ],
    }
    report = dq.evaluate_rules(lines, dq.rules_from_suite_document(suite)).orderBy("rule_no").collect()
    assert [r.success for r in report] == [False, True, False, True, True, False]
    assert [(r.evaluated, r.unexpected) for r in report] == [(11, 1), (11, 0), (10, 2), (10, 2), (None, None), (11, None)]
    with pytest.raises(dq.SuiteFailedError):
        dq.suite_gate(dq.evaluate_rules(lines, dq.rules_from_suite_document(suite)))


def test_repeated_and_overlapping_loads_add_no_duplicates(spark, lines, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"))
    counts = []
    for mode, start, end in [("incremental", "2012-01-01", "2012-01-02"), ("incremental", "2012-01-01", "2012-01-02"),
                             ("backfill", "2010-01-01", "2011-12-31"), ("incremental", "2012-01-02", "2012-01-03")]:
        load_star(lines, wh, mode, start, end)
        counts.append(wh.facts(spark).count())
    assert counts == [5, 5, 7, 8]
    revenue = {r.date: r.revenue for r in wh.revenue(spark).collect()}
    assert revenue[dt.date(2011, 1, 10)] == 37.5
    assert revenue[dt.date(2011, 12, 31)] == 35.0
    assert sorted(tuple(r) for r in wh.customers(spark).collect()) == [(1, "Ireland"), (2, "France"), (3, "Spain")]


def test_large_and_infinite_amounts_stay_in_every_total(spark):
    day = dt.date(2011, 1, 10)
    facts = spark.createDataFrame([(day, 2e12), (day, 5.0), (day, float("nan")), (dt.date(2011, 1, 11), float("inf"))], "date date, amount double")
    revenue = agg.daily_revenue(facts)
    assert {r.date: r.revenue for r in revenue.collect()} == {day: 2e12 + 5, dt.date(2011, 1, 11): float("inf")}
    merged = agg.merge_rollup(revenue, revenue, ["date"], ["revenue"])
    assert {r.date: r.revenue for r in merged.collect()}[day] == 4e12 + 10


def test_unreadable_window_bound_is_an_error(spark, lines):
    with pytest.raises(Exception, match="unreadable window bound"):
        flt.load_window(lines, "incremental", "2011-13-01", "2012-01-01").collect()
    runs = spark.createDataFrame([(1, None, "2011-13-01", "2012-01-01")], "run_id long, mode string, start_arg string, end_arg string")
    with pytest.raises(Exception, match="unreadable window bound"):
        resolve_runs(runs).collect()
    assert resolve_runs(runs.withColumn("start_arg", F.lit(None).cast("string"))).first().whole_table
