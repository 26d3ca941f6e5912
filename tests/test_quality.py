"""Expectation rules: thresholds, empty tables, types and unknown rules."""

import re

import pytest

from tillwise.operators import quality as dq
from tillwise.schemas import STAGING


def _rule(t, **kw):
    return dq.Rule("s", 1, t, kw)


def test_empty_table_fails_only_the_row_count(spark):
    empty = spark.createDataFrame([], STAGING)
    rules = [dq.Rule("s", i + 1, t, kw) for i, (t, kw) in enumerate([
        ("expect_column_values_to_not_be_null", {"column": "Country"}),
        ("expect_column_values_to_be_of_type", {"column": "Description", "type_": "StringType"}),
        ("expect_column_values_to_be_between", {"column": "Quantity", "max_value": 1}),
        ("expect_table_row_count_to_be_greater_than", {"value": 0}),
    ])]
    got = [r.success for r in dq.evaluate_rules(empty, rules).orderBy("rule_no").collect()]
    assert got == [True, True, True, False]


@pytest.mark.parametrize("negatives,ok", [(1, True), (2, False)])
def test_mostly_threshold_is_inclusive(spark, negatives, ok):
    prices = [(-1.0 if i < negatives else 1.0,) for i in range(100)] + [(None,)]
    df = spark.createDataFrame(prices, "unitprice double")
    r = dq.evaluate_rules(df, [_rule("expect_column_values_to_be_between", column="UnitPrice", min_value=0, mostly=0.99)]).collect()[0]
    assert (r.evaluated, r.unexpected, r.success) == (100, negatives, ok)


def test_nan_is_above_every_bound(spark):
    df = spark.createDataFrame([(float("nan"),), (5.0,)], "unitprice double")
    r = dq.evaluate_rules(df, [_rule("expect_column_values_to_be_between", column="unitprice", max_value=10)]).collect()[0]
    assert (r.evaluated, r.unexpected, r.success) == (2, 1, False)
    r = dq.evaluate_rules(df, [_rule("expect_column_values_to_be_between", column="unitprice", min_value=0)]).collect()[0]
    assert (r.unexpected, r.success) == (0, True)


def test_type_rule_is_a_schema_check(spark):
    df = spark.createDataFrame([], STAGING)
    got = dq.evaluate_rules(df, [
        _rule("expect_column_values_to_be_of_type", column="customerid", type_="IntegerType"),
        dq.Rule("s", 2, "expect_column_values_to_be_of_type", {"column": "UnitPrice", "type_": "DoubleType"}),
    ]).orderBy("rule_no").collect()
    assert [(r.success, r.evaluated, r.unexpected) for r in got] == [(False, None, None), (True, None, None)]


def test_unknown_rule_is_an_error(spark):
    with pytest.raises(ValueError):
        dq.evaluate_rules(spark.createDataFrame([], STAGING), [_rule("expect_something_else", column="x")])


def test_suite_is_one_scan(spark, sf001):
    from tillwise.plans import jobs
    from tests.compare import plan_text
    plan = plan_text(jobs.validate_all_suites(spark, sf001))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1


def test_approximate_profile_matches_exact_on_small_columns(spark):
    rows = [(i % 7, f"v{i % 11}", None if i % 5 == 0 else float(i % 3)) for i in range(200)]
    df = spark.createDataFrame(rows, "a int, b string, c double")
    exact = {r.column_name: r for r in dq.column_profile(df).collect()}
    approx = {r.column_name: r for r in dq.column_profile(df, exact_distinct=False).collect()}
    assert {k: (v.distinct_values, v.nulls, v.min_value, v.max_value) for k, v in exact.items()} == \
           {k: (v.distinct_values, v.nulls, v.min_value, v.max_value) for k, v in approx.items()}
    assert exact["a"].distinct_values == 7 and exact["c"].nulls == 40
