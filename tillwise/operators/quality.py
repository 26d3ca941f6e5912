"""Data-quality rules: the ingest gate, expectation suites and column profiles.

A suite is a list of rules ``(expectation_type, kwargs)``.  Every rule of
every suite being checked is compiled into aggregate expressions of a single
``agg`` over the table, so a suite costs one scan however many rules it has.
The one result row is turned into one report row per rule with ``inline``.

Rule semantics:

* not-null (``expect_column_to_not_be_null``,
  ``expect_column_values_to_not_be_null``): evaluated = all rows,
  unexpected = NULL values;
* ``expect_column_values_to_be_between``: evaluated = non-NULL values,
  unexpected = values below ``min_value`` or above ``max_value`` (an absent
  bound is open, bounds are inclusive, NaN is above every number);
* both succeed when evaluated = 0 or (evaluated - unexpected) >= mostly *
  evaluated, ``mostly`` defaulting to 1;
* ``expect_column_values_to_be_of_type``: a schema check, succeeds when the
  column has the named Spark type (``IntegerType`` is a 32-bit int);
  evaluated and unexpected are NULL;
* ``expect_table_row_count_to_be_greater_than``: succeeds when rows > value
  (strict); evaluated = rows, unexpected NULL.

Column names in kwargs match the table's columns without regard to case.
An unknown rule type is an error.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.functions import utc_text
from tillwise.operators.aggregates import violation_counts

NOT_NULL_TYPES = ("expect_column_to_not_be_null", "expect_column_values_to_not_be_null")
BETWEEN_TYPE = "expect_column_values_to_be_between"
OF_TYPE_TYPE = "expect_column_values_to_be_of_type"
ROW_COUNT_TYPE = "expect_table_row_count_to_be_greater_than"
KNOWN_TYPES = NOT_NULL_TYPES + (BETWEEN_TYPE, OF_TYPE_TYPE, ROW_COUNT_TYPE)

REPORT_SCHEMA = T.StructType([
    T.StructField("suite_name", T.StringType()),
    T.StructField("rule_no", T.IntegerType()),
    T.StructField("expectation_type", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("evaluated", T.LongType()),
    T.StructField("unexpected", T.LongType()),
    T.StructField("success", T.BooleanType()),
])


class QualityGateError(RuntimeError):
    """The ingest gate found negative values; nothing was written."""

    def __init__(self, counts: dict):
        super().__init__(f"ingest gate failed: {counts}")
        self.counts = counts


class SuiteFailedError(RuntimeError):
    """An expectation suite did not pass.  ``report`` holds the report rows."""

    def __init__(self, report: DataFrame, failed: list):
        super().__init__(f"expectation suite failed: {failed}")
        self.report = report
        self.failed = failed


@dataclass(frozen=True)
class Rule:
    suite_name: str
    rule_no: int
    expectation_type: str
    kwargs: dict = field(default_factory=dict)

    @property
    def column(self) -> str | None:
        return self.kwargs.get("column")


def rules_from_table(rules_df: DataFrame, suites: list[str] | None = None) -> list[Rule]:
    """Read rule rows ``(suite_name, rule_no, expectation_type, kwargs JSON)``.

    Rule tables are small configuration, so they are collected.  Repeated
    copies of a ``(suite_name, rule_no)`` row count once.
    """
    df = rules_df.select("suite_name", "rule_no", "expectation_type", "kwargs").dropDuplicates(["suite_name", "rule_no"])
    if suites is not None:
        df = df.where(F.col("suite_name").isin(list(suites)))
    out = []
    for r in df.orderBy("suite_name", "rule_no").collect():
        out.append(Rule(r["suite_name"], int(r["rule_no"]), r["expectation_type"], json.loads(r["kwargs"] or "{}")))
    return out


def rules_from_suite_document(doc: dict | str) -> list[Rule]:
    """Rules of a JSON suite ``{expectation_suite_name, expectations: [...]}``."""
    if isinstance(doc, str):
        doc = json.loads(doc)
    name = doc.get("expectation_suite_name")
    return [Rule(name, i + 1, e["expectation_type"], dict(e.get("kwargs") or {}))
            for i, e in enumerate(doc.get("expectations", []))]


def _resolve(df: DataFrame, name: str | None) -> str | None:
    if name is None:
        return None
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    raise KeyError(f"column {name!r} not in {df.columns}")


def _type_matches(dtype: T.DataType, wanted: str | None) -> bool:
    if wanted is None:
        return False
    w = wanted.strip().lower()
    return w in (type(dtype).__name__.lower(), dtype.simpleString().lower(), dtype.typeName().lower())


def _mostly_ok(evaluated, unexpected, mostly):
    m = mostly if not isinstance(mostly, (int, float)) else F.lit(float(mostly))
    return (evaluated == 0) | ((evaluated - unexpected).cast("double") >= m * evaluated.cast("double"))


COUNTS_SCHEMA = T.StructType(REPORT_SCHEMA.fields[:6] + [
    T.StructField("mostly", T.DoubleType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("type_ok", T.BooleanType()),
])


def _check_known(rules: list[Rule]) -> None:
    for r in rules:
        if r.expectation_type not in KNOWN_TYPES:
            raise ValueError(f"unknown expectation type {r.expectation_type!r} (suite {r.suite_name}, rule {r.rule_no})")


def rule_counts(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per rule, the additive counts it is judged on, from one aggregation over ``df``.

    ``evaluated`` and ``unexpected`` add up across disjoint parts of a
    table, so the counts of a table that grows by appends can be kept per
    part and summed (:func:`finish_report`) instead of re-scanning it.
    """
    _check_known(rules)
    if not rules:
        return df.sparkSession.createDataFrame([], COUNTS_SCHEMA)
    aggs = {"_rows": F.count(F.lit(1))}
    entries = []
    for i, r in enumerate(rules):
        t, kw = r.expectation_type, r.kwargs
        mostly = 1.0 if kw.get("mostly") is None else float(kw["mostly"])
        threshold, type_ok = None, None
        if t in NOT_NULL_TYPES:
            c = _resolve(df, r.column)
            aggs[f"_u{i}"] = F.count_if(F.col(c).isNull())
            ev, un = F.col("_rows"), F.col(f"_u{i}")
        elif t == BETWEEN_TYPE:
            x = F.col(_resolve(df, r.column))
            outside = F.lit(False)
            if kw.get("min_value") is not None:
                outside = outside | (x < F.lit(kw["min_value"]))
            if kw.get("max_value") is not None:
                outside = outside | (x > F.lit(kw["max_value"]))
            aggs[f"_e{i}"] = F.count(x)
            aggs[f"_u{i}"] = F.count_if(x.isNotNull() & outside)
            ev, un = F.col(f"_e{i}"), F.col(f"_u{i}")
        elif t == OF_TYPE_TYPE:
            c = _resolve(df, r.column)
            ev = un = F.lit(None).cast("bigint")
            type_ok = _type_matches(df.schema[c].dataType, kw.get("type_"))
        else:
            ev, un = F.col("_rows"), F.lit(None).cast("bigint")
            threshold = float(kw.get("value", 0))
        entries.append(F.struct(
            F.lit(r.suite_name).cast("string").alias("suite_name"),
            F.lit(r.rule_no).cast("int").alias("rule_no"),
            F.lit(t).alias("expectation_type"),
            F.lit(r.column).cast("string").alias("column_name"),
            ev.cast("bigint").alias("evaluated"),
            un.cast("bigint").alias("unexpected"),
            F.lit(mostly).cast("double").alias("mostly"),
            F.lit(threshold).cast("double").alias("threshold"),
            F.lit(type_ok).cast("boolean").alias("type_ok"),
        ))
    return df.agg(*[e.alias(k) for k, e in aggs.items()]).select(F.inline(F.array(*entries)))


def add_counts(counts: DataFrame) -> DataFrame:
    """Rule counts of several parts of a table summed per rule."""
    sums = [F.sum(c).alias(c) for c in ("evaluated", "unexpected")]
    keys = [c for c in COUNTS_SCHEMA.names if c not in ("evaluated", "unexpected")]
    return counts.groupBy(*keys).agg(*sums).select(*COUNTS_SCHEMA.names)


def finish_report(counts: DataFrame) -> DataFrame:
    """Report rows from rule counts of one or more parts of a table (summed per rule)."""
    total = add_counts(counts)
    ev, un, t = F.col("evaluated"), F.col("unexpected"), F.col("expectation_type")
    ok = (
        F.when(t.isin(*NOT_NULL_TYPES, BETWEEN_TYPE), _mostly_ok(ev, un, F.col("mostly")))
        .when(t == OF_TYPE_TYPE, F.col("type_ok"))
        .otherwise(ev > F.col("threshold"))
    )
    return total.select("suite_name", "rule_no", "expectation_type", "column_name", "evaluated", "unexpected",
                        ok.cast("boolean").alias("success"))


def evaluate_rules(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """One report row per rule, from a single aggregation over ``df``."""
    _check_known(rules)
    if not rules:
        return df.sparkSession.createDataFrame([], REPORT_SCHEMA)
    return finish_report(rule_counts(df, rules))


def suite_outcomes(report: DataFrame) -> DataFrame:
    """Per suite: rule count, failed rules, and overall success."""
    return report.groupBy("suite_name").agg(
        F.count(F.lit(1)).cast("int").alias("rules"),
        F.count_if(~F.col("success")).cast("int").alias("failed"),
    ).withColumn("success", F.col("failed") == 0)


def suite_gate(report: DataFrame) -> bool:
    """Raise :class:`SuiteFailedError` unless every rule succeeded.

    The report is materialised once (it has one row per rule), so the
    exception can carry it without re-scanning the table.
    """
    rows = report.collect()
    materialised = report.sparkSession.createDataFrame(rows, report.schema)
    failed = [(r["suite_name"], r["rule_no"], r["expectation_type"]) for r in rows if not r["success"]]
    if failed:
        raise SuiteFailedError(materialised, failed)
    return True


def hard_gate(df: DataFrame, key: str = "invoiceno") -> dict:
    """Count violations in one pass and raise :class:`QualityGateError` on any
    negative quantity or price.  Returns the counts when the gate passes."""
    row = violation_counts(df, key).collect()[0].asDict()
    if not row["gate_passes"]:
        raise QualityGateError(row)
    return row


def column_profile(df: DataFrame, exact_distinct: bool = True, rsd: float = 0.01) -> DataFrame:
    """Rows, NULLs, distinct non-NULL values, and min / max as text per column.

    Numbers print in Spark's decimal form (NaN sorts above every number),
    timestamps as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` UTC, strings as stored.
    Exact distinct counts shuffle every column's distinct values, so each
    column has its own aggregation, which scans that column only;
    ``exact_distinct=False`` profiles all columns in one, with HyperLogLog++
    estimates (relative error ``rsd``) merged map-side.
    """
    if exact_distinct and len(df.columns) > 1:
        return reduce(DataFrame.unionByName, (column_profile(df.select(c)) for c in df.columns))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    entries = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        distinct = F.count_distinct(c) if exact_distinct else F.approx_count_distinct(c, rsd)
        aggs += [F.count_if(c.isNull()).alias(f"_n{i}"), distinct.alias(f"_d{i}"),
                 F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}")]
        if isinstance(f.dataType, T.TimestampType):
            text = utc_text
        else:
            def text(x):
                return x.cast("string")
        entries.append(F.struct(
            F.lit(f.name).alias("column_name"), F.col("_rows").alias("rows"),
            F.col(f"_n{i}").alias("nulls"), F.col(f"_d{i}").alias("distinct_values"),
            text(F.col(f"_lo{i}")).alias("min_value"), text(F.col(f"_hi{i}")).alias("max_value"),
        ))
    return df.agg(*aggs).select(F.inline(F.array(*entries)))
