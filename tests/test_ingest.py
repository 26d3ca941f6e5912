"""Ingest steps: waiting for files, the gate, and the whole-table warning."""

import datetime as dt
import logging
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.fixtures import edge_staging
from tillwise.operators.joins import new_invoices
from tillwise.plans.warehouse import Warehouse, load_star
from tillwise.schemas import LANDING_LINES
from tillwise.sources.csv import parse_export_lines


def _landing(spark, lines):
    ts = dt.datetime(2012, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("f.csv", 1, ts, "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country")]
    rows += [("f.csv", i + 2, ts, line) for i, line in enumerate(lines)]
    return parse_export_lines(spark.createDataFrame(rows, LANDING_LINES))


def test_whole_table_load_warns(spark, tmp_path, caplog):
    with caplog.at_level(logging.WARNING, logger="tillwise.operators.filters"):
        load_star(edge_staging(spark), Warehouse(str(tmp_path / "wh")), "incremental", "2012-01-01", None)
    assert any("whole table" in r.getMessage() for r in caplog.records)


def test_lines_pass_known_invoices_without_being_sorted(spark, tmp_path):
    staging = edge_staging(spark)
    staging.write.parquet(str(tmp_path / "staging"))
    staged, known = spark.read.parquet(str(tmp_path / "staging")), staging.where("invoiceno IS NOT NULL").first().invoiceno
    batch = staged.where(F.col("invoiceno").isNotNull())
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = new_invoices(batch, staged.where(F.col("invoiceno") == known))
        plan = new._jdf.queryExecution().sparkPlan().toString()
        assert "LeftAnti" in plan and not [step for step in plan.splitlines() if "SortMergeJoin" in step and "LeftAnti" in step]
        expected = [tuple(r) for r in batch.where(F.col("invoiceno") != known).collect()]
        assert_same_rows([tuple(r) for r in new.collect()], expected)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
