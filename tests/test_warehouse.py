"""A warehouse that lasts: run logs, checks against the facts, and loads from the command line."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.fixtures import edge_staging
from tests.test_replay import RUNS, _lines
from tillwise import load
from tillwise.operators import aggregates as agg
from tillwise.operators import runs
from tillwise.plans.run_log import apply_runs
from tillwise.plans.warehouse import LoadInterruptedError, RevenueMismatchError, Warehouse, checked_revenue, load_star
from tillwise.schemas import FACT_COLUMNS, LOAD_RUNS, STAGING


@pytest.mark.parametrize("stop_at", ["facts", "revenue", "commit"])
def test_run_log_survives_a_stop_in_the_second_load(spark, tmp_path, stop_at):
    staged = spark.createDataFrame(_lines(), STAGING)
    resolved = runs.resolve_runs(spark.createDataFrame([r + (dt.datetime(2011, 3, 1),) for r in RUNS], LOAD_RUNS))
    wh, seen = Warehouse(str(tmp_path / "wh")), []

    def stop(step):
        seen.append(step)
        if seen.count(step) == 2 and step == stop_at:
            raise LoadInterruptedError(step)

    with pytest.raises(LoadInterruptedError):
        apply_runs(staged, resolved, wh, runs_per_load=4, on_step=stop)
    assert wh.last_load(spark) == (2 if stop_at == "commit" else 1)
    checked_revenue(spark, wh)
    apply_runs(staged, resolved, wh, runs_per_load=4)
    assert apply_runs(staged, resolved, wh) == []
    expected = runs.replay_facts(staged, resolved)
    assert_same_rows([tuple(r) for r in wh.facts(spark).select(*FACT_COLUMNS).collect()], [tuple(r) for r in expected.collect()])
    assert_same_rows([tuple(r) for r in checked_revenue(spark, wh).select("date", "revenue").collect()], [tuple(r) for r in agg.daily_revenue(expected).collect()])
    customers = runs.replay_dimension(staged, resolved, "customerid", "country", "CustomerID", "customer_country")
    assert_same_rows([tuple(r) for r in wh.customers(spark).collect()], [tuple(r) for r in customers.collect()])


def test_lines_stay_where_they_are_when_a_replay_chooses_them(spark, tmp_path):
    spark.createDataFrame(_lines(), STAGING).write.parquet(str(tmp_path / "staging"))
    resolved = runs.resolve_runs(spark.createDataFrame([r + (dt.datetime(2011, 3, 1),) for r in RUNS], LOAD_RUNS))
    chosen = runs.replay_fact_lines(spark.read.parquet(str(tmp_path / "staging")), resolved)
    assert "Exchange hashpartitioning" not in chosen._jdf.queryExecution().executedPlan().toString()


def test_revenue_that_disagrees_with_the_facts_is_an_error(spark, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"))
    load_star(edge_staging(spark), wh, None, None, None)
    assert checked_revenue(spark, wh).count() == wh.revenue(spark).count() > 0
    spark.read.parquet(f"{wh.revenue_path}/load=1").limit(1).write.mode("append").parquet(f"{wh.revenue_path}/load=1")
    with pytest.raises(RevenueMismatchError):
        checked_revenue(spark, wh)


def test_loads_from_the_command_line_stay_and_repeat_without_effect(spark, tmp_path, capsys, monkeypatch):
    staging, root = str(tmp_path / "staging"), str(tmp_path / "wh")
    edge_staging(spark).write.parquet(staging)
    window = ["--mode", "backfill", "--start", "2011-01-01", "--end", "2011-02-28"]
    assert load.main([staging, root, *window]) == 0
    first = Warehouse(root).facts(spark).count()
    assert first == 6 and load.main([staging, root, *window]) == 0
    assert Warehouse(root).facts(spark).count() == first and "load 2: 0 new fact lines" in capsys.readouterr().out
    assert Warehouse(root).customers(spark).count() == 3 and Warehouse(root).products(spark).where(F.col("StockCode") == "A1").count() == 1
    with pytest.raises(Exception, match="unreadable window bound"):
        load.main([staging, root, "--start", "2011-02-30", "--end", "2011-03-01"])
