"""The one-plan replay of the run log equals applying the loads one by one."""

import datetime as dt
import random

import pytest

from tests.compare import assert_same_rows
from tillwise.operators import aggregates as agg
from tillwise.operators import runs
from tillwise.plans.warehouse import Warehouse, load_star
from tillwise.schemas import FACT_COLUMNS, LOAD_RUNS, STAGING

UTC = dt.timezone.utc
BASE = dt.datetime(2011, 3, 1, tzinfo=UTC)


def _lines():
    # Made-up staging lines: invoices over ten days, restaged copies in later
    # batches, exact repeats, keyless lines, missing stamps and dates, bad values.
    rnd = random.Random(7)
    rows = []
    for inv in range(40):
        day = rnd.randrange(10)
        invoicedate = BASE + dt.timedelta(days=day, hours=rnd.randrange(24))
        stamp = BASE + dt.timedelta(days=day + 1, hours=2)
        for k in range(rnd.randrange(1, 4)):
            qty = rnd.choice([1, 2, 3, -1, 0, None]) if k else rnd.choice([1, 2, 5])
            price = rnd.choice([1.5, 2.25, 0.0, -3.0, float("nan"), None]) if k else 1.0
            row = [f"5{inv:03d}", f"S{k}", "thing", qty, invoicedate, price, rnd.choice([None, 1, 2, 3]),
                   rnd.choice(["UK", "France", None]), stamp]
            rows.append(tuple(row))
            if rnd.random() < 0.15:
                rows.append(tuple(row))
        if rnd.random() < 0.2:
            late = list(rows[-1])
            late[8] = stamp + dt.timedelta(days=rnd.randrange(2, 6))
            rows.append(tuple(late))
    rows.append((None, "S9", "thing", 1, BASE, 1.0, 1, "UK", BASE + dt.timedelta(days=1)))
    rows.append(("5999", "S9", "thing", 1, None, 1.0, 2, "Spain", BASE + dt.timedelta(days=3)))
    rows.append(("5998", "S9", "thing", 1, BASE + dt.timedelta(days=2), 1.0, 3, "EIRE", None))
    return rows


RUNS = [
    (1, "incremental", "2011-03-02T00:00:00+00:00", "2011-03-03T00:00:00+00:00"),
    (2, None, "2011-03-03T00:00:00+00:00", "2011-03-04T00:00:00+00:00"),
    (3, "incremental", "2011-03-03T00:00:00+00:00", "2011-03-04T00:00:00+00:00"),
    (4, "backfill", "2011-03-01", "2011-03-05"),
    (5, "incremental", "2011-03-04T00:00:00+00:00", "2011-03-09T00:00:00+00:00"),
    (6, "backfill", "2011-03-04 00:00:00", "2011-03-08 23:59:59"),
    (7, "incremental", "2011-03-12T00:00:00+00:00", "2011-03-10T00:00:00+00:00"),
    (8, "incremental", "2011-03-09T00:00:00+00:00", None),
    (9, "incremental", "2011-03-09T00:00:00+00:00", "2011-03-20T00:00:00+00:00"),
    (10, "backfill", "2011-03-01", "2011-03-31"),
]


@pytest.fixture(scope="module")
def staged(spark):
    return spark.createDataFrame(_lines(), STAGING)


@pytest.fixture(scope="module")
def run_log(spark):
    return spark.createDataFrame([r + (BASE,) for r in RUNS], LOAD_RUNS)


@pytest.fixture(scope="module")
def sequential(spark, staged, tmp_path_factory):
    """Warehouse states after each run, applying the loads one by one."""
    wh = Warehouse(str(tmp_path_factory.mktemp("seq")))
    states = {}
    for run_id, mode, start, end in RUNS:
        load_star(staged, wh, mode, start, end, loaded_at=BASE + dt.timedelta(seconds=run_id))
        states[run_id] = (
            [tuple(r) for r in wh.facts(spark).select(*FACT_COLUMNS).collect()],
            [tuple(r) for r in wh.revenue(spark).collect()],
            [tuple(r) for r in wh.customers(spark).collect()],
        )
    return states


@pytest.mark.parametrize("upto", [1, 3, 5, 8, 10])
def test_replay_equals_sequential_loads(spark, staged, run_log, sequential, upto):
    resolved = runs.resolve_runs(run_log.where(f"run_id <= {upto}"))
    facts, revenue, customers = sequential[upto]
    replayed = runs.replay_facts(staged, resolved)
    assert_same_rows([tuple(r) for r in replayed.collect()], facts, FACT_COLUMNS)
    assert_same_rows([tuple(r) for r in agg.daily_revenue(replayed).collect()], revenue)
    dim = runs.replay_dimension(staged, resolved, "customerid", "country", "CustomerID", "customer_country")
    assert_same_rows([tuple(r) for r in dim.collect()], customers)


def test_only_the_last_run_of_a_key_compares_its_lines(spark, staged, run_log):
    dim = runs.replay_dimension(staged, runs.resolve_runs(run_log), "customerid", "country", "CustomerID", "customer_country")
    assert "Generate" not in dim._jdf.queryExecution().optimizedPlan().toString()  # no line is repeated for each run


def test_window_sizes_match_brute_force(spark, staged, run_log):
    resolved = {r.run_id: r for r in runs.resolve_runs(run_log).collect()}
    lines = staged.collect()
    expected = []
    for run_id, r in resolved.items():
        def inside(ln):
            if r.whole_table:
                return True
            t = ln.invoicedate if r.time_column == "invoicedate" else ln.ingested_at
            if t is None:
                return False
            t = t.astimezone(UTC)
            s, e = r.start_ts.astimezone(UTC), r.end_ts.astimezone(UTC)
            return s <= t <= e if r.end_closed else s <= t < e
        sel = [ln for ln in lines if inside(ln)]
        valid = [ln for ln in sel if ln.quantity is not None and ln.unitprice is not None
                 and ln.quantity >= 0 and (ln.unitprice != ln.unitprice or ln.unitprice >= 0)]
        expected.append((run_id, len(sel), len(valid), len({ln.invoiceno for ln in sel if ln.invoiceno is not None})))
    got = runs.run_window_sizes(staged, runs.resolve_runs(run_log)).collect()
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_bounds_resolve_in_utc(spark, run_log):
    got = {r.run_id: r for r in runs.resolve_runs(run_log).collect()}
    assert got[2].mode == "incremental" and got[2].time_column == "ingested_at" and got[2].end_closed is False
    assert got[4].end_ts.astimezone(UTC) == dt.datetime(2011, 3, 5, tzinfo=UTC) and got[4].end_closed is True
    assert got[6].end_ts.astimezone(UTC) == dt.datetime(2011, 3, 8, 23, 59, 59, tzinfo=UTC)
    assert got[8].whole_table is True and got[8].time_column is None and got[8].end_closed is None
