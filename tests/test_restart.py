"""A star load stopped after any of its writes, then run again, ends as if it ran once."""

import pytest

from tests.compare import assert_same_rows
from tests.fixtures import edge_staging
from tillwise.operators.filters import drop_null_keys
from tillwise.plans.warehouse import LoadInterruptedError, Warehouse, load_star
from tillwise.schemas import FACT_COLUMNS

WINDOW = ("incremental", "2012-01-01", "2012-01-03")


def _state(spark, wh):
    return (
        [tuple(r) for r in wh.facts(spark).select(*FACT_COLUMNS).collect()],
        [tuple(r) for r in wh.revenue(spark).collect()],
        [tuple(r) for r in wh.customers(spark).collect()],
        [tuple(r) for r in wh.products(spark).collect()],
    )


@pytest.fixture(scope="module")
def once(spark, tmp_path_factory):
    wh = Warehouse(str(tmp_path_factory.mktemp("once")))
    load_star(drop_null_keys(edge_staging(spark), "invoiceno"), wh, *WINDOW)
    return _state(spark, wh)


@pytest.mark.parametrize("stop_at", ["dimensions", "facts", "revenue"])
def test_restart_after_each_step(spark, tmp_path, once, stop_at):
    lines = drop_null_keys(edge_staging(spark), "invoiceno")
    wh = Warehouse(str(tmp_path / "wh"))

    def stop(step):
        if step == stop_at:
            raise LoadInterruptedError(step)

    with pytest.raises(LoadInterruptedError):
        load_star(lines, wh, *WINDOW, on_step=stop)
    load_star(lines, wh, *WINDOW)
    got = _state(spark, wh)
    for a, e in zip(got, once):
        assert_same_rows(a, e)
    facts = {}
    for r in got[0]:
        facts[r[4]] = facts.get(r[4], 0.0) + r[7]
    assert {d: round(v, 6) for d, v in facts.items()} == {d: round(v, 6) for d, v in got[1]}


def test_compacted_dimension_equals_the_merged_log(spark, tmp_path):
    import datetime as dt

    from tillwise.plans.warehouse import compact_dimension
    from tillwise.schemas import DIM_CUSTOMER_STORED
    wh = Warehouse(str(tmp_path / "wh"))
    lines = drop_null_keys(edge_staging(spark), "invoiceno")
    for i, (start, end) in enumerate([("2012-01-01", "2012-01-02"), ("2012-01-02", "2012-01-03"), ("2012-01-01", "2012-01-02")]):
        load_star(lines, wh, "incremental", start, end, loaded_at=dt.datetime(2012, 2, 1 + i, tzinfo=dt.timezone.utc))
    target = str(tmp_path / "dim_customer_compacted")
    compact_dimension(wh.customer_rows(spark), "CustomerID", "customer_country", target)
    compacted = spark.read.schema(DIM_CUSTOMER_STORED).parquet(target)
    assert compacted.count() == compacted.select("CustomerID").distinct().count()
    assert_same_rows([tuple(r) for r in compacted.select("CustomerID", "customer_country").collect()],
                     [tuple(r) for r in wh.customers(spark).collect()])
    # The last load re-ran the first window, so its values win again.
    assert dict((r[0], r[1]) for r in wh.customers(spark).collect())[1] == "UK"
