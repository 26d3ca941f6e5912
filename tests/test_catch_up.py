"""A warehouse that missed some daily loads catches up once."""

import datetime as dt

from tests.fixtures import edge_staging, ts
from tillwise.plans.catch_up import catch_up, missed_days
from tillwise.plans.warehouse import Warehouse, checked_revenue, load_star


def test_catch_up_adds_what_was_missed_and_nothing_twice(spark, tmp_path):
    lines, wh, now = edge_staging(spark), Warehouse(str(tmp_path / "wh")), ts("2012-01-02 00:00:00")
    load_star(lines, wh, "incremental", "2012-01-01 00:00", "2012-01-01 06:00")  # the noon batch is missed
    done = catch_up(lines, wh, now)
    assert sorted(r.InvoiceNo for r in wh.facts_of_load(spark, done.load).collect()) == ["1002", "1003"]
    assert [tuple(r) for r in missed_days(lines, wh, done.load, now).collect()] == [(dt.date(2012, 1, 1), 2)]
    assert {r.CustomerID for r in wh.customers(spark).collect()} == {1, 2, 3}  # known from invalid lines too
    assert catch_up(lines, wh, now).lines == 0
    later = catch_up(lines, wh, ts("2012-01-03 00:00:00"))
    assert later.lines == 3 and missed_days(lines, wh, later.load, ts("2012-01-03 00:00:00")).first().day == dt.date(2012, 1, 2)
    checked_revenue(spark, wh)
