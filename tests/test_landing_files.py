"""Real CSV files: a folder, gated files, a stream that is stopped, the nightly run and the repair.

All export lines are made up for the tests.
"""

import datetime as dt
import os

import pytest

from tests.compare import assert_same_rows
from tests.fixtures import edge_staging
from tillwise.operators.aggregates import rfm_features
from tillwise.operators.landing import landing_file_gate
from tillwise.plans.repair import repair_staging
from tillwise.plans.warehouse import LoadInterruptedError, Warehouse, checked_revenue
from tillwise.schemas import LANDING_LINES

HEADER = "Invoice,Code,Text,Number,Date,Price,Customer,Country"


def sale(invoice, quantity=1, price=2.5, day=5):
    return f'{invoice},A1,"MUG, ""RED""",{quantity},2011-05-{day:02d} 10:00,{price},7,UK'


#: Files in the order in which they land.
FILES = {
    "2011/05/a b.csv": [sale("1"), sale("1"), "", sale(""), sale("2", day=6)],
    "2011/05/a%20b.csv": [sale("2", 9), sale("3", -1)],
    "2011/05/a+b.csv": [sale("3", 4), sale("4", "two"), sale("5", price="nan")],
    "2012/z.csv": [sale("1", 50), sale("6", day=7)],
    "2012/only-header.csv": [],
}


def land(root, names):
    for i, name in enumerate(FILES):
        if name in names:
            path = root / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text("\n".join([HEADER, *FILES[name]]) + "\n")
            os.utime(path, (1_000_000_000 + i, 1_000_000_000 + i))


def landed_lines(spark):
    start = dt.datetime(2012, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(name, n, start + dt.timedelta(days=i), text) for i, (name, lines) in enumerate(FILES.items())
                                  for n, text in enumerate([HEADER, *lines], 1)], LANDING_LINES)


def test_gate_counts_of_each_file(spark):
    got = {r.file_key: (r.data_lines, r.null_invoice, r.neg_qty, r.neg_price, r.passes) for r in landing_file_gate(landed_lines(spark)).collect()}
    assert got["2011/05/a b.csv"] == (4, 1, 0, 0, True) and got["2011/05/a%20b.csv"] == (2, 0, 1, 0, False)
    assert got["2012/only-header.csv"] == (0, 0, 0, 0, True)


def test_repair_keeps_first_batches_and_loses_no_line(spark, tmp_path):
    lines = edge_staging(spark)
    again = lines.where("invoiceno = '1001'").selectExpr("* EXCEPT (ingested_at)", "ingested_at + INTERVAL 1 DAY AS ingested_at")
    undated = again.selectExpr("* EXCEPT (ingested_at)", "CAST(NULL AS timestamp) AS ingested_at")
    kept, removed = repair_staging(lines.unionByName(again).unionByName(undated), str(tmp_path / "repaired"))
    assert_same_rows([tuple(r) for r in kept.collect()], [tuple(r) for r in lines.unionByName(undated).collect()])
    assert_same_rows([tuple(r) for r in removed.collect()], [tuple(r) for r in again.collect()])
    assert repair_staging(kept, str(tmp_path / "second"))[1].count() == 0
