"""Load a window of staging into a warehouse from the command line.

    python -m tillwise.load STAGING WAREHOUSE --mode backfill --start 2011-01-01 --end 2011-06-30

``STAGING`` is a Parquet table of staged lines, ``WAREHOUSE`` the warehouse's
folder, which keeps all earlier loads.  Without ``--start`` or ``--end`` the whole
table is loaded.
"""

from __future__ import annotations

import argparse

from tillwise.operators.filters import BACKFILL, INCREMENTAL
from tillwise.plans.warehouse import Warehouse, load_star
from tillwise.session import build_session


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="tillwise.load")
    p.add_argument("staging")
    p.add_argument("warehouse")
    p.add_argument("--mode", choices=[INCREMENTAL, BACKFILL], default=INCREMENTAL)
    p.add_argument("--start")
    p.add_argument("--end")
    p.add_argument("--master")
    a = p.parse_args(argv)
    spark = build_session(a.master, app_name="tillwise-load")
    result = load_star(spark.read.parquet(a.staging), Warehouse(a.warehouse), a.mode, a.start, a.end)
    print(f"load {result.load}: {result.lines} new fact lines")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
