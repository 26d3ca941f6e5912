"""Run one job from the command line and write its result as Parquet.

    python -m tillwise JOB DATA_DIR OUTPUT [--master local[8]]
    spark-submit --py-files tillwise.zip tillwise/__main__.py JOB DATA_DIR OUTPUT

``JOB`` is the name of a function in :mod:`tillwise.plans.jobs`;
``DATA_DIR`` holds the tables as ``<name>.parquet``.  The quality jobs exit
with status 1 when a rule fails.
"""

from __future__ import annotations

import argparse
import sys

from tillwise.plans import jobs
from tillwise.session import build_session

GATED = {"validate_staging_suite", "daily_ingest_then_validate", "suite_gate_outcome"}


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="tillwise")
    p.add_argument("job")
    p.add_argument("data_dir")
    p.add_argument("output")
    p.add_argument("--master", default=None)
    a = p.parse_args(argv)
    fn = getattr(jobs, a.job, None)
    if fn is None or a.job.startswith("_") or not callable(fn):
        p.error(f"unknown job {a.job!r}")
    spark = build_session(a.master, app_name=f"tillwise-{a.job}")
    result = fn(spark, a.data_dir)
    result.write.mode("errorifexists").parquet(a.output)
    if a.job in GATED:
        written = spark.read.parquet(a.output)
        if written.where("NOT success").limit(1).count() > 0:
            print(f"{a.job}: a rule failed; report in {a.output}", file=sys.stderr)
            return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
