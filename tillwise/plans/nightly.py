"""The nightly run: ingest, validate, load the star schema, write customer features."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillwise.operators.aggregates import rfm_features
from tillwise.operators.filters import stamp_ingested
from tillwise.operators.quality import Rule, evaluate_rules
from tillwise.plans.ingest import StagingArea, select_new_lines
from tillwise.plans.warehouse import Warehouse, load_lines, stored_facts
from tillwise.schemas import STAGING_COLUMNS
from tillwise.sources.parquet import parquet_overwrite
from tillwise.sources.tables import finished_folders


def nightly_run(parsed: DataFrame, staging: StagingArea, rules: list[Rule], root: str, night: str, as_of: _dt.date,
                at: _dt.datetime | str | None = None, on_step: Callable[[str], None] | None = None) -> DataFrame:
    """Take one night's parsed export lines to customer features, and return these.

    Four steps, each marked under ``root/steps/<night>`` when it is done, so that a
    stopped run goes on with the step it was in:

    * ``ingest`` appends the new invoices to staging as batch ``<night>``;
    * ``validate`` checks all of staging and writes the report to
      ``root/reports/<night>``; a failed rule does not stop the run;
    * ``load`` adds the night's lines to the warehouse in ``root/warehouse``, which
      takes all of staging when it is empty;
    * ``features`` replaces the snapshot ``root/features`` with recency, frequency
      and monetary value as of ``as_of``.

    Each step can also be repeated without effect.  ``on_step`` is called after
    each step, before its mark, and may raise.
    """
    spark, wh = staging.spark, Warehouse(f"{root}/warehouse")
    batch = f"{staging.append_root}/{night}"

    def ingest() -> None:
        new = stamp_ingested(select_new_lines(parsed, staging.read(without=night)), at)
        staging.append(new.select(*STAGING_COLUMNS), night)

    def validate() -> None:
        parquet_overwrite(evaluate_rules(staging.read(), rules), f"{root}/reports/{night}")

    def load() -> None:
        load_lines(staging.read_batch(batch) if wh.last_load(spark) else staging.read(), wh, note=night)

    def features() -> None:
        parquet_overwrite(rfm_features(stored_facts(spark, wh), as_of), f"{root}/features")

    for step in (ingest, validate, load, features):
        mark = f"{root}/steps/{night}/{step.__name__}"
        if not finished_folders(spark, mark):
            step()
            if on_step:
                on_step(step.__name__)
            spark.range(1).write.mode("overwrite").parquet(mark)
    return spark.read.parquet(f"{root}/features")
