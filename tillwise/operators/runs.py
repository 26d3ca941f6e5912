"""The log of requested loads, resolved and replayed as set operations.

A load run selects staging lines by a window: incremental runs on ingestion
time (half-open), backfills on invoice time (closed), and a run with a
missing bound selects the whole table.  Replaying the log one run at a time
would be one chain of Spark jobs per run; instead the whole log is replayed at
once:

* every windowed run is expanded into the calendar days its window touches
  (a small table derived from the run log, not from the data, whose size is
  checked before it is broadcast);
* line groups (distinct invoice, invoice time and ingest stamp) are matched
  to runs with one equi-join on (axis, day) followed by the exact bound
  check, which finds every run whose window contains the group without a
  cross join;
* whole-table runs contain every line; the one that matters (the earliest
  for facts, the latest for dimensions) joins through a single "whole" key.

Facts keep, for each ``(invoiceno, invoicedate)`` pair, the valid lines of
the earliest run that selected a valid line of the pair (later runs skip a
pair once it is stored).  Dimensions take, per key, the value of the latest
run carrying the key.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions import is_valid_sale, local_day, parse_bound
from tillwise.operators.dimensions import latest_by_key
from tillwise.operators.facts import fact_sales
from tillwise.operators.filters import BACKFILL, INCREMENTAL
from tillwise.operators.joins import broadcast_if_small, null_safe_anti_join, null_safe_semi_join
from tillwise.sources.tables import stored

PAIR = ["invoiceno", "invoicedate"]
GROUP = [*PAIR, "ingested_at"]


def resolve_runs(runs: DataFrame, as_requested: bool = False) -> DataFrame:
    """Effective mode and parsed bounds of each requested load.

    With ``as_requested`` the rows keep ``requested_at``, and a replay lets each
    run see only lines ingested before it.

    ``mode`` NULL means incremental.  ``whole_table`` is true when either
    bound is missing; ``time_column`` and ``end_closed`` are then NULL.
    """
    mode = F.coalesce(F.lower(F.col("mode")), F.lit(INCREMENTAL))
    start, end = parse_bound(F.col("start_arg")), parse_bound(F.col("end_arg"))
    whole = start.isNull() | end.isNull()
    return runs.select(
        F.col("run_id").cast("bigint").alias("run_id"),
        mode.alias("mode"),
        start.alias("start_ts"),
        end.alias("end_ts"),
        whole.alias("whole_table"),
        F.when(~whole, F.when(mode == BACKFILL, F.lit("invoicedate")).otherwise(F.lit("ingested_at"))).alias("time_column"),
        F.when(~whole, mode == BACKFILL).alias("end_closed"),
        *(["requested_at"] if as_requested else []),
    )


# Day key of the "whole table" axis; the axis name keeps it apart from real
# days.  Whole-table runs match every line group through this one key.
WHOLE_TABLE_DAY = _dt.date(1970, 1, 1)


def run_days(resolved: DataFrame, tz: str = "UTC", whole_runs: list[int] | None = None) -> DataFrame:
    """``(run_id, time_column, day, start_ts, end_ts, end_closed)`` per day a run touches.

    Windowed runs touch the days from their start day to their end day
    (empty or reversed windows touch none).  The whole-table runs listed in
    ``whole_runs`` get one row on the ``whole`` axis.
    """
    s, e = local_day("start_ts", tz), local_day("end_ts", tz)
    seen = [c for c in resolved.columns if c == "requested_at"]
    days = F.when(e >= s, F.sequence(s, e)).otherwise(F.array().cast("array<date>"))
    out = resolved.where(~F.col("whole_table")).select(
        "run_id", "time_column", F.explode(days).alias("day"), "start_ts", "end_ts", "end_closed", *seen)
    if whole_runs:
        out = out.unionByName(
            resolved.where(F.col("run_id").isin(list(whole_runs))).select(
                "run_id", F.lit("whole").alias("time_column"), F.lit(WHOLE_TABLE_DAY).alias("day"),
                "start_ts", "end_ts", "end_closed", *seen))
    return out


def whole_table_runs(resolved: DataFrame) -> list[int]:
    """Ids of the runs that load the whole table (a short list from the run log)."""
    return [r[0] for r in resolved.where(F.col("whole_table")).select("run_id").collect()]


def deciding_whole_runs(resolved: DataFrame, pick: Callable[[list[int]], int]) -> list[int]:
    """The whole-table runs to match: the one that ``pick`` chooses, or all where each saw only the lines of its time."""
    whole = whole_table_runs(resolved)
    return whole if "requested_at" in resolved.columns or not whole else [pick(whole)]


def window_candidates(groups: DataFrame, resolved: DataFrame, whole_runs: list[int] | None = None,
                      ingest_col: str = "ingested_at", event_col: str = "invoicedate", tz: str = "UTC") -> DataFrame:
    """``groups`` plus ``run_id``: one row per run whose window contains the group.

    Each group is expanded to three keys - (ingestion axis, its ingest day),
    (event axis, its invoice day), (whole axis) - and equi-joined to the
    run days in one broadcast join; the exact bound check follows.  Only the
    whole-table runs listed in ``whole_runs`` are matched.
    """
    # One row per (run, day): bounded by the run log, not by the data.  A
    # day of lines can be very large, so the join must not shuffle on day.
    days = broadcast_if_small(run_days(resolved, tz, whole_runs))
    keys = F.array(
        F.struct(F.lit("ingested_at").alias("time_column"), local_day(ingest_col, tz).alias("day"), F.col(ingest_col).alias("_t")),
        F.struct(F.lit("invoicedate").alias("time_column"), local_day(event_col, tz).alias("day"), F.col(event_col).alias("_t")),
        F.struct(F.lit("whole").alias("time_column"), F.lit(WHOLE_TABLE_DAY).alias("day"), F.lit(None).cast("timestamp").alias("_t")),
    )
    cols = groups.columns
    t = F.col("_t")
    inside = (F.col("time_column") == "whole") | (
        (t >= F.col("start_ts")) & F.when(F.col("end_closed"), t <= F.col("end_ts")).otherwise(t < F.col("end_ts")))
    if "requested_at" in days.columns:
        inside = inside & (F.col(ingest_col) < F.col("requested_at"))
    return (
        groups.select(*cols, F.inline(keys))
        .join(days, ["time_column", "day"])
        .where(inside)
        .select(*cols, "run_id")
    )


def line_groups(lines: DataFrame) -> DataFrame:
    """The different invoices, invoice times and ingest stamps of valid lines."""
    return lines.where(is_valid_sale("quantity", "unitprice")).select(*GROUP).distinct()


def replayed_groups(groups: DataFrame, resolved: DataFrame, tz: str = "UTC") -> DataFrame:
    """Those of ``groups`` whose lines the replayed run log stores: per pair, the ones its earliest run selects."""
    # Dealt by pair first, so that neither the groups' runs nor the pairs' first runs are moved again.
    cands = window_candidates(groups.repartition(*PAIR), resolved, deciding_whole_runs(resolved, min), tz=tz)
    own = cands.groupBy(*GROUP).agg(F.min("run_id").alias("run_id"))
    first = F.min("run_id").over(Window.partitionBy(*PAIR))
    return own.withColumn("_first", first).where(F.col("run_id") == F.col("_first")).select(*GROUP)


def lines_of_groups(lines: DataFrame, groups: DataFrame, kept: DataFrame) -> DataFrame:
    """Valid lines whose group is in ``kept``; ``groups`` are all groups of the lines, and both are stored.

    Lines are chosen by the shorter list, of groups kept or of groups left out.
    It is stored, so Spark knows its size and broadcasts it while it is small: lines then never move.
    """
    valid = lines.where(is_valid_sale("quantity", "unitprice"))
    if 2 * kept.count() <= groups.count():
        return null_safe_semi_join(valid, kept, GROUP)
    return null_safe_anti_join(valid, stored(null_safe_anti_join(groups, kept, GROUP), "groups-left-out"), GROUP)


def replay_fact_lines(lines: DataFrame, resolved: DataFrame, tz: str = "UTC") -> DataFrame:
    """Staging lines (all columns) that the replayed run log leaves stored as facts."""
    groups = stored(line_groups(lines), "line-groups")
    return lines_of_groups(lines, groups, stored(replayed_groups(groups, resolved, tz), "groups-kept"))


def replay_facts(lines: DataFrame, resolved: DataFrame, tz: str = "UTC") -> DataFrame:
    """Final fact table after applying every run in ``run_id`` order to an empty warehouse."""
    return fact_sales(replay_fact_lines(lines, resolved, tz), tz)


def replay_dimension(lines: DataFrame, resolved: DataFrame, key: str, value: str, out_key: str, out_value: str,
                     drop_null_key: bool = True, tz: str = "UTC") -> DataFrame:
    """Dimension after every run upserted the keys of its window (latest run wins).

    Within a run the value is the one of the line with the latest
    ``ingested_at``, then ``invoicedate``, then greatest value, NULLs last.
    The last run of each key is found first, so that only lines of its window are compared.
    """
    src = lines.where(F.col(key).isNotNull()) if drop_null_key else lines
    cands = window_candidates(src.select(key, "ingested_at", "invoicedate"), resolved, deciding_whole_runs(resolved, max), tz=tz)
    last = cands.groupBy(F.col(key).alias("_key")).agg(F.max("run_id").alias("run_id"))
    last = stored(last.join(broadcast_if_small(resolved), "run_id"), "last-runs")
    t = F.when(F.col("time_column") == "ingested_at", F.col("ingested_at")).otherwise(F.col("invoicedate"))
    inside = F.col("whole_table") | ((t >= F.col("start_ts")) & F.when(F.col("end_closed"), t <= F.col("end_ts")).otherwise(t < F.col("end_ts")))
    if "requested_at" in resolved.columns:
        inside = inside & (F.col("ingested_at") < F.col("requested_at"))
    return latest_by_key(src.join(last, F.col(key).eqNullSafe(F.col("_key"))).where(inside), key, value, out_key, out_value)


def run_window_sizes(lines: DataFrame, resolved: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per run, judged alone: selected lines, valid selected lines, distinct invoices."""
    valid = is_valid_sale("quantity", "unitprice")
    groups = lines.groupBy("invoiceno", "ingested_at", "invoicedate").agg(
        F.count(F.lit(1)).alias("_lines"), F.count_if(valid).alias("_valid"))
    cands = window_candidates(groups, resolved, [], tz=tz)
    per_run = (
        cands.groupBy("run_id", "invoiceno").agg(F.sum("_lines").alias("_lines"), F.sum("_valid").alias("_valid"))
        .groupBy("run_id").agg(F.sum("_lines").alias("lines"), F.sum("_valid").alias("valid_lines"),
                               F.count("invoiceno").alias("invoices"))
    )
    whole = whole_table_runs(resolved)
    if whole:
        g = lines.agg(F.count(F.lit(1)).alias("lines"), F.count_if(valid).alias("valid_lines"),
                      F.count_distinct("invoiceno").alias("invoices")).collect()[0]
        spark = lines.sparkSession
        per_run = per_run.unionByName(spark.createDataFrame(
            [(int(r), g["lines"], g["valid_lines"], g["invoices"]) for r in whole],
            "run_id bigint, lines bigint, valid_lines bigint, invoices bigint"))
    return (
        resolved.select("run_id").join(per_run, "run_id", "left")
        .select("run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("lines", "valid_lines", "invoices")])
    )
