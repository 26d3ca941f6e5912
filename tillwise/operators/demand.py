"""Demand forecasts from weekly sales."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions import epoch_day, is_valid_sale, local_day

WEIGHTS = [i / 10 for i in range(1, 10)]


def _smoothed(series: Column, weight: Column) -> Column:
    """Last level of exponential smoothing over ``series``, and the summed squared error of its one-week forecasts."""
    start = F.struct(series[0].alias("level"), F.lit(0.0).alias("error"))

    def step(state: Column, demand: Column) -> Column:
        level, miss = state["level"], demand - state["level"]
        return F.struct((weight * demand + (1 - weight) * level).alias("level"), (state["error"] + miss * miss).alias("error"))

    return F.aggregate(F.slice(series, 2, F.size(series)), start, step)


def forecast_product_demand(lines: DataFrame, first_monday: _dt.date, end: _dt.date) -> DataFrame:
    """Per stock code, the units expected in the week that begins at ``end``, a Monday.

    A code's series holds its units per week (UTC) from its first sale on; weeks
    without sales count as 0.  Of nine smoothing weights, the one whose forecasts
    missed the past weeks by least is used; nearly equal ones go to the smallest.
    Lines are summed to weeks first, so a series is as long as the calendar span.
    """
    day, origin, weeks = local_day("invoicedate"), first_monday.toordinal() - _dt.date(1970, 1, 1).toordinal(), (end - first_monday).days // 7
    sold = lines.where(is_valid_sale() & F.col("stockcode").isNotNull() & (day >= F.lit(first_monday)) & (day < F.lit(end)))
    weekly = sold.groupBy(F.col("stockcode").alias("StockCode"), F.floor((epoch_day(day) - origin) / 7).cast("int").alias("week")).agg(F.sum("quantity").cast("double").alias("units"))
    by_code = weekly.groupBy("StockCode").agg(F.min("week").alias("first"), F.map_from_entries(F.collect_list(F.struct("week", "units"))).alias("sold"))
    series = by_code.select("StockCode", F.transform(F.sequence("first", F.lit(weeks - 1)), lambda w: F.coalesce(F.try_element_at("sold", w), F.lit(0.0))).alias("series"))

    tried = series.withColumn("tried", F.array(*(F.struct(F.lit(w).alias("weight"), _smoothed(F.col("series"), F.lit(w)).alias("end")) for w in WEIGHTS)))
    slack = 1e-9 * F.aggregate("series", F.lit(0.0), lambda total, x: total + x * x)
    least = F.array_min(F.transform("tried", lambda t: t["end"]["error"]))
    best = F.filter("tried", lambda t: t["end"]["error"] <= F.col("least") + F.col("slack"))[0]
    return (tried.withColumns({"slack": slack, "least": least}).withColumn("best", best)
            .select("StockCode", F.size("series").alias("weeks"), "best.weight", F.col("best.end.level").alias("next_week_units")))
