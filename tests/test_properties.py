"""Properties: windows split exactly, rollups compose, partitioning changes nothing."""

import datetime as dt

from pyspark.sql import functions as F

from tillwise.functions import money_sum, money_to_double
from tillwise.functions.expressions import epoch_day, from_epoch_day
from tillwise.operators import aggregates as agg
from tillwise.operators import filters as flt
from tillwise.operators.facts import fact_sales
from tillwise.plans import jobs


def test_adjacent_incremental_windows_split_the_table(spark, sf001):
    lines = jobs.staged(spark, sf001)
    bounds = ["2009-01-01", "2011-01-01", "2011-06-15T12:00:00+00:00", "2011-06-15 12:00:01", "2031-12-31"]
    parts = sum(flt.incremental_window(lines, a, b).count() for a, b in zip(bounds, bounds[1:]))
    assert parts == lines.where(F.col("ingested_at").isNotNull()).count()


def test_rollup_over_any_split_equals_the_whole(spark, sf001):
    lines = jobs.staged(spark, sf001)
    whole = {r.date: r.revenue for r in agg.daily_revenue(fact_sales(lines)).collect()}
    early = agg.daily_revenue(fact_sales(lines.where(F.col("ingested_at") < F.lit(dt.datetime(2011, 1, 1, tzinfo=dt.timezone.utc)))))
    late = agg.daily_revenue(fact_sales(lines.where(~(F.col("ingested_at") < F.lit(dt.datetime(2011, 1, 1, tzinfo=dt.timezone.utc)))
                                                    | F.col("ingested_at").isNull())))
    merged = {r.date: r.revenue for r in agg.merge_rollup(early, late, ["date"], ["revenue"]).collect()}
    assert merged == whole


def test_repartitioning_changes_no_total(spark, sf001):
    lines = jobs.staged(spark, sf001)
    a = {r.date: r.revenue for r in agg.daily_revenue(fact_sales(lines)).collect()}
    b = {r.date: r.revenue for r in agg.daily_revenue(fact_sales(lines.repartition(13, "stockcode"))).collect()}
    c = {r.date: r.revenue for r in agg.daily_revenue(fact_sales(lines.repartition(3).sortWithinPartitions("unitprice"))).collect()}
    assert a == b == c


def test_revenue_monetary_and_amount_totals_agree(spark, sf001):
    facts = fact_sales(jobs.staged(spark, sf001))
    total = facts.agg(money_to_double(money_sum("amount"))).collect()[0][0]
    by_day = agg.daily_revenue(facts).agg(money_to_double(money_sum("revenue"))).collect()[0][0]
    by_customer = agg.monetary_value(facts).agg(money_to_double(money_sum("monetary"))).collect()[0][0]
    assert abs(total - by_day) < 1e-6 and abs(total - by_customer) < 1e-6
    assert all(r.agree for r in jobs.revenue_reconciliation(spark, sf001).collect())


def test_calendar_top_up_is_idempotent(spark, sf0001, tmp_path):
    from tillwise.sources.tables import table_path
    paths = [table_path(sf0001, "calendar_days")]
    first = jobs.top_up_calendar(spark, paths, str(tmp_path / "cal"), jobs.CALENDAR_START, jobs.CALENDAR_END).count()
    second = jobs.top_up_calendar(spark, paths, str(tmp_path / "cal"), jobs.CALENDAR_START, jobs.CALENDAR_END).count()
    assert first > 0 and second == 0


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    from pyspark.sql import types as T
    names = ["daily_revenue", "late_arrivals_by_ingest_day", "load_run_bounds", "staging_column_profile"]

    def snapshot():
        out = {}
        for n in names:
            df = getattr(jobs, n)(spark, sf001)
            cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
                    for f in df.schema.fields]
            out[n] = sorted(map(str, df.select(*cols).collect()))
        return out

    base = snapshot()
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert snapshot() == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_epoch_days_and_back(spark):
    days = {dt.date(1970, 1, 1): 0, dt.date(1969, 12, 31): -1, dt.date(2012, 2, 29): 15399, None: None}
    got = spark.createDataFrame([(d,) for d in days], "d date").select("d", epoch_day("d").alias("n")).withColumn("back", from_epoch_day("n")).collect()
    assert {r.d: r.n for r in got} == days and all(r.back == r.d for r in got)
