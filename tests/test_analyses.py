"""Credit notes, baskets, segments and infinite amounts on small tables that the tests build."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.fixtures import edge_staging, staging_rows
from tillwise.operators import recommend, reports
from tillwise.operators.baskets import products_bought_together
from tillwise.operators.credit_notes import match_credit_notes
from tillwise.operators.segments import customer_segments, weighted_centres
from tillwise.schemas import STAGING


def line(invoice, code, quantity, time, customer=1, price=1.0):
    return invoice, code, None, quantity, time, price, customer, "UK", "2012-01-01 00:00:00"


def staging(spark, rows):
    return spark.createDataFrame(staging_rows(rows), STAGING)


def test_credits_match_the_latest_sale_that_is_large_enough(spark):
    rng = random.Random(3)
    times = [str(dt.datetime(2011, 1, 1) + dt.timedelta(days=d, hours=h)) for d in range(0, 300, 7) for h in (0, 5)]
    sales = [line(f"5{i:04d}", "A", rng.randint(1, 40), rng.choice(times)) for i in range(600)]  # one busy customer and product
    credits = [line(f"C{i:04d}", "A", -rng.randint(1, 45), rng.choice(times)) for i in range(80)]
    others = [line("C9", "B", -1, times[0]), line("C9", "A", -1, times[9], None), line("C9", None, -1, times[9]), line("C9", "A", -1, None)]
    got = {(r.credit_invoice, r.StockCode, r.CustomerID, r.credit_time): r.sale_invoice for r in match_credit_notes(staging(spark, sales + credits + others)).collect()}
    assert len(got) == 84 and all(v is None for k, v in got.items() if k[0] == "C9")
    for invoice, _, quantity, time, *_ in ((c[0], None, c[3], c[4]) for c in credits):
        fits = [(s[4], s[0]) for s in sales if s[4] <= time and s[3] >= -quantity]
        found = [v for k, v in got.items() if k[0] == invoice]
        assert found == [max(fits)[1] if fits else None]


def test_pairs_are_counted_in_large_baskets_too(spark):
    codes = [f"P{i:02d}" for i in range(40)]
    rng = random.Random(4)
    baskets = {f"5{i:03d}": set(codes if i < 3 else rng.sample(codes[:8], 3)) for i in range(60)}
    lines = staging(spark, [line(b, c, 1, "2011-01-01 00:00:00") for b, held in baskets.items() for c in held for _ in range(2)])
    got = {(r.code_a, r.code_b): r.baskets for r in products_bought_together(lines, min_baskets=6).collect()}
    plain = {p: sum(p[0] in b and p[1] in b for b in baskets.values()) for p in itertools.combinations(codes, 2)}
    assert got == {p: n for p, n in plain.items() if n >= 6}
    assert products_bought_together(lines.limit(0)).count() == 0


def test_pairs_are_counted_without_moving_codes_as_text(spark):
    lines = staging(spark, [line(f"5{i:03d}", c, 1, "2011-01-01 00:00:00") for i in range(9) for c in "ABC"])
    plan = products_bought_together(lines, min_baskets=3)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [id_a#" in plan and "Aggregate [code_a#" not in plan


def test_recommendations_try_the_most_similar_pairs_first(spark, monkeypatch):
    rng = random.Random(5)
    codes = [f"{i:03d}" for i in range(60)]
    baskets = [(f"5{i:04d}", i % 40, {codes[(start + rng.randint(0, 9)) % 60] for _ in range(6)}) for i in range(400) for start in [rng.randrange(60)]]
    baskets.append(("6", 99, set(codes[:-2])))  # a customer for whom hardly anything is new
    lines = staging(spark, [line(b, c, 1, "2011-01-01 00:00:00", customer) for b, customer, held in baskets for c in sorted(held)])
    n = {c: sum(c in held for *_, held in baskets) for c in codes}
    both = {(a, b): sum(a in held and b in held for *_, held in baskets) for a, b in itertools.permutations(codes, 2)}
    similar = {p: k * k / (n[p[0]] * n[p[1]]) for p, k in both.items() if k >= 3}
    bought, expected = {}, {}
    for _, customer, held in baskets:
        bought.setdefault(customer, set()).update(held)
    for customer, held in bought.items():
        scored = {b: min((-s, a) for (a, x), s in similar.items() if x == b and a in held) for b in {b for a, b in similar if a in held} - held}
        for rank, (code, (below, because)) in enumerate(sorted(scored.items(), key=lambda x: (x[1][0], x[0]))[:5], 1):
            expected[customer, rank] = code, pytest.approx(-below), because
    tried, plain = [], recommend._best_new

    def counted(bought, similar, most):
        tried.append(bought.join(similar, "code").count())
        return plain(bought, similar, most)

    monkeypatch.setattr(recommend, "_best_new", counted)
    got = {(r.CustomerID, r["rank"]): (r.StockCode, r.score, r.because_of) for r in recommend.recommend_products(lines, 5, 3).collect()}
    assert got == expected
    assert sum(tried) < sum(a in held for held in bought.values() for a, _ in similar) / 2


def least_cost(points, k):
    """Smallest sum of squared distances over all ways to split a few points into ``k`` groups."""
    best = np.inf
    for labels in itertools.product(range(k), repeat=len(points) - 1):
        labels = np.array([0, *labels])
        groups = [points[labels == g] for g in range(k) if (labels == g).any()]
        best = min(best, sum(((g - g.mean(axis=0)) ** 2).sum() for g in groups))
    return best


@pytest.mark.parametrize("seed", range(3))
def test_segments_are_close_to_the_best_possible(seed):
    points = np.random.default_rng(seed).normal(size=(9, 3))
    centres = weighted_centres(points, np.ones(9), 3)
    cost = ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum()
    assert cost <= 1.1 * least_cost(points, 3)


def test_segments_are_numbered_by_value_and_equal_customers_stay_together(spark):
    rows = [line(f"5{c:03d}{i}", "A", 10 ** (c % 5), f"2011-{1 + 2 * (c % 5):02d}-01 00:00:00", c) for c in range(50) for i in range(1 + c % 5)]
    got = customer_segments(staging(spark, rows), dt.date(2012, 1, 1)).collect()
    assert {(r.CustomerID % 5, r.segment) for r in got} == {(c, 5 - c) for c in range(5)}
    two = customer_segments(staging(spark, rows[:3]), dt.date(2012, 1, 1)).collect()
    assert sorted(r.segment for r in two) == [1, 2]
    assert customer_segments(staging(spark, []), dt.date(2012, 1, 1)).count() == 0


def test_infinite_amounts_stay_in_every_report(spark):
    lines = edge_staging(spark).unionByName(staging(spark, [line("77", "A", 1, "2010-06-01 00:00:00", 9, float("inf")), line("78", "A", 1, "2010-06-02 00:00:00", 9, 5.0)]))
    inf = float("inf")
    dim = spark.createDataFrame([(9, "UK", dt.datetime(2012, 1, 1))], "CustomerID long, customer_country string, loaded_at timestamp")
    assert reports.top_customers_by_revenue(lines, 1).first().revenue == inf
    assert reports.basket_stats_by_month(lines).where("yyyymm = 201006").first().avg_amount == inf
    assert reports.customer_first_purchase_cohorts(lines).where("cohort = 201006").first().first_month_revenue == inf
    assert reports.revenue_by_country_month(lines, dim).where("yyyymm = 201006").first().revenue == inf
    month = reports.revenue_reconciliation(lines).where("yyyymm = 201006").first()
    assert (month.fact_amount, month.customer_total, month.agree) == (inf, inf, True)
    late = reports.late_revenue_restatement(lines, "2012-01-01", "2012-01-02", "2011-01-01").where(F.col("date") == dt.date(2010, 6, 1)).first()
    assert late.added_revenue == inf
