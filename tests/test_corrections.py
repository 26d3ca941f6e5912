"""Re-sent invoices replace staged lines, checked against a plain Python version."""

from collections import Counter, defaultdict

import pytest

from tests.compare import assert_same_rows
from tillwise.plans import jobs
from tillwise.plans.corrections import correct_resent_invoices
from tillwise.schemas import EXPORT_FIELDS
from tillwise.sources.csv import parse_export_lines
from tillwise.sources.tables import read_table


def fields(row):
    return tuple("NaN" if row[f] != row[f] else row[f] for f in EXPORT_FIELDS)


def revenue(lines):
    return sum(q * p for _, _, _, q, _, p, _, _ in lines if q is not None and p not in (None, "NaN") and q >= 0 and p >= 0)


def expected(parsed, staged):
    files, landed, old, stamps = defaultdict(list), {}, defaultdict(list), defaultdict(list)
    for r in parsed:
        files[r.invoiceno, r.file_key].append(fields(r))
        landed[r.file_key] = max(r.landed_at, landed.get(r.file_key, r.landed_at))
    for r in staged:
        old[r.invoiceno].append(fields(r))
        stamps[r.invoiceno] += [r.ingested_at] if r.ingested_at else []
    winners = {}
    for invoice, key in files:
        if invoice is not None and invoice in old and (not stamps[invoice] or landed[key] > max(stamps[invoice])):
            winners[invoice] = max(winners.get(invoice, (landed[key], key)), (landed[key], key))
    for invoice, (_, key) in winners.items():
        a, b = old[invoice], files[invoice, key]
        yield invoice, key, len(a), len(b), (Counter(a) & Counter(b)).total(), float(revenue(a)), float(revenue(b))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_corrections_equal_the_plain_version_and_happen_once(spark, data_root, tmp_path, folder):
    staged = jobs.staged(spark, str(data_root / folder))
    parsed = parse_export_lines(read_table(spark, str(data_root / folder), "landing_lines"))
    target = str(tmp_path / "corrected")
    report = correct_resent_invoices(parsed, staged, target).collect()
    assert report
    assert_same_rows([tuple(r) for r in report], list(expected(parsed.collect(), staged.collect())))

    corrected = spark.read.schema(staged.schema).parquet(target)
    assert corrected.count() == staged.count() + sum(r.new_lines - r.old_lines for r in report)
    touched = [r.invoiceno for r in report]
    others = [df.where(df.invoiceno.isNull() | ~df.invoiceno.isin(touched)) for df in (staged, corrected)]
    assert_same_rows(*([tuple(r) for r in df.collect()] for df in others))
    assert correct_resent_invoices(parsed, corrected, str(tmp_path / "again")).count() == 0
