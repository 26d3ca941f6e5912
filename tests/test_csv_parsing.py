"""Export-line parsing checked against Python's csv module, line by line."""

import csv
import datetime as dt
import re

import pytest

from tests.compare import assert_same_rows
from tillwise.schemas import LANDING_LINES
from tillwise.sources.csv import malformed_export_lines, parse_export_lines

INT = re.compile(r"^[+-]?[0-9]+$")
NUM = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
DATE = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2})(?::(\d{2}))?)?$")
NAMES = ["invoiceno", "stockcode", "description", "quantity", "invoicedate", "unitprice", "customerid", "country"]


def _date(s):
    m = DATE.match(s)
    if not m:
        return None
    y, mo, d, h, mi, sec = (int(x) if x else 0 for x in m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi, sec, tzinfo=dt.timezone.utc)
    except ValueError:
        return None


def _int(s, bits):
    if not INT.match(s):
        return None
    v = int(s)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def expected_row(line):
    fields = next(csv.reader([line]))
    fields = (fields + [None] * 8)[:8]
    f = [x if x not in (None, "") else None for x in fields]
    return (
        f[0], f[1], f[2],
        _int(f[3], 32) if f[3] else None,
        _date(f[4]) if f[4] else None,
        float(f[5]) if f[5] and NUM.match(f[5]) else None,
        _int(f[6], 64) if f[6] else None,
        f[7],
    ), len(next(csv.reader([line]))), [NAMES[i] for i in (3, 4, 5, 6) if fields[i] not in (None, "") and
                                       {3: lambda s: _int(s, 32), 4: _date, 5: lambda s: float(s) if NUM.match(s) else None,
                                        6: lambda s: _int(s, 64)}[i](fields[i]) is None]


# Made-up export lines: quoting, doubled quotes, edge spaces, missing and extra
# fields, bad numbers and dates in the styles exports use.
ODD_LINES = [
    'A1,B,"quoted, with comma",3,2011-01-10 09:00:00,2.5,12345,United Kingdom',
    'A2,B,"say ""hi""",3,2011-01-10T09:00:00,2.5,12345,France',
    'A3,B, edge spaces ,two,1/10/2011 9:00,2.5,12345.0,EIRE',
    'A4,B,desc,4,2011-01-10 09:00,-1.25,,',
    'A5,B,desc,4,2011-01-10',
    'A6,B,desc,4,2011-01-10,1e2,7,Spain,extra',
    ',B,desc,-4,2011-02-30 10:00:00,abc,99999999999999999999,Italy',
    '"",B,"",5,2011-01-10 09:00:00,0,1,""',
]


def _lines_df(spark, lines):
    ts = dt.datetime(2012, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("f.csv", 1, ts, "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country")]
    rows += [("f.csv", i + 2, ts, line) for i, line in enumerate(lines)]
    rows += [("f.csv", len(lines) + 2, ts, "")]
    return spark.createDataFrame(rows, LANDING_LINES)


def test_odd_lines_parse_like_python_csv(spark):
    got = parse_export_lines(_lines_df(spark, ODD_LINES)).orderBy("line_no").collect()
    assert len(got) == len(ODD_LINES)
    assert_same_rows([tuple(r)[3:] for r in got], [expected_row(line)[0] for line in ODD_LINES])


def test_malformed_lines_name_bad_fields(spark):
    got = {r.line_no: (r.field_count, list(r.bad_fields))
           for r in malformed_export_lines(_lines_df(spark, ODD_LINES)).collect()}
    for i, line in enumerate(ODD_LINES):
        _, count, bad = expected_row(line)
        if count != 8 or bad:
            assert got[i + 2] == (count, bad), line
        else:
            assert i + 2 not in got, line


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_landing_table_parses_like_python_csv(spark, data_root, folder):
    src = spark.read.parquet(str(data_root / folder / "landing_lines.parquet"))
    rows = src.select("file_key", "line_no", "line").collect()
    expected, malformed = [], []
    for r in rows:
        if r.line_no == 1 or r.line == "":
            continue
        values, count, bad = expected_row(r.line)
        expected.append((r.file_key, r.line_no) + values)
        if count != 8 or bad:
            malformed.append((r.file_key, r.line_no, count, tuple(bad)))
    got = parse_export_lines(src).drop("landed_at").collect()
    assert_same_rows([tuple(r) for r in got], expected)
    got_bad = [(r.file_key, r.line_no, r.field_count, tuple(r.bad_fields)) for r in malformed_export_lines(src).collect()]
    assert sorted(got_bad) == sorted(malformed)
