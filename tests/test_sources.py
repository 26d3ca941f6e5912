"""CSV files read with the fixed schema, and the line parser, agree."""

import datetime as dt

from tests.compare import assert_same_rows
from tillwise.schemas import LANDING_LINES
from tillwise.sources.csv import csv_scan, parse_export_lines

# Made-up export file: header spelled differently, quoting, a bad quantity, a
# decimal customer id, a US-style date, too few and too many fields.
LINES = [
    "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country",
    '536365,85123A,"WHITE HANGING HEART, T-LIGHT",6,2010-12-01 08:26:00,2.55,17850,United Kingdom',
    '536366,22633,"HAND WARMER ""UNION JACK""",two,2010-12-01T08:28:00,1.85,17850.0,United Kingdom',
    '536367,84879,ASSORTED BIRD ORNAMENT,32,1/12/2010 8:34,1.69,13047,France',
    '536368,22960,JAM MAKING SET,6,2010-12-01',
    '536369,21756,BATH BUILDING BLOCK,3,2010-12-01 08:35:00,5.95,13047,EIRE,extra',
]


def test_csv_files_read_like_export_lines(spark, tmp_path):
    path = tmp_path / "landing" / "export.csv"
    path.parent.mkdir()
    path.write_text("\n".join(LINES) + "\n")
    from_file = csv_scan(spark, str(path.parent)).collect()
    ts = dt.datetime(2012, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("export.csv", i + 1, ts, line) for i, line in enumerate(LINES)]
    from_lines = parse_export_lines(spark.createDataFrame(rows, LANDING_LINES)).drop("file_key", "line_no", "landed_at").collect()
    assert len(from_file) == 5
    assert_same_rows([tuple(r) for r in from_file], [tuple(r) for r in from_lines])


def test_csv_files_can_keep_corrupt_rows_and_other_date_styles(spark, tmp_path):
    path = tmp_path / "us" / "export.csv"
    path.parent.mkdir()
    path.write_text("h\n536367,84879,BIRD,32,1/12/2010 8:34,1.69,13047,France\n")
    rows = csv_scan(spark, str(path.parent), ts_format="M/d/yyyy H:mm", corrupt_column="_corrupt").collect()
    assert rows[0].invoicedate.astimezone(dt.timezone.utc) == dt.datetime(2010, 1, 12, 8, 34, tzinfo=dt.timezone.utc)
