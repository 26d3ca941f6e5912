"""Small staging tables built by the tests, odd rows included."""

import datetime as dt

from tillwise.schemas import STAGING

UTC = dt.timezone.utc


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


# Twelve staging lines: a repeated line, a zero price, a negative quantity, a
# negative price, a NULL quantity, NULL customers, a line late on the last day
# of a backfill and one keyless line.
EDGE_ROWS = [
    ("1001", "A1", "MUG", 2, "2011-01-10 09:00:00", 2.50, 1, "UK", "2012-01-01 00:00:00"),
    ("1001", "B2", "LAMP", 1, "2011-01-10 09:00:00", 10.00, 1, "UK", "2012-01-01 00:00:00"),
    ("1001", "B2", "LAMP", 1, "2011-01-10 09:00:00", 10.00, 1, "UK", "2012-01-01 00:00:00"),
    ("1002", "A1", "MUG", 4, "2011-01-10 23:59:59", 2.50, 2, "France", "2012-01-01 12:00:00"),
    ("1003", "C3", None, 3, "2011-02-01 10:00:00", 0.00, None, "UK", "2012-01-01 12:00:00"),
    ("1004", "A1", "MUG", -1, "2011-02-02 10:00:00", 2.50, 3, "Spain", "2012-01-01 12:00:00"),
    ("1005", "D4", "ADJUST", 1, "2011-02-03 10:00:00", -5.00, None, "UK", "2012-01-01 12:00:00"),
    ("1006", "B2", "LAMP", None, "2011-03-01 10:00:00", 10.00, 2, "France", "2012-01-01 12:00:00"),
    ("1007", "A1", "RED MUG", 6, "2011-12-31 00:00:00", 2.50, 1, "Ireland", "2012-01-02 00:00:00"),
    ("1008", "B2", "LAMP", 2, "2011-12-31 15:00:00", 10.00, 2, "France", "2012-01-02 00:00:00"),
    ("1009", "A1", "RED MUG", 1, "2011-01-10 12:00:00", 2.50, None, "UK", "2012-01-02 00:00:00"),
    (None, "A1", "MUG", -9, "2011-04-01 10:00:00", 2.50, 4, "Italy", "2012-01-02 00:00:00"),
]


def staging_rows(rows):
    out = []
    for r in rows:
        r = list(r)
        r[4] = ts(r[4]) if r[4] else None
        r[8] = ts(r[8]) if r[8] else None
        out.append(tuple(r))
    return out


def edge_staging(spark):
    return spark.createDataFrame(staging_rows(EDGE_ROWS), STAGING)
