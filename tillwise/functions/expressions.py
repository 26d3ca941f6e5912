"""Scalar column expressions.

Everything here is a plain ``pyspark.sql.functions`` expression, so it stays
inside whole-stage code generation and never crosses into Python.

Time: every timestamp in the warehouse is an instant.  Calendar days are taken
in an explicit zone (UTC by default) through arithmetic on epoch
microseconds, so results never depend on ``spark.sql.session.timeZone``.

Money: line amounts are doubles (``Quantity * UnitPrice``, unrounded), but
sums of money are taken as decimals.  A double sum depends on the order in
which rows meet, which changes with partitioning; a decimal sum is exact and
therefore identical on every run, every cluster size and every engine.  Each
line is rounded to ``MONEY_SCALE`` places before it is added (float noise such
as ``2.5000000000000004`` vanishes), and the total is cast back to double once.
NaN amounts add nothing, and an infinite amount makes its total infinite.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Decimal places kept per line when money is summed, and digits of an amount:
# the widest that still leaves a sum ten more.
MONEY_SCALE = 6
MONEY_PRECISION = 28


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_day(ts: str | Column, tz: str = "UTC") -> Column:
    """Calendar day of an instant in zone ``tz`` (session time zone ignored)."""
    t = _col(ts)
    if tz.upper() not in ("UTC", "Z", "+00:00", "GMT"):
        t = F.from_utc_timestamp(t, tz)
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(MICROS_PER_DAY)).cast("int"))


def month_key(date: str | Column) -> Column:
    """``yyyymm`` integer of a date, for example 201101."""
    d = _col(date)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def months_between_keys(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar months from month key ``earlier`` to month key ``later``."""
    a, b = _col(later), _col(earlier)
    return ((F.floor(a / 100) * 12 + a % 100) - (F.floor(b / 100) * 12 + b % 100)).cast("int")


def epoch_day(date: str | Column) -> Column:
    """Days since 1970-01-01."""
    return F.unix_date(_col(date))


def from_epoch_day(n: str | Column) -> Column:
    """Inverse of :func:`epoch_day`."""
    return F.date_from_unix_date(_col(n).cast("int"))


def line_amount(quantity: str | Column = "quantity", price: str | Column = "unitprice") -> Column:
    """``Quantity * UnitPrice`` as an unrounded double."""
    return (_col(quantity) * _col(price)).cast("double")


def is_valid_sale(quantity: str | Column = "quantity", price: str | Column = "unitprice") -> Column:
    """A sale line: quantity >= 0 and price >= 0.

    Zeros stay.  NULL in either column fails the line (the comparison is
    NULL).  NaN compares above every number in Spark, so a NaN price passes.
    """
    return (_col(quantity) >= 0) & (_col(price) >= 0)


def money(amount: str | Column, scale: int = MONEY_SCALE) -> Column:
    """A double amount as a decimal ready for exact summation; NaN becomes 0.

    An amount that no decimal can hold is an error, never a missing value.
    """
    a = _col(amount)
    return (
        F.when(F.isnan(a), F.lit(0.0))
        .otherwise(a)
        .cast(f"decimal({MONEY_PRECISION},{scale})")
    )


def money_sum(amount: str | Column, scale: int = MONEY_SCALE) -> Column:
    """Exact, order-independent sum of a double money column, ready for further sums.

    The result is a struct: infinite amounts are added beside the finite ones,
    which no decimal could hold.  Add several with :func:`money_merge` and finish
    with :func:`money_to_double`.
    """
    a = _col(amount)
    infinite = F.abs(a) == float("inf")
    return F.struct(F.sum(money(F.when(~infinite, a), scale)).alias("finite"), F.sum(F.when(infinite, a)).alias("infinite"))


def money_merge(sums: str | Column) -> Column:
    """Aggregate: several results of :func:`money_sum` as one."""
    s = _col(sums)
    return F.struct(F.sum(s.getField("finite")).alias("finite"), F.sum(s.getField("infinite")).alias("infinite"))


def money_to_double(total: str | Column) -> Column:
    """A result of :func:`money_sum` as a double; infinite if an amount was."""
    t = _col(total)
    return F.coalesce(t.getField("infinite"), t.getField("finite").cast("double"))


def money_total(amount: str | Column) -> Column:
    """Aggregate: exact sum of a double money column as a double; infinite if an amount is."""
    return money_to_double(money_sum(amount))


def latest_value(value: str | Column, *order: str | Column) -> Column:
    """Aggregate: ``value`` of the row that is greatest by ``order``.

    Rows compare by the ``order`` columns in turn, descending with NULLs last,
    and finally by ``value`` itself (greatest, NULLs last).  Implemented as the
    max of a struct, which Spark aggregates partially on the map side, so a key
    holding a large share of the rows never lands whole in one task.
    """
    v = _col(value)
    fields = [_col(o).alias(f"_o{i}") for i, o in enumerate(order)] + [v.alias("_v")]
    return F.max(F.struct(*fields)).getField("_v")


def recency_days(last_ts: str | Column, as_of: str | _dt.date | Column | None = None, tz: str = "UTC") -> Column:
    """Calendar days from the day of ``last_ts`` to ``as_of`` (default: today)."""
    if as_of is None:
        ref = F.current_date()
    elif isinstance(as_of, Column):
        ref = as_of
    else:
        ref = F.lit(as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(str(as_of))).cast("date")
    return F.datediff(ref, local_day(last_ts, tz)).cast("int")


_DATE_ONLY = r"^\d{4}-\d{2}-\d{2}$"
_DATE_MINUTES = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}$"
_DATE_SECONDS = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"


def parse_bound(value: str | Column | _dt.datetime | _dt.date | None) -> Column:
    """Parse a window bound as an instant.

    Accepts an ISO instant with offset (``2011-06-01T00:00:00+00:00``), a bare
    date (midnight UTC), or ``yyyy-MM-dd HH:mm[:ss]`` without offset (read as
    UTC).  NULL stays NULL and anything else is an error.  Python ``datetime`` values without a
    zone are taken as UTC.
    """
    if value is None:
        return F.lit(None).cast("timestamp")
    if isinstance(value, _dt.datetime):
        v = value if value.tzinfo else value.replace(tzinfo=_dt.timezone.utc)
        return F.lit(v).cast("timestamp")
    if isinstance(value, _dt.date):
        return F.lit(_dt.datetime(value.year, value.month, value.day, tzinfo=_dt.timezone.utc)).cast("timestamp")
    s = F.trim(_col(value) if isinstance(value, Column) else F.lit(value))
    iso = (
        F.when(s.rlike(_DATE_ONLY), F.concat(s, F.lit("T00:00:00Z")))
        .when(s.rlike(_DATE_MINUTES), F.concat(F.translate(s, " ", "T"), F.lit(":00Z")))
        .when(s.rlike(_DATE_SECONDS), F.concat(F.translate(s, " ", "T"), F.lit("Z")))
        .otherwise(s)
    )
    parsed = iso.try_cast("timestamp")
    return F.when(s.isNotNull() & parsed.isNull(), F.raise_error(F.concat(F.lit("unreadable window bound: "), s)).cast("timestamp")).otherwise(parsed)


def utc_text(ts: str | Column) -> Column:
    """An instant as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` in UTC (session zone ignored)."""
    us = F.unix_micros(_col(ts))
    day = F.floor(us / F.lit(MICROS_PER_DAY))
    rem = us - day * F.lit(MICROS_PER_DAY)
    return F.format_string(
        "%s %02d:%02d:%02d.%06d",
        F.date_from_unix_date(day.cast("int")).cast("string"),
        F.floor(rem / 3_600_000_000),
        F.floor(rem / 60_000_000) % 60,
        F.floor(rem / 1_000_000) % 60,
        rem % 1_000_000,
    )
