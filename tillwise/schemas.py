"""Table schemas of the warehouse, and the operator that conforms a frame to one."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Staging keeps the export's eight fields plus the ingest stamp, under the
# lower-case names the staging database stores.
STAGING_COLUMNS = [
    "invoiceno", "stockcode", "description", "quantity", "invoicedate",
    "unitprice", "customerid", "country", "ingested_at",
]

# The eight export fields, bound by position.
EXPORT_FIELDS = STAGING_COLUMNS[:8]

STAGING = T.StructType([
    T.StructField("invoiceno", T.StringType()),
    T.StructField("stockcode", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("invoicedate", T.TimestampType()),
    T.StructField("unitprice", T.DoubleType()),
    T.StructField("customerid", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

EXPORT = T.StructType(STAGING.fields[:8])

LANDING_LINES = T.StructType([
    T.StructField("file_key", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

FACT_SALES = T.StructType([
    T.StructField("InvoiceNo", T.StringType()),
    T.StructField("CustomerID", T.LongType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("InvoiceDate", T.TimestampType()),
    T.StructField("date", T.DateType()),
    T.StructField("Quantity", T.IntegerType()),
    T.StructField("UnitPrice", T.DoubleType()),
    T.StructField("amount", T.DoubleType()),
])
FACT_COLUMNS = [f.name for f in FACT_SALES.fields]

# Stored layout of the fact table: the fact columns plus the month partition.
FACT_SALES_STORED = T.StructType(FACT_SALES.fields + [T.StructField("yyyymm", T.IntegerType())])

DIM_CUSTOMER = T.StructType([
    T.StructField("CustomerID", T.LongType()),
    T.StructField("customer_country", T.StringType()),
])
DIM_PRODUCT = T.StructType([
    T.StructField("StockCode", T.StringType()),
    T.StructField("product_desc", T.StringType()),
])
# Stored dimension rows carry their load stamp; a later load replaces an earlier one.
DIM_CUSTOMER_STORED = T.StructType(DIM_CUSTOMER.fields + [T.StructField("loaded_at", T.TimestampType())])
DIM_PRODUCT_STORED = T.StructType(DIM_PRODUCT.fields + [T.StructField("loaded_at", T.TimestampType())])

DIM_DATE = T.StructType([T.StructField("date", T.DateType())])

DAILY_REVENUE = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("revenue", T.DoubleType()),
])
DAILY_REVENUE_STORED = T.StructType(DAILY_REVENUE.fields + [T.StructField("yyyymm", T.IntegerType())])

RFM = T.StructType([
    T.StructField("CustomerID", T.LongType()),
    T.StructField("recency_days", T.IntegerType()),
    T.StructField("frequency", T.LongType()),
    T.StructField("monetary", T.DoubleType()),
])

QUALITY_RULES = T.StructType([
    T.StructField("suite_name", T.StringType()),
    T.StructField("rule_no", T.IntegerType()),
    T.StructField("expectation_type", T.StringType()),
    T.StructField("kwargs", T.StringType()),
])

LOAD_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("mode", T.StringType()),
    T.StructField("start_arg", T.StringType()),
    T.StructField("end_arg", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

_EPOCH = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)


def type_default(dtype: T.DataType) -> Column | None:
    """The value a non-nullable warehouse column stores in place of NULL."""
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, T.TimestampType):
        return F.lit(_EPOCH).cast("timestamp")
    if isinstance(dtype, T.DateType):
        return F.lit(_dt.date(1970, 1, 1))
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    return None


def conform_schema(df: DataFrame, schema: T.StructType, fill_defaults: bool = False,
                   defaults: dict | None = None) -> DataFrame:
    """Order and cast columns to ``schema`` (names match without case).

    With ``fill_defaults`` every NULL becomes its type's default (or the value
    given in ``defaults``), as a table with non-nullable columns stores it.
    Casts use ``try_cast``: a value that does not fit becomes NULL (and then
    the default) instead of failing the job.  NaN stays NaN.
    """
    by_lower = {c.lower(): c for c in df.columns}
    defaults = defaults or {}
    cols = []
    for field in schema.fields:
        src = by_lower.get(field.name.lower())
        c = F.col(src).try_cast(field.dataType) if src is not None else F.lit(None).cast(field.dataType)
        if fill_defaults or field.name in defaults:
            d = F.lit(defaults[field.name]).cast(field.dataType) if field.name in defaults else type_default(field.dataType)
            if d is not None:
                c = F.coalesce(c, d)
        cols.append(c.alias(field.name))
    return df.select(*cols)
