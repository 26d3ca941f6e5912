"""JDBC staging adapter: whole-table and subquery reads, and appends.

Databases that fold unquoted identifiers to lower case return the staging
columns in lower case; reads can restore the declared names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, table: str, props: dict | None = None,
              partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int | None = None, rename: dict | None = None) -> DataFrame:
    """Read a whole table.  Give a numeric or date ``partition_column`` with
    bounds to read in ``num_partitions`` parallel slices instead of one."""
    props = dict(props or {})
    if partition_column:
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                             upperBound=upper_bound, numPartitions=num_partitions, properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    return _rename(df, rename)


def jdbc_query_scan(spark: SparkSession, url: str, sql: str, props: dict | None = None,
                    rename: dict | None = None) -> DataFrame:
    """Read the result of a query the database evaluates (for example a DISTINCT)."""
    return _rename(spark.read.jdbc(url, f"({sql}) q", properties=dict(props or {})), rename)


def jdbc_append(df: DataFrame, url: str, table: str, props: dict | None = None) -> None:
    """Append rows to a table; each task writes over its own connection."""
    df.write.jdbc(url, table, mode="append", properties=dict(props or {}))


def _rename(df: DataFrame, rename: dict | None) -> DataFrame:
    if not rename:
        return df
    lower = {k.lower(): v for k, v in rename.items()}
    return df.select(*[df[c].alias(lower.get(c.lower(), c)) for c in df.columns])
