"""tillwise: a Spark-native sales warehouse.

Invoice lines land as CSV exports, are gated and appended to an append-only
staging table, checked against declarative expectation suites, loaded into a
star schema (customer and product dimensions, a month-partitioned fact table,
a calendar and a daily revenue rollup) and summarised into per-customer
recency / frequency / monetary features.  Every step is a DataFrame
transformation that Spark plans, partitions and shuffles; I/O sits at the
edges and takes paths as arguments.
"""

__version__ = "0.1.0"
