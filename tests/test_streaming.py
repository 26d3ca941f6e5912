"""Streams over files the test writes: results equal batch, restarts change nothing."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.compare import assert_same_rows
from tests.fixtures import edge_staging
from tillwise.operators import aggregates as agg
from tillwise.operators import dimensions as dims
from tillwise.operators.facts import fact_sales
from tillwise.schemas import DAILY_REVENUE, DIM_CUSTOMER, STAGING
from tillwise.streaming import pipelines as sp


def _write_in_parts(df, root, parts):
    """Write ``df`` as several files, one folder per part, returning the folders."""
    keyed = df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % parts)
    folders = []
    for p in range(parts):
        folder = f"{root}/part={p}"
        keyed.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders


def test_stream_revenue_and_dimension_equal_batch_across_restarts(spark, tmp_path):
    lines = edge_staging(spark).unionByName(edge_staging(spark).withColumn(
        "ingested_at", F.col("ingested_at") + F.expr("INTERVAL 400 DAYS")))
    src = str(tmp_path / "src")
    _write_in_parts(lines, src, 3)
    ck_rev, ck_dim = str(tmp_path / "ck_rev"), str(tmp_path / "ck_dim")
    out_rev, out_dim = str(tmp_path / "rev"), str(tmp_path / "dim")
    for _ in range(2):
        stream = spark.readStream.schema(STAGING).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
        sp.stream_daily_revenue(stream, out_rev, ck_rev).awaitTermination()
        stream = spark.readStream.schema(STAGING).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
        sp.stream_customer_dim(stream, out_dim, ck_dim).awaitTermination()
    rev = sp.read_latest_by_key(spark, out_rev, T.StructType(DAILY_REVENUE.fields + [T.StructField("batch_id", T.LongType())]), "date")
    assert_same_rows([tuple(r) for r in rev.collect()], [tuple(r) for r in agg.daily_revenue(fact_sales(lines)).collect()])
    dim = sp.read_latest_by_key(spark, out_dim, T.StructType(DIM_CUSTOMER.fields + [T.StructField("batch_id", T.LongType())]), "CustomerID")
    assert_same_rows([tuple(r) for r in dim.collect()], [tuple(r) for r in dims.batch_dim_customer(lines).collect()])
    assert {r.date for r in rev.collect()} >= {dt.date(2011, 1, 10)}
