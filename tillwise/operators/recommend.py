"""Products to recommend to customers, from what sells together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions import is_valid_sale
from tillwise.operators.baskets import pair_counts
from tillwise.sources.tables import stored


def recommend_products(lines: DataFrame, most: int = 5, min_baskets: int = 100) -> DataFrame:
    """Up to ``most`` products per known customer that they have not bought, best first.

    A product scores its highest similarity to one that the customer has bought:
    the squared count of shared baskets over the product of both basket counts.
    Codes that do not start with a digit are services and take no part.

    The most similar pairs are tried first.  A customer for whom they give
    ``most`` new products is done, because every other pair scores less; only the
    remaining customers go on to four times as many pairs, and at last to all.
    """
    products = lines.where(is_valid_sale() & F.col("stockcode").rlike("^[0-9]"))
    pairs = stored(pair_counts(products, min_baskets), "product-pairs")
    score = F.col("baskets") * F.col("baskets") / (F.col("n_a") * F.col("n_b"))
    similar = stored(pairs.select(F.col("code_a").alias("code"), F.col("code_b").alias("other"), score.alias("score")).union(pairs.select("code_b", "code_a", score)), "similar-products")
    waiting = stored(products.where(F.col("customerid").isNotNull()).select(F.col("customerid").cast("bigint").alias("CustomerID"), F.col("stockcode").alias("code")).distinct(), "bought")
    found = []
    for least in _score_steps(similar):
        best = stored(_best_new(waiting, similar.where(F.col("score") >= least), most), "recommended")
        done = best.where(F.col("rank") == most).select("CustomerID")
        found.append(best.join(done, "CustomerID", "left_semi"))
        waiting = stored(waiting.join(done, "CustomerID", "left_anti"), "bought")
    found.append(_best_new(waiting, similar, most))
    return reduce(DataFrame.union, found)


def _score_steps(similar: DataFrame) -> list[float]:
    """Falling scores, each reached by four times as many pairs as the one before, from about two per product on."""
    size = similar.agg(F.count("*").alias("pairs"), F.count_distinct("code").alias("products")).first()
    shares, share = [], 2 * size["products"] / max(size["pairs"], 1)
    while 0 < share < 0.5:
        shares.append(1 - share)
        share *= 4
    return similar.agg(F.percentile_approx("score", shares, 10000)).first()[0] if shares else []


def _best_new(bought: DataFrame, similar: DataFrame, most: int) -> DataFrame:
    """Up to ``most`` products per customer that are in ``similar`` to a bought one and not bought themselves."""
    best = F.min(F.struct((-F.col("score")).alias("below"), F.col("code").alias("because_of")))
    scored = bought.join(similar, "code").groupBy("CustomerID", "other").agg(best.alias("best"))
    new = scored.join(bought.withColumnRenamed("code", "other"), ["CustomerID", "other"], "left_anti").select("CustomerID", "other", "best.*")
    rank = F.row_number().over(Window.partitionBy("CustomerID").orderBy("below", "other"))
    return new.withColumn("rank", rank).where(F.col("rank") <= most).select(
        "CustomerID", "rank", F.col("other").alias("StockCode"), (-F.col("below")).alias("score"), "because_of")
