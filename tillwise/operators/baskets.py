"""Products that are often bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions import is_valid_sale
from tillwise.sources.tables import stored


def _basket_items(lines: DataFrame) -> DataFrame:
    """The different stock codes on the valid lines of each invoice."""
    keyed = is_valid_sale() & F.col("invoiceno").isNotNull() & F.col("stockcode").isNotNull()
    return stored(lines.where(keyed).select("invoiceno", F.col("stockcode").alias("code")).distinct(), "basket-items")


def products_bought_together(lines: DataFrame, min_baskets: int = 100) -> DataFrame:
    """Pairs of stock codes that share at least ``min_baskets`` invoices, with support, confidence and lift."""
    items = _basket_items(lines)
    total = items.select("invoiceno").distinct().count()
    return _count_pairs(items, min_baskets).select(
        "code_a", "code_b", "baskets", (F.col("baskets") / total).alias("support"), (F.col("baskets") / F.col("n_a")).alias("confidence_ab"),
        (F.col("baskets") / F.col("n_b")).alias("confidence_ba"), (F.col("baskets") / F.col("n_a") / (F.col("n_b") / total)).alias("lift"))


def pair_counts(lines: DataFrame, min_baskets: int = 100) -> DataFrame:
    """``code_a, code_b, baskets, n_a, n_b``: invoices with both codes, and with each, for pairs that share ``min_baskets``."""
    return _count_pairs(_basket_items(lines), min_baskets).select("code_a", "code_b", "baskets", "n_a", "n_b")


def _count_pairs(items: DataFrame, min_baskets: int) -> DataFrame:
    """Pairs that share at least ``min_baskets`` of the baskets in ``items``, with the baskets of both and of each.

    Codes in fewer baskets are left out before pairs are formed.  Baskets hold
    the codes as numbers in the order of the codes, so that counting pairs moves
    no text.  The largest baskets, fewer than ``min_baskets``, form no pairs at
    all: alone they cannot make a pair frequent, so pairs come from the other
    baskets, and a bit per large basket on each code tells how many of them a
    pair adds.
    """
    frequent = items.groupBy("code").agg(F.count("*").alias("n")).where(F.col("n") >= min_baskets)
    codes = stored(frequent.orderBy("code").withColumn("id", F.monotonically_increasing_id()), "frequent-codes")
    baskets = stored(items.join(codes.select("code", "id"), "code").groupBy("invoiceno").agg(F.sort_array(F.collect_list("id")).alias("ids")), "baskets")
    sizes = baskets.select("invoiceno", F.size("ids").alias("n"))
    largest = [r["invoiceno"] for r in sizes.orderBy(F.desc("n"), "invoiceno").limit(min(63, min_baskets - 1)).collect()]
    numbered = F.broadcast(items.sparkSession.createDataFrame([(x, 1 << i) for i, x in enumerate(largest)], "invoiceno string, bit bigint"))
    bits = baskets.join(numbered, "invoiceno").select(F.explode("ids").alias("id"), "bit").groupBy("id").agg(F.bit_or("bit").alias("bits"))
    codes = codes.join(bits, "id", "left").select("id", "code", "n", F.coalesce("bits", F.lit(0)).alias("bits"))

    firsts = baskets.join(numbered, "invoiceno", "left_anti").select("ids", F.posexplode("ids").alias("at", "id_a"))
    pairs = (firsts.select("id_a", F.explode(F.slice("ids", F.col("at") + 2, F.size("ids"))).alias("id_b"))
             .groupBy("id_a", "id_b").agg(F.count("*").alias("shared")).where(F.col("shared") >= min_baskets - len(largest)))
    sides = [codes.select(*(F.col(c).alias(f"{c}_{side}") for c in codes.columns)) for side in "ab"]
    counted = pairs.join(sides[0], "id_a").join(sides[1], "id_b").withColumn(
        "baskets", F.col("shared") + F.bit_count(F.col("bits_a").bitwiseAND(F.col("bits_b"))))
    return counted.where(F.col("baskets") >= min_baskets)
