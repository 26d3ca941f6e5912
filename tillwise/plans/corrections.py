"""Re-sent invoices as corrections of what is staged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions import is_valid_sale, line_amount, money_merge, money_sum, money_to_double
from tillwise.schemas import EXPORT_FIELDS, STAGING_COLUMNS
from tillwise.sources.tables import stored


def latest_deliveries(parsed: DataFrame, staged: DataFrame) -> DataFrame:
    """``invoiceno, file_key, landed_at``: per staged invoice the last file that holds it and landed after it was staged.

    Of files that landed together the one with the greatest key counts.
    """
    landed = parsed.groupBy("file_key").agg(F.max("landed_at").alias("landed_at"))
    sent = parsed.where(F.col("invoiceno").isNotNull()).select("invoiceno", "file_key").distinct().join(landed, "file_key")
    known = staged.where(F.col("invoiceno").isNotNull()).groupBy("invoiceno").agg(F.max("ingested_at").alias("staged_at"))
    newer = F.col("staged_at").isNull() | (F.col("landed_at") > F.col("staged_at"))
    last = F.max(F.struct("landed_at", "file_key")).alias("last")
    return sent.join(known, "invoiceno").where(newer).groupBy("invoiceno").agg(last).select("invoiceno", "last.file_key", "last.landed_at")


def correct_resent_invoices(parsed: DataFrame, staged: DataFrame, target: str) -> DataFrame:
    """Write staging with the latest delivery of each re-sent invoice to the new folder ``target``; report the changes.

    ``parsed`` holds the landed lines.  Replacing lines are stamped with the time
    their file landed, so correcting the result with the same files changes nothing.
    The report has a row per corrected invoice: its lines and revenue before and
    after, and how many lines stayed equal in all fields.
    """
    winners = stored(latest_deliveries(parsed, staged), "latest-deliveries")
    new = stored(parsed.drop("landed_at").join(winners, ["invoiceno", "file_key"]).select(
        *EXPORT_FIELDS, F.col("landed_at").alias("ingested_at"), "file_key"), "replacing-lines")
    staged = staged.select(*STAGING_COLUMNS)
    (staged.join(winners, "invoiceno", "left_anti").select(*STAGING_COLUMNS).unionByName(new.select(*STAGING_COLUMNS))
     .write.mode("errorifexists").parquet(target))

    old = staged.join(winners.select("invoiceno", "file_key"), "invoiceno")
    both = old.withColumn("old", F.lit(True)).unionByName(new.withColumn("old", F.lit(False)))
    amount = F.when(is_valid_sale(), line_amount())
    # Equal lines are counted together first, which also splits an invoice with very many lines.
    counted = both.groupBy("file_key", *EXPORT_FIELDS).agg(
        F.count_if("old").alias("old_lines"), F.count_if(~F.col("old")).alias("new_lines"),
        money_sum(F.when(F.col("old"), amount)).alias("old_money"), money_sum(F.when(~F.col("old"), amount)).alias("new_money"))
    return counted.groupBy("invoiceno", "file_key").agg(
        F.sum("old_lines").alias("old_lines"), F.sum("new_lines").alias("new_lines"), F.sum(F.least("old_lines", "new_lines")).alias("same_lines"),
        *(F.coalesce(money_to_double(money_merge(f"{side}_money")), F.lit(0.0)).alias(f"{side}_revenue") for side in ("old", "new")))
