"""Shards of nearly equal size from groups that must stay whole: best-fit-decreasing bin packing.

Groups larger than a small share of the data are packed one by one.  The many
small ones are first poured into a fixed number of crumb items, so the packer
sees a bounded list whatever the number of groups.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.storage import running_start, stored


def best_fit_decreasing(sizes: list[int], capacity: int, bins: int) -> list[int] | None:
    """Bin of each item, largest items first, each into the fullest bin that takes it; None if one fits nowhere.

    The free space of the bins is an ordered list, searched by bisection.
    """
    free, place = [(capacity, b) for b in range(bins)], [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        at = bisect_left(free, (sizes[item], -1))
        if at == len(free):
            return None
        room, place[item] = free.pop(at)
        insort(free, (room - sizes[item], place[item]))
    return place


def even_bins(sizes: list[int], bins: int) -> list[int]:
    """Bin of each item with the bins' sums as equal as possible.

    An item larger than an even share of what is left gets a bin of its own; the
    others are packed at the smallest capacity at which they fit.
    """
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    total, alone = sum(sizes), 0
    while alone < min(bins - 1, len(order)) and sizes[order[alone]] * (bins - alone) > total:
        total -= sizes[order[alone]]
        alone += 1
    place = [0] * len(sizes)
    for i, b in zip(order[alone:], smallest_capacity([sizes[i] for i in order[alone:]], bins - alone), strict=True):
        place[i] = alone + b
    for b, i in enumerate(order[:alone]):
        place[i] = b
    return place


def smallest_capacity(sizes: list[int], bins: int, steps: int = 24) -> list[int]:
    """Best-fit-decreasing bins at the smallest capacity found by halving, so the bins end nearly equal."""
    low = max([-(-sum(sizes) // bins), *sizes])
    high = low + max([0, *sizes])
    best = best_fit_decreasing(sizes, high, bins)
    for _ in range(steps):
        if low >= high:
            break
        middle = (low + high) // 2
        if (found := best_fit_decreasing(sizes, middle, bins)) is None:
            low = middle + 1
        else:
            best, high = found, middle
    return best


def shard_groups(rows: DataFrame, group: Column, size: Column, shards: int, crumbs: int = 16_384) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in the shard, gapless from 0).

    Rows of equal ``group`` share a shard; the shards' sums of ``size`` are as
    equal as whole groups allow.  A null group is one group.  A group above one
    ``crumbs``-th of all size is packed as itself, the others by crumb, so at
    most twice ``crumbs`` items reach the driver and are broadcast.  Equal rows
    are interchangeable, an empty table stays empty, and existing columns of the
    two names are replaced.
    """
    rows = rows.drop("shard", "slot").withColumns({"_group": F.xxhash64(group), "_size": size.cast("long")})
    groups = stored(rows.groupBy("_group").agg(F.sum("_size").alias("size")), "groups")
    floor = (groups.agg(F.sum("size")).first()[0] or 0) / crumbs
    item = F.when(F.col("size") > floor, F.struct(F.lit(True).alias("own"), F.col("_group").alias("id"))).otherwise(
        F.struct(F.lit(False).alias("own"), F.pmod("_group", F.lit(crumbs)).alias("id")))
    items = groups.groupBy(item.alias("item")).agg(F.sum("size").alias("size")).orderBy("item").collect()
    place = even_bins([r["size"] for r in items], shards)
    chosen = rows.sparkSession.createDataFrame(
        [(r["item"]["own"], r["item"]["id"], s) for r, s in zip(items, place, strict=True)], "own boolean, id long, shard int")
    own = chosen.where("own").select(F.col("id").alias("_group"), F.col("shard").alias("_own"))
    crumb = chosen.where("NOT own").select(F.col("id").alias("_crumb"), F.col("shard").alias("_poured"))
    placed = (rows.withColumn("_crumb", F.pmod("_group", F.lit(crumbs)))
              .join(F.broadcast(own), "_group", "left").join(F.broadcast(crumb), "_crumb", "left")
              .withColumn("shard", F.coalesce("_own", "_poured")).drop("_crumb", "_own", "_poured", "_group", "_size"))
    placed = stored(placed.withColumn("_row", F.monotonically_increasing_id()), "sharded")
    return running_start(placed, "slot", F.lit(1), F.col("_row"), ["shard"]).drop("_row")
