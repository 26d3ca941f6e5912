"""Fixity audit of archive replicas with Merkle trees over offset ranges.

Records are hashed, and a node of the tree hashes what lies in its range of
offsets.  Two replicas are compared from the roots down, and only ranges that
differ are opened, until the damaged records are found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.storage import stored


def range_tree(records: DataFrame, height: int, leaf_bytes: int = 1 << 20, fanout: int = 16) -> list[DataFrame]:
    """Levels of the tree over ``archive, offset, payload``, records first and roots last.

    Every level has ``archive, node, hash``; a record's node is its offset, and
    the ranges above are ``leaf_bytes`` wide and then ``fanout`` times wider each.
    A null payload differs from an empty one; records at one offset are hashed
    together, in the order of their hashes.
    """
    digest = F.sha2(F.coalesce(F.concat(F.lit("+").cast("binary"), F.col("payload").cast("binary")), F.lit("-").cast("binary")), 256)
    level = records.select("archive", F.col("offset").cast("long").alias("node"), digest.alias("hash"))
    levels = [stored(level.groupBy("archive", "node").agg(F.array_join(F.array_sort(F.collect_list("hash")), "").alias("hash"),
                                                          F.count("*").alias("n")).select(
        "archive", "node", F.sha2(F.concat_ws(":", "n", "hash"), 256).alias("hash")), "records")]
    for width in [leaf_bytes, *[fanout] * height]:
        inside = F.array_sort(F.collect_list(F.struct("node", "hash")))
        levels.append(stored(levels[-1].groupBy("archive", F.expr(f"node DIV {width}").alias("parent")).agg(
            F.sha2(F.to_json(inside), 256).alias("hash")).select("archive", F.col("parent").alias("node"), "hash"), "ranges"))
    return levels


def damaged_records(original: DataFrame, replica: DataFrame, leaf_bytes: int = 1 << 20, fanout: int = 16) -> DataFrame:
    """``archive, offset, state`` of each record that differs: ``changed``, ``missing`` or ``added`` in the replica.

    Both sides have ``archive, offset, payload``; other columns are ignored.
    Rows with a null archive are compared as one archive, and those with a null
    offset as one record.  Equal replicas, empty ones too, give no row.
    """
    far = max(side.agg(F.max("offset")).first()[0] or 0 for side in (original, replica))
    height = 0
    while far // leaf_bytes >= fanout**height:
        height += 1
    trees = [range_tree(side, height, leaf_bytes, fanout) for side in (original, replica)]
    widths, opened = [leaf_bytes, *[fanout] * height], None
    for depth in range(height + 1, -1, -1):
        left, right = (tree[depth] for tree in trees)
        if opened is not None:
            parent = F.expr(f"node DIV {widths[depth]}")
            left, right = (side.withColumn("parent", parent).alias("s").join(
                opened.alias("o"), F.expr("s.archive <=> o.archive AND s.parent <=> o.node"), "left_semi").drop("parent") for side in (left, right))
        both = left.alias("a").join(right.alias("b"), F.expr("a.archive <=> b.archive AND a.node <=> b.node"), "full")
        state = F.expr("CASE WHEN b.hash IS NULL THEN 'missing' WHEN a.hash IS NULL THEN 'added' ELSE 'changed' END")
        opened = stored(both.where("NOT a.hash <=> b.hash").select(
            F.expr("coalesce(a.archive, b.archive)").alias("archive"), F.expr("coalesce(a.node, b.node)").alias("node"), state.alias("state")), "differing")
    return opened.withColumnRenamed("node", "offset")
