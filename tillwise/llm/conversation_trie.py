"""The tree of shared beginnings of conversations that were rebuilt from a common head and their own turns.

The fingerprint of a sequence of turns is a product: each turn is a map
``x -> a x + c`` in 64-bit arithmetic, and a sequence is its turns' maps one after
the other.  Such products can be joined and divided, so the fingerprint of every
rebuilt beginning comes from products over the stored turns, and no rebuilt
conversation is ever written out.  Two maps side by side give 128 bits.
Conversations whose beginnings have equal fingerprints meet in a node of the tree,
where the references to their stored turns must agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.storage import join_spread, stored
from tillwise.llm.text_arrays import mix

#: Turns of one conversation that a running total handles in one task.
BLOCK = 10_000
NODE, ABOVE = ["node", "node2"], ["above", "above2"]


def turn_maps(refs: np.ndarray) -> np.ndarray:
    """The maps of turns, by their references (rows of two words): factors in columns 0 and 1, shifts in 2 and 3."""
    return np.hstack([refs | np.uint64(1), mix(refs[:, ::-1])])


def joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Product of two sequences, one after the other."""
    return np.hstack([first[:, :2] * second[:, :2], first[:, 2:] * second[:, :2] + second[:, 2:]])


def inverse(product: np.ndarray) -> np.ndarray:
    """What undoes a product; odd numbers have an inverse in 64-bit arithmetic."""
    odd = product[:, :2]
    turned = odd * np.uint64(3) ^ np.uint64(2)
    for _ in range(4):
        turned = turned * (np.uint64(2) - odd * turned)
    return np.hstack([turned, (~product[:, 2:] + np.uint64(1)) * turned])


def _products(column: pa.Array) -> np.ndarray:
    """Stored products as an array; null is the empty sequence."""
    empty = np.array([1, 1, 0, 0], np.uint64).tobytes()
    return np.frombuffer(b"".join(v or empty for v in column.to_pylist()), np.uint64).reshape(-1, 4)


def _refs(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(v or bytes(16) for v in column.to_pylist()), np.uint64).reshape(-1, 2)


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes() for r in rows], pa.binary())


def _runs(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal rows begins."""
    changed = keys[1:] != keys[:-1]
    return np.flatnonzero(np.r_[True, changed if keys.ndim == 1 else changed.any(axis=1)])


def turn_products(turns: DataFrame) -> DataFrame:
    """Every turn with its ``place`` (from 1) in its conversation, and the product of the turns up to it.

    Returns ``conv_id, place, lead, product, ref, bytes``.  Turns are sorted over
    the whole table, so a long conversation spreads over tasks.  ``product``
    covers the turns in the same task and ``lead`` those before (null if none).
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, count, carried = None, 0, np.zeros((1, 4), np.uint64)
        for batch in filter(len, batches):
            ids, maps = batch["conv_id"].to_numpy(), turn_maps(_refs(batch["ref"]))
            begins = _runs(ids)
            run = np.repeat(np.arange(len(begins)), np.diff(np.r_[begins, len(ids)]))
            factor = np.cumprod(maps[:, :2], axis=0, dtype=np.uint64)
            undo = inverse(np.hstack([factor, factor]))[:, :2]
            total = np.cumsum(maps[:, 2:] * undo, axis=0, dtype=np.uint64)
            before = np.vstack([np.zeros((1, 2), np.uint64), total])[begins][run]
            shrink = np.vstack([np.ones((1, 2), np.uint64), undo])[begins][run]
            products = np.hstack([factor * shrink, factor * (total - before)])
            place = np.arange(len(ids)) - begins[run] + 1
            if ids[0] == last:
                head = run == 0
                products[head] = joined(np.repeat(carried, head.sum(), axis=0), products[head])
                place[head] += count
            last, count, carried = ids[-1], place[-1], products[-1:]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["part"], pa.array(place), _binary(products), batch["ref"], batch["bytes"]],
                                             ["conv_id", "part", "place", "product", "ref", "bytes"])

    text, role = (F.coalesce(c, F.lit("")) for c in ("text", "role"))
    address = F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)), 1, 16)
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.substring(text, 1, 32).alias("opening"),
        address.alias("ref"), F.octet_length(text).cast("long").alias("bytes"))
    order = ["conv_id", "turn", "role", "opening", "ref"]
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", F.spark_partition_id().alias("part"), "ref", "bytes")
    scanned = stored(sorted_rows.mapInArrow(scan, "conv_id long, part int, place long, product binary, ref binary, bytes long"), "turns")

    # At most two conversations per task continue in another one.
    parts = scanned.groupBy("conv_id", "part").agg(F.max("place").alias("n"), F.max_by("product", "place").alias("product"))
    split = parts.withColumn("parts", F.count("*").over(Window.partitionBy("conv_id"))).where("parts > 1")
    leads, last = [], None
    for row in split.orderBy("conv_id", "part").collect():
        if row["conv_id"] != last:
            last, count, lead = row["conv_id"], 0, np.array([[1, 1, 0, 0]], np.uint64)
        leads.append((last, row["part"], count, lead.tobytes()))
        count, lead = count + row["n"], joined(lead, np.frombuffer(row["product"], np.uint64).reshape(1, 4))
    starts = turns.sparkSession.createDataFrame(leads, "conv_id long, part int, earlier long, lead binary")
    return scanned.join(F.broadcast(starts), ["conv_id", "part"], "left").select(
        "conv_id", (F.col("place") + F.coalesce("earlier", F.lit(0))).alias("place"), "lead", "product", "ref", "bytes")


def rebuilt_beginnings(turns: DataFrame, base: Column, head: Column, longest_head: int) -> DataFrame:
    """A row for each beginning of each rebuilt conversation, the empty one included.

    Returns ``conv_id, depth, total`` (turns of the whole rebuilt conversation),
    ``node, node2`` (the fingerprint), ``above, above2`` (that of the beginning
    without the last turn), ``turn_ref`` and ``bytes`` (of the last turn's text).
    """
    products = turn_products(turns)
    heads = F.sort_array(F.collect_list(F.when(F.col("place") <= longest_head, F.struct("place", "lead", "product", "ref", "bytes"))))
    talks = stored(products.groupBy("conv_id").agg(F.max("place").alias("n"), heads.alias("own")), "talks")
    plans = talks.select("*", base.alias("base"), head.cast("long").alias("head")).join(
        talks.select(F.col("conv_id").alias("base"), F.col("own").alias("first")), "base", "left")
    taken = F.least("head", F.coalesce(F.size("first"), F.lit(0)))
    plans = stored(plans.select(
        "conv_id", "n", "head", taken.alias("taken"), (taken + F.greatest(F.col("n") - F.col("head"), F.lit(0))).alias("total"),
        F.slice("first", 1, taken.cast("int")).alias("first"),
        F.when(F.col("n") > F.col("head"), F.get("own", (F.col("head") - 1).cast("int"))).alias("skipped")), "plans")

    last = F.get("first", (F.col("taken") - 1).cast("int"))
    piece = "conv_id", "depth", "total", "head_lead", "head_product", "skip_lead", "skip_product", "lead", "product", "ref", "bytes"
    nothing = F.lit(None).cast("binary")
    own = join_spread(products, plans.where("n > head").select(
        "conv_id", "n", "head", "total", "taken", last["lead"].alias("head_lead"), last["product"].alias("head_product"),
        F.col("skipped.lead").alias("skip_lead"), F.col("skipped.product").alias("skip_product")), ["conv_id"], "n").where("place > head").withColumn(
        "depth", F.col("place") - F.col("head") + F.col("taken")).select(*piece)
    shared = plans.select("conv_id", "total", F.inline("first")).withColumnRenamed("place", "depth").select(
        *(F.col(c) if c in ("conv_id", "depth", "total", "lead", "product", "ref", "bytes") else nothing.alias(c) for c in piece))
    empty = plans.select("conv_id", F.lit(0).cast("long").alias("depth"), "total", *(nothing.alias(c) for c in piece[3:-1]), F.lit(0).cast("long").alias("bytes"))

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            head, skipped, lead, product = (_products(batch[c]) for c in ("head_product", "skip_product", "lead", "product"))
            head, skipped = joined(_products(batch["head_lead"]), head), joined(_products(batch["skip_lead"]), skipped)
            whole = joined(joined(head, inverse(skipped)), joined(lead, product))
            above = joined(whole, inverse(turn_maps(_refs(batch["ref"]))))
            keys = [pa.array(x[:, k].view(np.int64)) for x in (whole, above) for k in (2, 3)]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["depth"], batch["total"], *keys, batch["ref"], batch["bytes"]],
                                             ["conv_id", "depth", "total", *NODE, *ABOVE, "turn_ref", "bytes"])

    longs = ", ".join(f"{c} long" for c in ("conv_id", "depth", "total", *NODE, *ABOVE))
    return own.unionByName(shared).unionByName(empty).mapInArrow(combine, f"{longs}, turn_ref binary, bytes long")


def ends_digest(ends: DataFrame) -> DataFrame:
    """``node, node2, ends_sha256``: SHA-256 of each node's ``conv_id`` values in ascending order, joined by commas.

    The digest of one node has to be taken in order by one task, which reads
    strings that were sorted and joined in parallel and holds one at a time.
    """
    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ids = batch["conv_id"].to_numpy()
            begins = _runs(np.column_stack([batch[c].to_numpy() for c in NODE]))
            texts = [",".join(map(str, part.tolist())) for part in np.split(ids, begins[1:])]
            yield pa.RecordBatch.from_arrays([*(batch[c].take(pa.array(begins)) for c in (*NODE, "conv_id")), pa.array(texts)], [*NODE, "conv_id", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *node, ids in zip(*(batch[c].to_pylist() for c in (*NODE, "ids")), strict=True):
                if node == last:
                    state.update(b",")
                else:
                    if last:
                        done.append((*last, state.hexdigest()))
                    last, state = node, hashlib.sha256()
                state.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip((*NODE, "ends_sha256"), d, strict=True)) for d in done])
        if last:
            yield pa.RecordBatch.from_pylist([dict(zip((*NODE, "ends_sha256"), (*last, state.hexdigest()), strict=True))])

    order = [*NODE, "conv_id"]
    strings = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(join_ids, "node long, node2 long, conv_id long, ids string")
    return strings.repartition(*NODE).sortWithinPartitions(*order).select(*NODE, "ids").mapInArrow(digest, "node long, node2 long, ends_sha256 string")


def _sums_below(nodes: DataFrame, sums: list[str]) -> DataFrame:
    """``nodes`` with each column of ``sums`` summed over the nodes of the same ``conv_id`` from this depth down."""
    blocks = nodes.withColumn("block", F.floor(F.col("depth") / BLOCK))
    deeper = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    later = blocks.groupBy("conv_id", "block").agg(*(F.sum(c).alias(c) for c in sums)).select(
        "conv_id", "block", *(F.coalesce(F.sum(c).over(deeper), F.lit(0)).alias(f"later_{c}") for c in sums))
    inside = Window.partitionBy("conv_id", "block").orderBy(F.desc("depth"))
    return (blocks.withColumns({c: F.sum(c).over(inside) for c in sums}).join(later, ["conv_id", "block"])
            .select(*(c for c in nodes.columns if c not in sums), *((F.col(c) + F.col(f"later_{c}")).alias(c) for c in sums)))


def conversation_trie(turns: DataFrame, base: Column, head: Column, longest_head: int) -> DataFrame:
    """All nodes of the tree of beginnings of rebuilt conversations.

    Takes ``conv_id, turn, role, text``.  Each conversation is rebuilt from the
    first ``head`` turns of the conversation ``base`` (both computed from
    ``conv_id``; all its turns if fewer, none if it does not exist; ``head`` is
    at most ``longest_head``) and its own turns after its first ``head``.
    Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (bytes of turns
    that need not be stored again, over the whole subtree) and ``ends_sha256``
    (digest of the conversations that end here).

    Turns are ordered by ``turn``, null first; equal ones by role, the text's
    first 32 characters and a hash.  Null roles and texts are empty, repeated
    rows are turns of their own, and rows without a ``conv_id`` are left out.  An
    empty table has no nodes.

    Each node belongs to its smallest member.  The nodes of one conversation
    form a chain down to its end, so sums over a subtree are the rest of the
    chain plus the whole chains of all other members.
    """
    rows = stored(rebuilt_beginnings(turns, base, head, longest_head), "beginnings")
    check = F.xxhash64("turn_ref", *ABOVE, "depth")
    nodes = rows.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"), F.max("total").alias("longest"),
        F.min("bytes").alias("bytes"), *(F.min(c).alias(c) for c in ABOVE), F.min(check).alias("low"), F.max(check).alias("high"))
    equal = F.when(F.col("low") != F.col("high"), F.raise_error(F.lit("different turns have equal fingerprints")).cast("long")).otherwise(F.col("n_convs"))
    nodes = stored(nodes.select(*NODE, *ABOVE, "conv_id", "depth", equal.alias("n_convs"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"),
                                (F.col("longest") == F.col("depth")).cast("long").alias("leaves")), "nodes")

    chains = stored(nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"),
                                                 (F.min("depth") + F.count("*")).alias("size")), "chains")
    met = join_spread(rows.select("conv_id", "depth", *NODE), chains, ["conv_id"], "size").where("depth < top")
    children = nodes.where("depth > 0").select(*(F.col(a).alias(n) for a, n in zip(ABOVE, NODE, strict=True)), *(F.lit(x).alias(c) for c, x in (("children", 1), ("saved", 0), ("leaves", 0))))
    under = stored(met.select(*NODE, F.lit(0).alias("children"), "saved", "leaves").unionByName(children).groupBy(*NODE).agg(
        F.sum("children").alias("n_children"), F.sum("saved").alias("saved_under"), F.sum("leaves").alias("leaves_under")), "under")

    # Only the top of a chain hangs under a node of another conversation.
    owners = stored(nodes.join(under, NODE).where("n_children > 0").select(
        *(F.col(n).alias(a) for a, n in zip(ABOVE, NODE, strict=True)), F.col("conv_id").alias("parent_conv_id"), "n_children"), "owners")
    tops = nodes.join(chains.select("conv_id", F.col("top").alias("depth")), ["conv_id", "depth"]).where("depth > 0").select("conv_id", "depth", *ABOVE)
    parents = join_spread(tops, owners, ABOVE, "n_children").select("conv_id", "depth", "parent_conv_id")
    zero = F.lit(0)
    return (_sums_below(nodes.drop(*ABOVE), ["saved", "leaves"]).join(under, NODE, "left").join(parents, ["conv_id", "depth"], "left")
            .join(ends_digest(rows.where("depth = total")), NODE, "left").select(
                "conv_id", "depth", F.coalesce("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id"))).alias("parent_conv_id"), "n_convs",
                F.coalesce("n_children", zero).alias("n_children"), (F.col("leaves") + F.coalesce("leaves_under", zero)).alias("n_leaves"),
                (F.col("saved") + F.coalesce("saved_under", zero)).alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
