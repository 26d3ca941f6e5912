"""Packing, sharding, fixity and vector search: exact round trips and brute force on small tables."""

import json
import zlib

import numpy as np
from pyspark.sql import functions as F

from tillwise.llm.fixity import damaged_records
from tillwise.llm.packing import id_type, pack_documents
from tillwise.llm.sharding import shard_groups
from tillwise.llm.vector_search import nearest

#: A tokenizer of three words, made up for the test.
TOKENIZER = json.dumps({"version": "1.0", "added_tokens": [], "normalizer": {"type": "Lowercase"}, "pre_tokenizer": {"type": "WhitespaceSplit"},
                        "model": {"type": "WordLevel", "vocab": {"?": 0, "a": 1, "b": 3}, "unk_token": "?"}})


def test_pieces_cover_every_token_once_and_fill_sequences(spark):
    texts = [None, "", "a b a", *(" ".join("ab"[(i * j) % 2] for j in range(i * 7 % 300)) for i in range(200))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = pack_documents(docs, TOKENIZER, end_id=2, length=128, classes=16).collect()
    ids = {i: np.array([{"a": 1, "b": 3}[w] for w in (t or "").split()] + [2], "<u4") for i, t in enumerate(texts)}
    place, fill = dict.fromkeys(ids, 0), {}
    for r in sorted(got, key=lambda r: (r.doc_id, r.start)):
        assert (r.start, r.doc_tokens) == (place[r.doc_id], len(ids[r.doc_id]))
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        place[r.doc_id] += r.length
    assert place == {i: len(x) for i, x in ids.items()}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill.get(r.sequence_id, 0)
        fill[r.sequence_id] = r.offset + r.length
    assert sorted(fill.values())[1:] == [128] * (len(fill) - 1)
    assert pack_documents(docs.limit(0), TOKENIZER, end_id=2).count() == 0


def test_large_vocabularies_give_the_same_pieces(spark):
    docs = spark.createDataFrame([(1, "a b a"), (2, None)], "doc_id long, text string")
    wide = json.loads(TOKENIZER)
    wide["model"]["vocab"]["c"] = 70_000
    assert [id_type(x, 2) for x in (TOKENIZER, json.dumps(wide))] == ["<u2", "<u4"]
    both = [sorted(tuple(r) for r in pack_documents(docs, x, end_id=2, length=128, classes=16).collect()) for x in (TOKENIZER, json.dumps(wide))]
    assert both[0] == both[1]


def test_groups_stay_whole_and_shards_are_even(spark):
    rows = spark.range(3000).select("id", (F.col("id") % 700).alias("part"), (F.col("id") % 700 + 1).alias("size"))
    got = shard_groups(rows, F.col("part"), F.col("size"), 8).toPandas()
    assert len(got) == 3000 and (got.groupby("part").shard.nunique() == 1).all()
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() <= 1.02 * sizes.mean()
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard").slot)


def test_audit_names_every_damaged_record(spark):
    rows = [(a, i * 700, bytes([i % 251]) * 9) for a in (1, 2, None) for i in range(400)]
    schema = "archive int, offset long, payload binary"
    damage = {(1, 700): "changed", (2, 70000): "missing", (None, 1400): "changed", (2, 5): "added"}
    other = [(a, o, b"x" if damage.get((a, o)) == "changed" else p) for a, o, p in rows if damage.get((a, o)) != "missing"] + [(2, 5, b"new")]
    left, right = spark.createDataFrame(rows, schema), spark.createDataFrame(other, schema)
    got = damaged_records(left, right, leaf_bytes=4000, fanout=4).collect()
    assert {(r.archive, r.offset): r.state for r in got} == damage
    assert damaged_records(left, left).count() == 0
    assert damaged_records(left.limit(0), left.limit(0)).count() == 0


def test_audit_sees_a_changed_copy_at_a_shared_offset(spark):
    sides = [spark.createDataFrame([(1, 0, x) for x in rows], "archive int, offset long, payload string") for rows in ("aab", "abb", "baa")]
    assert [r.state for r in damaged_records(sides[0], sides[1]).collect()] == ["changed"]
    assert damaged_records(sides[0], sides[2]).count() == 0


def test_nearest_vectors_reach_nine_tenths_of_brute_force(spark):
    vectors = np.random.default_rng(3).normal(size=(2000, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest(table, table.where("vec_id % 50 = 0")).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosine = unit @ unit.T
    np.fill_diagonal(cosine, -2)
    hits = sum(len(set(np.argsort(-cosine[q])[:5]) & set(g.vec_id)) for q, g in got.groupby("query_id"))
    assert got.query_id.nunique() == 40 and len(got) == 200 and hits >= 0.9 * 200
