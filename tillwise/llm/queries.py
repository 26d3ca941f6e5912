"""One function per corpus job: takes the session and the folder of ``<table>.parquet``, returns its result."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.conversation_trie import conversation_trie
from tillwise.llm.decontamination import contaminated
from tillwise.llm.language_id import identify_languages, learn_languages
from tillwise.llm.lexical_search import best_documents
from tillwise.llm.main_text import main_text
from tillwise.llm.near_duplicates import near_duplicate_classes
from tillwise.llm.packing import pack_documents
from tillwise.llm.quality import labelled_sample, learn_quality, score_quality
from tillwise.llm.sharding import shard_groups
from tillwise.llm.simhash_groups import simhash_components
from tillwise.llm.surrogates import replace_personal_data
from tillwise.llm.vector_search import nearest
from tillwise.sources.tables import read_table


def held_out() -> Column:
    """True for the quarter of documents whose labels no model may learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the texts that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_languages(docs.where(~held_out()))
    return (identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes; documents of equal text share a shard."""
    docs = read_table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    return shard_groups(sized, F.col("text_hash"), F.col("size"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    model = learn_quality(labelled_sample(docs, labels))
    return (score_quality(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "score", "predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors, by cosine, to each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of 4,096-token sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_definition(), end_id=2)


def tokenizer_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Text of a tokenizer's file in ``folder`` (default: the environment's ``TOKENIZER_DIR``)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data and secrets replaced by surrogates."""
    return replace_personal_data(read_table(spark, data_dir, "documents"), key="corpus")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text(read_table(spark, data_dir, "pages"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicates of every document, and how many documents it is linked to."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents")).select("doc_id", "class_id", "links")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, be it with other numbers, names or units."""
    docs, benchmark = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    return contaminated(docs, benchmark).drop("row_key")


def shared_conversation_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree of shared beginnings of conversations, each rebuilt on the first of its group of five.

    How many turns it takes from that one, up to eight, follows from its ``conv_id``.
    """
    base = F.col("conv_id") - F.pmod("conv_id", F.lit(5))
    return conversation_trie(read_table(spark, data_dir, "conversations"), base, F.crc32(F.col("conv_id").cast("string")) % 9, longest_head=8)


def simhash_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, and the group that fingerprints up to two bits apart join it to."""
    return simhash_components(read_table(spark, data_dir, "documents"))


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best by their words."""
    docs, benchmark = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    return best_documents(docs, benchmark, k=20)
