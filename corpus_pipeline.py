"""From raw documents to training sequences: one stage after another, each on all that the one before kept.

Every stage but the last returns the columns of ``documents``; its result is
written to the shared scratch folder and read back as the next stage's input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.decontamination import contaminated
from tillwise.llm.near_duplicates import near_duplicate_classes
from tillwise.llm.packing import pack_documents
from tillwise.llm.quality import labelled_sample, learn_quality, score_quality
from tillwise.llm.queries import held_out, tokenizer_definition
from tillwise.llm.storage import filter_by_keys, row_key, stored
from tillwise.llm.surrogates import replace_personal_data
from tillwise.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model does not hold for bad: a score of 0.5 or more."""
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    scored = score_quality(docs, learn_quality(labelled_sample(docs, labels)), threshold=0.5)
    return scored.where("predicted = 1").select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near-duplicates: the one with the smallest ``doc_id``."""
    found = near_duplicate_classes(docs).groupBy("row_key").agg(F.bool_or(F.col("row_key") != F.col("class_key")).alias("copy"), F.count("*").alias("n"))
    several = stored(found.where("copy OR n > 1"), "copies")
    keyed = docs.withColumn("row_key", row_key())
    repeated = filter_by_keys(keyed, several.where("NOT copy"), "row_key", keep=True).dropDuplicates(["row_key"])
    return filter_by_keys(keyed, several, "row_key", keep=False).unionByName(repeated).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, not even one with other numbers, names or units."""
    leaks = stored(contaminated(docs, read_table(spark, data_dir, "benchmark")).select("row_key").distinct(), "leaks")
    return filter_by_keys(docs.withColumn("row_key", row_key()), leaks, "row_key", keep=False).select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with personal data and secrets replaced; ``n_chars`` follows the new text."""
    hidden = replace_personal_data(docs, key="corpus")
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents as pieces of 4,096-token sequences."""
    return pack_documents(docs, tokenizer_definition(), end_id=2)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
