"""From raw documents to training shards: select, drop copies and leaks, mix, shard.

Run it as ``run(spark, root)``, where ``root`` holds the tables documents, labels and benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontamination import drop_leaks
from strata.llm.mixing import mix_sources
from strata.llm.quality import select_documents
from strata.llm.queries import CURRICULUM, ROW_BYTES, SHARDS, read_ratings
from strata.llm.sharding import number_as_written, shard_by_bytes
from strata.llm.simhash import drop_near_duplicates
from strata.llm.words import word_count
from strata.session import read_table, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the classifier doesn't expect to be both well written and harmless."""
    return select_documents(docs, read_ratings(spark, root)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop near copies: of each SimHash group, the document with the smallest id stays."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_leaks(docs, read_table(spark, root, "benchmark"))


def mix_in_training_order(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and leave out documents to meet the sources' weights, sorted by training position."""
    rows = docs.select(F.struct("*").alias("document"))
    size = word_count(F.col("document.text"))
    mixed = mix_sources(rows, size, CURRICULUM, max_passes=3, id_col="document.doc_id", source_col="document.source")
    uses = mixed.select("document", F.explode("mix.positions").alias("position"))
    return uses.orderBy("position").select("document.*")


def shard_for_training(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Deal the documents to shards of equal bytes; the slots of each keep the order of ``docs``."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES
    return shard_by_bytes(number_as_written(docs, "_order"), SHARDS, size, order_col="_order").drop("_order")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_in_training_order),
    ("sharding", shard_for_training),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents; each writes its result for the next to read."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
