"""Stages of the corpus pipeline on small made-up documents, odd ones included."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from strata.llm.quality import select_documents
from strata.session import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, f"word{i} " * (20 + i % 7) + f"tail{i * i}", "en", "abc"[i % 3], None) for i in range(300)]
    odd = [(None, "no id but a text", None, None, None), (400, None, None, "a", 0), (401, "", "", "", 0)]
    return spark.createDataFrame(rows + odd + rows[:5] + [(7, "the same id with another text", "en", "a", 1)], SCHEMA)


def test_mixing_takes_each_use_once(spark, docs):
    mixed = pipeline.mix_in_training_order(spark, docs, "")
    assert mixed.columns == docs.columns
    held = Counter(map(tuple, docs.collect()))
    taken = Counter(map(tuple, mixed.collect()))
    assert set(taken) <= set(held)
    assert all(taken[row] <= 3 * held[row] for row in taken)
    assert any(row[0] is None for row in taken)
    words = lambda rows, source: sum(n * len(r[1].split()) for r, n in rows.items() if r[1] and r[3] == source)
    total = sum(n * len(r[1].split()) for r, n in held.items() if r[1])
    # the null and the empty source are small, so they are used three times in full
    left = total - 3 * 5
    assert words(taken, "a") + words(taken, "b") + words(taken, "c") == pytest.approx(left, rel=0.05)


def test_sharding_and_copies_keep_odd_rows(spark, docs):
    kept = pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns and kept.where("doc_id is null").count() == 1
    sharded = pipeline.shard_for_training(spark, docs, "")
    assert sharded.count() == docs.count()
    assert sharded.agg(F.min("shard"), F.max("shard")).first() == (0, pipeline.SHARDS - 1)


def test_shards_keep_the_training_order(spark, docs):
    mixed = stored(pipeline.mix_in_training_order(spark, docs.where("doc_id < 300").dropDuplicates(["doc_id"]), ""))
    written = mixed.select("doc_id", "_metadata.file_path", "_metadata.row_index").orderBy("file_path", "row_index")
    order = [r["doc_id"] for r in written.collect()]
    shards = {}
    for row in pipeline.shard_for_training(spark, mixed, "").orderBy("shard", "slot").collect():
        shards.setdefault(row["shard"], []).append(row["doc_id"])
    assert sum(map(len, shards.values())) == len(order)
    for ids in shards.values():
        assert ids == [i for i in order if i in set(ids)]


def test_all_documents_stay_without_ratings(spark, docs):
    for ratings in ([], [(999999, 2)]):
        assert select_documents(docs, spark.createDataFrame(ratings, "doc_id long, grade int")).count() == docs.count()


def test_stages_take_empty_tables(spark, docs):
    for stage in (pipeline.keep_one_of_each_group, pipeline.mix_in_training_order, pipeline.shard_for_training):
        assert stage(spark, docs.limit(0), "").count() == 0
