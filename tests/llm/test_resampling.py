"""Resampling towards a target collection, compared with plain Python on small made-up texts."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from strata.llm.resampling import feature_crcs, resample

SCHEMA = "doc_id long, text string, value string"


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def features(text, most):
    found = words(text)
    return [" ".join(found[i : i + n]) for n in range(1, most + 1) for i in range(len(found) - n + 1)]


def expected(docs, target, percent, min_words, most, buckets, seed):
    bucket = lambda feature: zlib.crc32(feature.encode()) % buckets
    held = [[bucket(f) for f in features(text, most)] for _, text, _ in docs]
    wanted = [bucket(f) for _, text, _ in target for f in features(text, most)]
    source = [b for places in held for b in places]
    gain = {
        b: math.floor(1000 * math.log((wanted.count(b) + 1) * (len(source) + buckets) / ((source.count(b) + 1) * (len(wanted) + buckets))))
        for b in set(source)
    }
    rows = []
    for (doc, text, _), places in zip(docs, held):
        weight = sum(gain[b] for b in places) // len(places) if places else 0
        h = int(hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        rows.append([doc, len(places), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), len(words(text))])
    wide = sorted((-r[3], r[0] is not None, r[0] or 0) for r in rows if r[4] >= min_words)
    drawn = wide[: len(wide) * percent // 100]
    return rows, [(-score, doc if named else None) for score, named, doc in drawn]


def made_up(rng, count):
    pick = lambda: " ".join(rng.choice(["One", "two", "drei", "cinq5", "été", "x-y", "Ω", "seven"]) for _ in range(rng.randint(0, 40)))
    return [(i, pick(), "v") for i in range(count)]


@pytest.mark.parametrize("most", [1, 2])
def test_draw_equals_plain_python(spark, most):
    rng = random.Random(most)
    docs = made_up(rng, 300) + [(1000, None, "v"), (1001, "", "v"), (None, "no id " * 20, "v"), (1002, "w " * 5000, None)]
    target = [(1, "seven drei seven", "a"), (2, None, None), (3, "été Ω", "a")]
    settings = dict(percent=25, min_words=10, most_words=most, buckets=50, seed=7)
    rows, drawn = expected(docs, target, 25, 10, most, 50, 7)
    got = resample(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(target, SCHEMA), **settings).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(([r["doc_id"], r["n_features"], r["weight"], r["score"]] for r in got), key=key) == sorted((r[:4] for r in rows), key=key)
    ranks = sorted((r["rank"], r["score"], r["doc_id"]) for r in got if r["rank"] is not None)
    assert [r[0] for r in ranks] == list(range(1, len(drawn) + 1))
    assert [r[1:] for r in ranks] == drawn


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame(made_up(random.Random(1), 30), SCHEMA)
    assert resample(none, some).count() == 0
    assert resample(some, none).count() == 30


def test_repeated_rows_are_drawn_one_by_one(spark):
    docs = spark.createDataFrame([(1, "a b c", "v")] * 40 + [(2, "a b c", "v")] * 10, SCHEMA)
    ranks = sorted(r["rank"] for r in resample(docs, docs, percent=50, min_words=1).collect() if r["rank"])
    assert ranks == list(range(1, 26))


def test_crcs_of_any_length():
    parts = [b"", b"a", b"123456789", "été".encode(), b"x" * 300, b"b"]
    assert np.array_equal(feature_crcs(parts), [zlib.crc32(p) for p in parts])
    assert len(feature_crcs([])) == 0
