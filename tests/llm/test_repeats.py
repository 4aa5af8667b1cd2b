"""Cutting repeated passages, compared with a plain search through all earlier documents."""

import random
from contextlib import contextmanager

import numpy as np
import pytest

from strata.llm import repeats
from strata.llm.repeats import cut_repeats, surplus
from strata.llm.suffixes import suffix_order
from strata.session import scratch

SCHEMA = "doc_id long, text string, kept string, row long"


def expected(docs, length):
    """(id, bytes left, spans) of every document."""
    data = [((doc is None, doc or 0), (text or "").encode()) for doc, text, *_ in docs]
    rows = []
    for place, own in data:
        earlier = {t[i : i + length] for p, t in data if p < place for i in range(len(t) - length + 1)}
        gone = [False] * len(own)
        for i in range(len(own) - length + 1):
            if own[i : i + length] in earlier:
                gone[i : i + length] = [True] * length
        edges = [i for i in range(len(own) + 1) if (i > 0 and gone[i - 1]) != (i < len(own) and gone[i])]
        rows.append((None if place[0] else place[1], bytes(b for b, g in zip(own, gone) if not g), list(zip(edges[::2], edges[1::2]))))
    return rows


def made_up(rng, count):
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 6)))
    passages = [" ".join(word() for _ in range(n)) for n in (5, 12, 15, 30, 60)] + ["a" * 90, "ab" * 60]
    docs = []
    for i in range(count):
        parts = [rng.choice([rng.choice(passages), " ".join(word() for _ in range(8))]) for _ in range(rng.randint(0, 5))]
        docs.append((i, " ".join(parts), "clash", 1))
    return docs


@pytest.mark.parametrize("crowd", [4096, 2])
def test_repeats_equal_a_plain_search(spark, crowd):
    docs = made_up(random.Random(crowd), 120)
    docs += [(500, None, None, None), (501, "", None, None), (None, docs[5][1] + " no id", None, None)] + docs[:4] + [(3, docs[90][1], "", 0)]
    got = cut_repeats(spark.createDataFrame(docs, SCHEMA), crowd=crowd, rows_per_task=50)
    assert got.columns == ["doc_id", "kept", "repeats"]
    found = [(r["doc_id"], bytes(r["kept"]), [tuple(s) for s in r["repeats"]]) for r in got.collect()]
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(found, key=order) == sorted(expected(docs, 50), key=order)


def test_long_texts_and_empty_tables(spark):
    rng = random.Random(5)
    long = "".join(rng.choice("abcdefgh ") for _ in range(600_000))
    docs = spark.createDataFrame([(1, long, "", 0), (2, "start " + long[100:] + " end", "", 0)], SCHEMA)
    second = {r["doc_id"]: r for r in cut_repeats(docs).collect()}[2]
    assert [tuple(s) for s in second["repeats"]] == [(6, 6 + len(long) - 100)]
    assert bytes(second["kept"]) == b"start  end"
    assert cut_repeats(docs.limit(0)).count() == 0


def test_unique_texts_store_no_rows(spark, monkeypatch):
    """What shares nothing is shuffled once and isn't written beside that, which would double its disk."""
    rows = []

    @contextmanager
    def counting(session, name):
        with scratch(session, name) as keep:

            def counted(df, table):
                held = keep(df, table)
                rows.append(held.count())
                return held

            yield counted

    monkeypatch.setattr(repeats, "scratch", counting)
    rng = random.Random(7)
    docs = [(i, "".join(rng.choice("abcdefgh ") for _ in range(2000)), "", 0) for i in range(20)]
    assert cut_repeats(spark.createDataFrame(docs, SCHEMA)).where("size(repeats) = 0").count() == 20
    assert rows and sum(rows) == 0


def test_a_common_anchor_sends_two_runs():
    owner = np.array([0, 0, 0, 1, 1, 2, 2, 3])
    anchor = np.array([5, 7, 7, 5, 8, 5, 9, 5])
    assert surplus(owner, anchor).tolist() == [0, 0, 0, 1, 0, 2, 0, 0]
    assert surplus(owner[:0], anchor[:0]).tolist() == []


def test_suffixes_are_in_order():
    rng = np.random.default_rng(2)
    part = rng.integers(0, 256, 40_000).astype(np.uint8)
    data = np.concatenate([part, np.full(300, 7, dtype=np.uint8), part[:500], part[20:400], np.zeros(100, dtype=np.uint8)])
    starts = rng.permutation(len(data) - 49)
    order, new = suffix_order(data, starts, 50)
    text = data.tobytes()
    keys = [text[s : s + 50] for s in order]
    assert sorted(order) == sorted(starts) and keys == sorted(keys)
    assert new.tolist() == [True] + [a != b for a, b in zip(keys, keys[1:])]
