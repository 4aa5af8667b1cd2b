"""The filter audit, compared with filters that really run one after another."""

import random
from itertools import permutations

from pyspark.sql import functions as F

from strata.llm.audit import audit_filters, repetitive, short, shouting

SCHEMA = "doc_id long, text string, source string, part string, fails int"


def filters():
    text = F.col("text")
    return {"A": short(text, 4), "B": repetitive(text, 50), "C": shouting(text, 20)}


def expected(docs, quality, toxic):
    def fails(name, doc, text):
        words = text.split()
        if name == "A":
            return len(words) < 4
        if name == "B":
            return 100 * len(set(words)) < 50 * len(words)
        if name == "C":
            return 100 * sum("A" <= c <= "Z" for c in text) > 20 * len(text)
        place = lambda d: (d is None, d or 0)
        return any((t or "") == text and place(d) < place(doc) for d, t, *_ in docs)

    rows = {}
    for part in {d[2] or "" for d in docs}:
        own = [(d, {n for n in "ABCE" if fails(n, d, t or "")}) for d, t, s, *_ in docs if (s or "") == part]
        removed_by = dict.fromkeys("ABCE", 0)
        for order in permutations("ABCE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [d for d, bad in left if name in bad]
                left = [(d, bad) for d, bad in left if name not in bad]
                removed_by[name] += len(gone)
                rows[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in bad for _, bad in own) - len(gone), sum(bad == {name} for _, bad in own),
                    sum(d in quality for d in gone), sum(d in toxic for d in gone), name,
                ]
        for key in [k for k in rows if k[0] == part]:
            rows[key][-1] = removed_by[rows[key][-1]]
    return {k: tuple(v) for k, v in rows.items()}


def test_audit_equals_running_the_filters(spark):
    rng = random.Random(3)
    text = lambda: " ".join(rng.choice(["a", "bb", "CC", "dd", "Ee"]) for _ in range(rng.randint(0, 7)))
    docs = [(i, text(), rng.choice(["x", "y", None]), "clash", 1) for i in range(200)]
    docs += [(500, None, "x", None, None), (501, "", "", None, None), (None, "a bb", "y", None, None), (7, "a new text for a repeated id", "x", None, None)]
    docs += docs[:3]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 300, 2)]
    got = audit_filters(
        spark.createDataFrame(docs, SCHEMA), filters(), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), copies="E"
    )
    found = {tuple(r[:3]): tuple(r[3:]) for r in got.collect()}
    assert found == expected(docs, {d for d, q, _ in labels if q == 1}, {d for d, _, t in labels if t == 1})


def test_audit_without_copies_or_rows(spark):
    docs = spark.createDataFrame([(1, "A", "x", None, None)] * 3, SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = audit_filters(docs, filters(), labels).collect()
    assert len(rows) == 18 and {r["kept"] for r in rows if r["step"] == 3} == {0}
    assert audit_filters(docs.limit(0), filters(), labels, copies="E").count() == 0
