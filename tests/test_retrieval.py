"""Question contexts against a plain BM25 ranking in Python."""

import re
import unicodedata
from collections import Counter
from math import log

import numpy as np
import pytest

from strata.operators import retrieval

TEXTS = [
    ("b/rates", "Tarifa padrão: a tarifa é única. TARIFA!"),
    ("a/rates", "Tarifa padrão: a tarifa é única. TARIFA!"),
    ("a/zones", "Zonas de Nova York, zona 132 é o aeroporto JFK"),
    ("a/long", "corrida " * 300 + "aeroporto"),
    ("a/marks", "-- ... !!"),
    ("a/empty", ""),
    ("a/null", None),
    ("a/same", "pagamento em dinheiro"),
    ("a/same", "pagamento com cartão e dinheiro"),
]
QUESTIONS = [
    (1, "Qual é a tarifa PADRAO?"), (2, "aeroporto 132"), (3, "nothing matches this"), (4, "?!"), (5, None), (6, "aeroporto 132"),
    (7, "dinheiro, dinheiro e cartao"), (8, "corrida tarifa aeroporto"),
]


def plain_terms(text):
    letters = [c for c in unicodedata.normalize("NFD", text or "") if not unicodedata.combining(c)]
    return re.findall(r"[^\W_]+", "".join(letters).lower())


def plain_context(question, texts, max_chars):
    held = [(key, text, Counter(plain_terms(text))) for key, text in texts if plain_terms(text)]
    mean = sum(terms.total() for *_, terms in held) / len(held)
    ranked = []
    for place, (key, text, terms) in enumerate(held):
        score = 0.0
        for term in set(plain_terms(question)) & set(terms):
            n, f = sum(term in other for *_, other in held), terms[term]
            score += log(1 + (len(held) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * terms.total() / mean))
        if round(score, 6) > 0:
            ranked.append((-round(score, 6), key, place, text))
    files, chunks, before = [], [], 0
    for _, key, _, text in sorted(ranked):
        if before <= max_chars:
            files.append(key)
            chunks.append(f"\n[ARQUIVO: {key}]\n{text}\n")
            before += len(chunks[-1]) + 1
    return files, "\n".join(chunks)[:max_chars]


@pytest.mark.parametrize(("max_chars", "at_once"), [(16000, 100_000), (70, 1)])
def test_contexts_equal_plain_ranking(spark, monkeypatch, max_chars, at_once):
    monkeypatch.setattr(retrieval, "POSTINGS_AT_ONCE", at_once)
    questions = spark.createDataFrame(QUESTIONS, "request_id long, question string")
    texts = spark.createDataFrame(TEXTS, "key string, text string").coalesce(1)
    found = retrieval.question_contexts(questions, texts, max_chars).collect()
    assert {r["request_id"]: (r["files"], r["context"]) for r in found} == {i: plain_context(q, TEXTS, max_chars) for i, q in QUESTIONS}
    assert len(found) == len(QUESTIONS)


def test_only_documents_that_may_fit_are_ranked(spark):
    """All 400 documents match all 50 questions, but only a few fill each context."""
    texts = spark.range(400).selectExpr("id AS document", "concat('k', id) AS key", "concat('tarifa ', repeat('x ', 40 + id % 7)) AS text")
    documents = texts.selectExpr("*", "41 + document % 7 AS terms", "length(key) + length(text) + 14 AS _len")
    questions = spark.range(50).selectExpr("id AS asked", "concat('tarifa ', id) AS question")
    ranked = retrieval.rank_documents(questions, documents, retrieval.term_index(documents), 1000).groupBy("asked").count().collect()
    assert len(ranked) == 50 and max(r["count"] for r in ranked) <= 11


def test_many_equal_scores_are_taken_in_order():
    scores, sizes = np.array([1.0] * 500 + [2.0, 0.0]), np.full(502, 10)
    assert retrieval.leading(scores, sizes, 2000).tolist() == [500, *range(200)]
    assert retrieval.leading(scores, sizes, 10**6).tolist() == [500, *range(500)]


def test_without_documents_or_questions(spark):
    questions = spark.createDataFrame(QUESTIONS[:1], "request_id long, question string")
    texts = spark.createDataFrame(TEXTS, "key string, text string")
    assert retrieval.question_contexts(questions, texts.limit(0)).collect() == [(1, [], "")]
    assert retrieval.question_contexts(questions.limit(0), texts).collect() == []
