"""Documents that answer a question best, from an inverted index with BM25 ranking."""

from __future__ import annotations

import sys
import unicodedata
from math import ceil

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.documents import CHUNK_FRAME, DEFAULT_MAX_CHARS, fitting, join_chunks
from strata.session import stored

# Executors may not have this package installed: ship its helpers with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# How soon repeats of a term stop counting, and how much long documents are marked down.
SATURATION, LENGTH_SHARE = 1.2, 0.75
#: Terms of documents, and questions, that one task compares.
POSTINGS_AT_ONCE = 500_000
QUESTIONS_AT_ONCE = 20_000


def _accented_letters() -> dict[str, str]:
    """Latin, Greek and Cyrillic letters that Unicode takes apart into a letter and accents."""
    parts = {chr(c): unicodedata.normalize("NFD", chr(c)) for c in range(0xC0, 0x2000)}
    return {c: p[0] for c, p in parts.items() if len(p) > 1 and all("\u0300" <= mark <= "\u036f" for mark in p[1:])}


def terms(text: Column) -> Column:
    """The runs of letters and digits of ``text`` in order, without accents and in lower case; none for null."""
    letters = _accented_letters()
    bare = F.translate(F.regexp_replace(text, "[\u0300-\u036f]", ""), "".join(letters), "".join(letters.values()))
    found = F.regexp_extract_all(F.lower(F.upper(bare)), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.coalesce(found, F.array().cast("array<string>"))


def term_index(documents: DataFrame) -> DataFrame:
    """How much each term says about each document: ``(term, document, weight)``.

    ``documents`` holds ``(document, text, terms)``, with the number of terms.  A weight is the term's BM25
    score in the document.
    """
    total = documents.agg(F.count(F.lit(1)).alias("documents"), F.avg("terms").alias("terms")).first()
    held = documents.select("document", "terms", F.explode(terms(F.col("text"))).alias("term"))
    postings = stored(held.groupBy("term", "document").agg(F.count(F.lit(1)).alias("uses"), F.max("terms").alias("terms")), "postings")
    holders = postings.groupBy("term").agg(F.count(F.lit(1)).alias("holders"))
    n, uses = F.col("holders"), F.col("uses")
    rarity = F.log(1 + (total["documents"] - n + 0.5) / (n + 0.5))
    size = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("terms") / F.lit(total["terms"] or 1.0)
    weight = rarity * (SATURATION + 1) * uses / (uses + SATURATION * size)
    return postings.join(holders, "term").select("term", "document", weight.alias("weight"))


def leading(scores: np.ndarray, sizes: np.ndarray, max_chars: int) -> np.ndarray:
    """Places of the best ``scores`` above 0, equal ones in order, whose chunks begin within ``max_chars``."""
    count = 64
    while True:
        least = np.partition(scores, -count)[-count] if count < len(scores) else 0
        best = np.flatnonzero((scores >= least) & (scores > 0))
        best = best[np.argsort(-scores[best], kind="stable")]
        before = np.cumsum(sizes[best]) - sizes[best]
        if least <= 0 or before[-1] > max_chars:
            return best[before <= max_chars]
        count *= 8


def best_documents(questions: pd.DataFrame, documents: pd.DataFrame, max_chars: int) -> pd.DataFrame:
    """The ``leading`` of some ``documents`` for each of some ``questions``, as ``(asked, document, score)``."""
    found = [(np.zeros(0, dtype=np.int64),) * 2 + (np.zeros(0),)]
    if len(questions) and len(documents):
        documents = documents.sort_values(["key", "document"], na_position="first")
        names, sizes = documents["document"].to_numpy(), documents["size"].to_numpy()
        term, weight = np.concatenate(documents["terms"].to_numpy()), np.concatenate(documents["weights"].to_numpy())
        order = np.argsort(term, kind="stable")
        holder, weight = np.repeat(np.arange(len(names)), documents["terms"].map(len))[order], weight[order]
        numbers, first = np.unique(term[order], return_index=True)
        held = {n: slice(a, b) for n, a, b in zip(numbers.tolist(), first, np.append(first[1:], len(order)))}
        for asked, wanted in zip(questions["asked"], questions["terms"]):
            if shared := [held[n] for n in wanted.tolist() if n in held]:
                holders, weights = (np.concatenate([values[s] for s in shared]) for values in (holder, weight))
                scores = np.round(np.bincount(holders, weights, len(names)), 6)
                best = leading(scores, sizes, max_chars)
                found.append((np.full(len(best), asked), names[best], scores[best]))
    return pd.DataFrame(dict(zip(("asked", "document", "score"), map(np.concatenate, zip(*found)))))


def rank_documents(questions: DataFrame, documents: DataFrame, index: DataFrame, max_chars: int) -> DataFrame:
    """``(asked, document, score)`` of the documents that may fit into the context of each question of ``(asked, question)``.

    ``documents`` holds ``(document, key, _len)``.  A term repeated in a question counts once.  Groups of
    questions meet groups of documents, and only the best of each group that fill a context go on: whatever
    is used among all documents is used among those of its group too.  So the scores of all pairs are never moved.
    """
    asked = stored(questions.select("asked", F.explode(F.array_distinct(terms(F.col("question")))).alias("term")), "asked-terms")
    numbers = stored(asked.select("term").distinct().withColumn("number", F.monotonically_increasing_id()), "term-numbers")
    wanted = asked.join(numbers, "term").groupBy("asked").agg(F.sort_array(F.collect_list("number")).alias("terms"))
    said = index.join(numbers, "term").groupBy("document").agg(F.collect_list(F.struct("number", "weight")).alias("said"))
    size = F.coalesce(F.col("_len") + 1, F.lit(0)).cast("long").alias("size")
    held = said.join(documents, "document").select("document", "key", size, F.col("said.number").alias("terms"), F.col("said.weight").alias("weights"))
    held = stored(held, "asked-documents")
    blocks = ceil((held.agg(F.sum(F.size("terms"))).first()[0] or 1) / POSTINGS_AT_ONCE)
    groups = ceil((questions.count() or 1) / QUESTIONS_AT_ONCE)

    def dealt(rows: DataFrame, id_col: str, own: str, parts: int, other: str, others: int) -> DataFrame:
        each = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        return rows.select("*", F.pmod(F.xxhash64(id_col), F.lit(parts)).cast("int").alias(own), each)

    def best(some: pd.DataFrame, among: pd.DataFrame) -> pd.DataFrame:
        return best_documents(some, among, max_chars)

    left = dealt(wanted, "asked", "group", groups, "block", blocks).groupBy("group", "block")
    right = dealt(held, "document", "block", blocks, "group", groups).groupBy("group", "block")
    return left.cogroup(right).applyInPandas(best, "asked long, document long, score double")


def question_contexts(questions: DataFrame, texts: DataFrame, max_chars: int = DEFAULT_MAX_CHARS) -> DataFrame:
    """The best documents for each of ``questions`` packed into one context: ``(request_id, files, context)``.

    ``questions`` holds ``(request_id, question)`` and ``texts`` ``(key, text)``.  Documents come by falling score, equal ones by key,
    until ``max_chars`` are full.  Those without any term are left out; rows that share a key count as documents of their own.  A
    question that matches nothing, or is null, gets no files and an empty context.  Repeated questions are ranked once.
    """
    documents = texts.select("key", "text", F.size(terms(F.col("text"))).alias("terms")).where("terms > 0")
    documents = stored(documents.withColumn("document", F.monotonically_increasing_id()), "documents")
    distinct = stored(questions.select("question").distinct().withColumn("asked", F.monotonically_increasing_id()), "questions")
    sizes = documents.select("document", "key", (F.length("key") + F.length("text") + CHUNK_FRAME).alias("_len"))
    scores = rank_documents(distinct, sizes, term_index(documents), max_chars)
    used = fitting(scores.join(sizes, "document"), "asked", [F.desc("score"), F.col("key"), F.col("document")], max_chars)
    # No context shows more of a text than this.
    openings = documents.select("document", F.substring("text", 1, max_chars).alias("text"))
    packed = join_chunks(used.join(openings, "document"), "asked", max_chars)
    answered = distinct.join(packed, "asked", "left")
    return questions.join(answered, questions["question"].eqNullSafe(answered["question"]), "left").select(
        "request_id",
        F.coalesce("files", F.array().cast("array<string>")).alias("files"),
        F.coalesce("context", F.lit("")).alias("context"),
    )
