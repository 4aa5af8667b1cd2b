"""A quality classifier for documents: ordinal regression on graded ratings."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import MIX, word_hashes
from strata.session import stored

FEATURE_BITS = 26
STEPS = 200
STEP, SHRINK = 0.3, 1e-3
RARE = 5
SMOOTH = 2
#: Lengths of word beginnings, in bytes.
BEGINNINGS = (4, 6)


def features(text: str | None) -> np.ndarray:
    """Hashed features that a text has: its distinct words and word beginnings, and how it is written.

    The latter are the shares of each ASCII mark, of capitals and digits, of words that repeat
    the one before and of distinct words, each as a power of two.
    """
    words = word_hashes(text)
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    counts = np.bincount(data, minlength=256)[:128].astype(float)
    capitals, digits = counts[65:91].sum(), counts[48:58].sum()
    counts[48:58] = counts[65:91] = counts[97:123] = 0
    distinct = np.unique(words)
    repeated = np.count_nonzero(words[1:] == words[:-1])
    shares = np.concatenate([counts, [capitals, digits]]) / max(1, len(data))
    shares = np.concatenate([shares, [repeated / max(1, len(words)), len(distinct) / max(1, len(words))]])
    level = np.floor(np.log2(shares * 1000 + 1)).astype(np.uint64)
    style = np.arange(len(shares), dtype=np.uint64) * np.uint64(64) + level
    beginnings = [np.unique(word_hashes(text, first)) ^ np.uint64(first) for first in BEGINNINGS]
    hashed = np.concatenate([distinct, *beginnings, (style[level > 0] + np.uint64(1)) * MIX])
    return np.unique(hashed >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _above(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """The probability that each score's grade lies above each threshold."""
    return 1 / (1 + np.exp(np.clip(thresholds[None, :] - scores[:, None], -500, 500)))


@dataclass(frozen=True)
class GradeModel:
    """One weight per known feature, shared by all grades, and rising thresholds between them."""

    known: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    rated: int

    def tails(self, texts: pd.Series) -> np.ndarray:
        """For each text, the probabilities that its grade is at least 1, 2, ..."""
        scores = np.zeros(len(texts))
        for i, text in enumerate(texts):
            found = features(text)
            at = np.searchsorted(self.known, found)
            at[at == len(self.known)] = 0
            scores[i] = self.weights[at][self.known[at] == found].sum() if len(self.known) else 0.0
        return _above(scores, self.thresholds)


def fit_grades(found: list[np.ndarray], grades: np.ndarray, levels: int) -> GradeModel:
    """Fit weights and thresholds by gradient steps on the cumulative-link likelihood.

    Features of fewer than ``RARE`` texts are left out, and each is scaled by how unevenly it is
    spread between the best grade and the others: few words tell, and a long text has many that
    don't.  Thresholds are kept in order by
    learning the logarithm of their gaps.
    """
    lengths = np.array([len(f) for f in found], dtype=np.int64)
    flat = np.concatenate(found) if len(found) else np.zeros(0, dtype=np.int64)
    known, place, number = np.unique(flat, return_inverse=True, return_counts=True)
    often = number >= RARE
    rows = np.repeat(np.arange(len(found)), lengths)[often[place]]
    place = (np.cumsum(often) - 1)[place[often[place]]]
    known = known[often]
    shares = np.array([(np.count_nonzero(grades >= k) + 1) / (len(grades) + 2) for k in range(1, levels)])
    start = -np.log(shares / (1 - shares))
    lowest, gaps = start[0], np.log(np.maximum(np.diff(start), 0.1))
    weights = np.zeros(len(known))
    best = grades == levels - 1
    with_best = np.bincount(place[best[rows]], minlength=len(known))
    without = np.bincount(place[~best[rows]], minlength=len(known))
    ratio = np.log((without + SMOOTH) / (np.count_nonzero(~best) + SMOOTH)) - np.log((with_best + SMOOTH) / (np.count_nonzero(best) + SMOOTH))
    telling = np.abs(ratio) ** 3
    seen = [np.full(np.shape(x), 1e-8) for x in (weights, lowest, gaps)]
    for _ in range(STEPS if len(grades) else 0):
        thresholds = lowest + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])
        scores = np.bincount(rows, (telling * weights)[place], minlength=len(grades))
        tails = _above(scores, thresholds)
        full = np.hstack([np.ones((len(grades), 1)), tails, np.zeros((len(grades), 1))])
        own = np.arange(len(grades))
        likely = np.maximum(full[own, grades] - full[own, grades + 1], 1e-9)
        slope = tails * (1 - tails)
        # the likelihood is the tail at the own grade less the one above it
        upper = np.where(np.arange(1, levels)[None, :] == grades[:, None], slope, 0.0) / likely[:, None]
        lower = np.where(np.arange(1, levels)[None, :] == grades[:, None] + 1, slope, 0.0) / likely[:, None]
        by_threshold = (lower - upper).mean(axis=0)
        by_score = (upper - lower).sum(axis=1)
        moves = [
            telling * np.bincount(place, by_score[rows], minlength=len(known)) / len(grades) - SHRINK * weights,
            by_threshold.sum(),
            np.exp(gaps) * np.cumsum(by_threshold[::-1])[::-1][1:],
        ]
        for total, move in zip(seen, moves):
            total += move**2
        weights = weights + STEP * moves[0] / np.sqrt(seen[0])
        lowest = lowest + STEP * moves[1] / np.sqrt(seen[1])
        gaps = gaps + STEP * moves[2] / np.sqrt(seen[2])
    return GradeModel(known, telling * weights, lowest + np.concatenate([[0.0], np.cumsum(np.exp(gaps))]), len(grades))


def train_grades(docs: DataFrame, ratings: DataFrame, max_rows: int = 6000, id_col: str = "doc_id", text_col: str = "text") -> GradeModel:
    """Fit the model to ``ratings`` (``id_col``, ``grade`` from 0) on a sample of rated documents.

    ``max_rows`` bounds the sample, which is drawn by a hash of the id, so that reruns agree.  Only
    its hashed features reach the driver.  Without ratings every text gets the same grade.
    """
    drawn = ratings.where(F.col("grade").isNotNull()).orderBy(F.xxhash64(id_col), id_col).limit(max_rows)

    @F.pandas_udf("array<bigint>")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(features, na_action=None)

    sample = docs.select(id_col, text_col).join(stored(drawn, "sample"), id_col).select("grade", found(text_col).alias("found")).toArrow()
    grades = sample["grade"].to_numpy().astype(int)
    lists = [chunk.values.to_numpy()[a:b] for chunk in sample["found"].chunks for a, b in zip(chunk.offsets.to_numpy(), chunk.offsets.to_numpy()[1:])]
    return fit_grades(lists, grades, max(2, grades.max(initial=0) + 1))


def grade_documents(docs: DataFrame, model: GradeModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``expected_grade`` and ``best_grade``, the probability of the highest grade.

    Null texts are graded as empty ones.  Columns with these names are replaced.
    """

    @F.pandas_udf("struct<expected_grade: double, best_grade: double>")
    def graded(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in series:
            tails = model.tails(texts)
            yield pd.DataFrame({"expected_grade": tails.sum(axis=1), "best_grade": tails[:, -1]})

    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("expected_grade", "best_grade")])
    return docs.select(row.alias("row"), graded(F.col(text_col)).alias("grades")).select("row.*", "grades.*")


def select_documents(docs: DataFrame, ratings: DataFrame, min_best: float = 0.8, **settings) -> DataFrame:
    """The documents whose grade is the best one with probability ``min_best``, with their grades.

    If none of the documents is rated, nothing tells them apart and all stay.
    """
    model = train_grades(docs, ratings, **settings)
    graded = grade_documents(docs, model)
    return graded.where(F.col("best_grade") >= min_best) if model.rated else graded
