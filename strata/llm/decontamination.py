"""Training documents that hold benchmark passages, whole or edited."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.sharding import numbered
from strata.llm.words import BASE, MIX, word_hashes
from strata.session import stored

FILTER_BITS = 24
MATCH, MISMATCH, GAP = 1.0, -1.0, -1.0
NOTHING = np.zeros(0, dtype=np.int64)


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, by its place; a shorter text has none."""
    count = max(0, len(words) - size + 1)
    grams = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        grams = (grams ^ words[i : i + count]) * MIX
        grams ^= grams >> np.uint64(29)
    return grams


def seed_pairs(grams: np.ndarray, size: int) -> np.ndarray:
    """A hash for each two runs of ``size`` words with at most one edited word between them; zero ``grams`` don't count.

    A word replaced, removed or inserted there leaves both runs as they are, so the hash doesn't tell their distance.
    """
    pairs = []
    for distance in range(size, size + 3):
        first, second = grams[:-distance], grams[distance:]
        both = (first != 0) & (second != 0)
        pairs.append((first[both] ^ (second[both] * BASE)) * MIX)
    return np.unique(np.concatenate(pairs))


def item_grams(items: DataFrame, size: int) -> DataFrame:
    """The runs of ``size`` words of the test items, as (``item``, ``gram``, ``paired``), and the ``seed_pairs`` of them."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for item, text in zip(frame["item"], frame["words"]):
                grams = gram_hashes(word_hashes(text), size)
                for hashes, paired in ((np.unique(grams), False), (seed_pairs(grams, size), True)):
                    yield pd.DataFrame({"item": item, "gram": hashes.view(np.int64), "paired": paired})

    return items.mapInPandas(batches, "item long, gram long, paired boolean")


def _bit_table(grams: DataFrame) -> np.ndarray:
    """Which of 2^24 hash prefixes occur among ``grams``: 2 MB, whatever their number."""
    prefix = F.shiftrightunsigned("gram", 64 - FILTER_BITS)
    bit = F.expr("shiftleft(1L, cast(prefix & 63 as int))")
    words = grams.select(prefix.alias("prefix")).groupBy(F.shiftright("prefix", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    table = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    for word, bits in words.toLocalIterator():
        table[word] = bits
    return table.view(np.uint64)


def shared_grams(docs: DataFrame, grams: DataFrame, size: int) -> DataFrame:
    """The runs of words that each text may share with an item, and the ``seed_pairs`` of these, as ``doc``, ``grams`` and ``pairs``."""
    table = _bit_table(grams.where("not paired"))

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found, pairs = [], []
            for text in frame["words"]:
                hashes = gram_hashes(word_hashes(text), size)
                prefix = hashes >> np.uint64(64 - FILTER_BITS)
                hit = (table[prefix >> np.uint64(6)] >> (prefix & np.uint64(63))) & np.uint64(1)
                found.append(np.unique(hashes[hit == 1]).view(np.int64))
                pairs.append(seed_pairs(hashes * hit, size).view(np.int64) if len(found[-1]) > 1 else NOTHING)
            held = [len(f) > 0 for f in found]
            yield frame[["doc"]].assign(grams=found, pairs=pairs)[held]

    return docs.mapInPandas(batches, "doc long, grams array<long>, pairs array<long>")


def seeded_pairs(shared: DataFrame, grams: DataFrame, common: float) -> DataFrame:
    """Documents and items (``doc``, ``item``) that share a rare run of words, or two runs close together.

    A run is common if it is in more than ``common`` documents.
    """
    runs = shared.select("doc", F.explode("grams").alias("gram")).join(grams.where("not paired").select("gram", "item"), "gram")
    held = shared.select(F.explode("grams").alias("gram")).groupBy("gram").count()
    rare = stored(held.join(grams.where("not paired").select("gram").distinct(), "gram", "left_semi").where(F.col("count") <= common), "rare-grams")
    close = shared.select("doc", F.explode("pairs").alias("gram")).join(grams.where("paired").select("gram", "item"), "gram")
    return runs.join(rare, "gram", "left_semi").unionByName(close).select("doc", "item").distinct()


def local_alignment(document: np.ndarray, item: np.ndarray) -> float:
    """The Smith-Waterman score of the best aligned stretch, as a share of the item's own score.

    Each row of the table is an array over the document's words.  A gap costs the same for each
    word, so the best one before each place is a running maximum.
    """
    slope = np.arange(len(document) + 1) * GAP
    row, best = np.zeros(len(document) + 1), 0.0
    for word in item:
        step = np.maximum(row + GAP, 0.0)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(document == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(step - slope) + slope
        best = max(best, float(row.max()))
    return best / (MATCH * len(item)) if len(item) else 0.0


def seeded_alignment(document: np.ndarray, item: np.ndarray, size: int, min_score: float) -> float:
    """The ``local_alignment`` of the stretches around shared runs of ``size`` words, 0 if it can't reach ``min_score``.

    An alignment that scores above zero spans less than twice the item's words, and its score is at
    most the share of the item's words that the stretch holds.
    """
    places = np.flatnonzero(np.isin(gram_hashes(document, size), gram_hashes(item, size)))
    reach, best = 2 * len(item), 0.0
    for near in np.split(places, np.flatnonzero(np.diff(places) > reach) + 1) if len(places) else []:
        stretch = document[max(0, near[0] - reach) : near[-1] + size + reach]
        if np.isin(item, stretch).mean() >= min_score:
            best = max(best, local_alignment(stretch, item))
    return best


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    min_score: float = 0.5,
    gram_words: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Documents that hold a test item, as (``id_col``, ``item_col``, ``score``).

    Runs of ``gram_words`` words that both hold join a document to an item: a rare run by itself, and
    a run that is in more than one of a thousand documents (plus ten) only together with
    another one, with at most one edited word between them.  Then a local
    alignment of the two must reach ``min_score`` of a full copy's score, which edits, insertions and
    gaps lower.  With a quarter of an item's words replaced, removed or inserted, the score is about
    0.5 and some run of three words is intact wherever the edits are.
    Case and punctuation don't count.  Items and documents with fewer words than a run match
    nothing, nor do null texts.  Repeated rows count once, and either table may be empty.

    A bit table of fixed size tells which runs a document may share with an item.  Texts are only
    read again for the pairs found.
    """
    tests = stored(items.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("words")).dropna().distinct(), "items")
    grams = stored(item_grams(tests, gram_words), "item-grams")
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("words")).dropna()
    shared = stored(shared_grams(texts, grams, gram_words), "shared-grams")
    pairs = stored(seeded_pairs(shared, grams, common=10 + docs.count() / 1000), "pairs")
    both = texts.join(pairs, "doc").join(tests.withColumnRenamed("words", "item_words"), "item")

    def align(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            hashed = {text: word_hashes(text) for column in ("words", "item_words") for text in frame[column].unique()}
            scores = [seeded_alignment(hashed[d], hashed[i], gram_words, min_score) for d, i in zip(frame["words"], frame["item_words"])]
            yield frame[["doc", "item"]].assign(score=scores)

    scored = both.select("doc", "item", "words", "item_words").mapInPandas(align, "doc long, item long, score double")
    found = scored.where(F.col("score") >= min_score).groupBy("doc", "item").agg(F.max("score").alias("score"))
    return found.select(F.col("doc").alias(id_col), F.col("item").alias(item_col), "score")


def drop_leaks(docs: DataFrame, items: DataFrame, **settings) -> DataFrame:
    """``docs`` without the documents that ``find_leaks`` reports, each row judged by itself; rows without a text stay."""
    rows = numbered(docs)
    texts = rows.select("number", F.col(f"document.{settings.get('text_col', 'text')}").alias("text"))
    leaks = find_leaks(texts, items, **{**settings, "id_col": "number", "text_col": "text"})
    return rows.join(stored(leaks.select("number").distinct(), "leaks"), "number", "left_anti").select("document.*")
