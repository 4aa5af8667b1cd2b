"""Documents drawn by how much their words resemble a target collection."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import stored

#: Bytes of words once A-Z are in lower case: digits, letters and all bytes of other characters than ASCII.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
CRC_POLYNOMIAL = 0xEDB88320
CACHED_FEATURES = 1 << 18


def crc_table() -> np.ndarray:
    """The CRC-32 of each byte value."""
    crc = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        crc = np.where(crc & 1, (crc >> 1) ^ np.uint32(CRC_POLYNOMIAL), crc >> 1).astype(np.uint32)
    return crc


def feature_crcs(features: Sequence[bytes]) -> np.ndarray:
    """The CRC-32 of every feature.

    Features of equal length form a matrix of bytes, and one step per column updates the CRCs of
    all its rows.
    """
    table, lengths = crc_table(), np.fromiter(map(len, features), np.int64, len(features))
    crcs = np.zeros(len(features), dtype=np.uint32)
    order = np.argsort(lengths, kind="stable")
    for places in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        if not len(places):
            continue
        matrix = np.frombuffer(b"".join([features[i] for i in places]), np.uint8).reshape(len(places), -1)
        crc = np.full(len(places), 0xFFFFFFFF, dtype=np.uint32)
        for column in range(matrix.shape[1]):
            crc = table[(crc ^ matrix[:, column]) & 0xFF] ^ (crc >> 8)
        crcs[places] = ~crc
    return crcs


def text_features(text: str | None, most_words: int) -> list[bytes]:
    """All runs of 1 to ``most_words`` words of a text, joined by a space, repeats included; none for a null text."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()
    runs = list(words)
    for size in range(2, most_words + 1):
        runs += [b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)]
    return runs


def bucket_batches(texts: Iterator[pd.Series], most_words: int, buckets: int) -> Iterator[list[np.ndarray]]:
    """The bucket of every feature of every text, words first.  Features seen before aren't hashed again."""
    known: dict[bytes, int] = {}
    for series in texts:
        features = [text_features(text, most_words) for text in series]
        if len(known) > CACHED_FEATURES:
            known.clear()
        new = list(set().union(*features) - known.keys())
        known.update(zip(new, (feature_crcs(new) % np.uint32(buckets)).tolist()))
        yield [np.fromiter(map(known.__getitem__, found), np.int64, len(found)) for found in features]


def bucket_counts(texts: DataFrame, most_words: int, buckets: int) -> np.ndarray:
    """How many features of the column ``text`` fall into each bucket: tasks send sums only."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(buckets, dtype=np.int64)
        for found in bucket_batches((f["text"] for f in frames), most_words, buckets):
            for places in found:
                np.add.at(held, places, 1)
        yield pd.DataFrame({"bucket": np.flatnonzero(held), "held": held[held > 0]})

    sums = texts.select("text").mapInPandas(count, "bucket int, held long").groupBy("bucket").agg(F.sum("held"))
    total = np.zeros(buckets, dtype=np.int64)
    for bucket, held in sums.collect():
        total[bucket] = held
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the target, floored; counts are raised by one."""
    buckets, in_source, in_target = len(source), int(source.sum()), int(target.sum())
    ratios = ((t + 1) * (in_source + buckets) / ((s + 1) * (in_target + buckets)) for s, t in zip(source.tolist(), target.tolist()))
    return np.floor([1000 * log(ratio) for ratio in ratios]).astype(np.int64)


def luck(row_id: Column, seed: int) -> Column:
    """A thousandth-valued draw from the standard Gumbel distribution, fixed by ``seed`` and ``row_id``; null ids draw as ''."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(row_id.cast("string"), F.lit(""))), 256)
    number = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / 4294967296)))


def ranked(scored: DataFrame, by: Column, most: int) -> DataFrame:
    """``scored`` with ``rank`` from 1 for the ``most`` rows highest in ``by``, ties by ``id``; null for others and where ``by`` is null.

    ``by`` holds whole numbers of a narrow range, so that the rows above each value are known from
    one count per value, and only rows of one value are put in order together.
    """
    per_value = scored.where(by.isNotNull()).groupBy(by.alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    above = F.sum("rows").over(Window.orderBy(F.desc("value"))) - F.col("rows")
    starts = stored(per_value.select("value", above.alias("above")).where(F.col("above") < most), "score-starts")
    placed = scored.join(F.broadcast(starts), by == F.col("value"), "left")
    rank = F.col("above") + F.row_number().over(Window.partitionBy("value").orderBy("id"))
    high = placed.where("value is not null").withColumn("rank", rank)
    high = high.withColumn("rank", F.when(F.col("rank") <= most, F.col("rank")))
    return high.unionByName(placed.where("value is null").withColumn("rank", F.lit(None).cast("long"))).drop("value", "above")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    most_words: int = 1,
    buckets: int = 10000,
    seed: int = 2024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Draw documents without replacement, the likelier the more their words resemble ``target``.

    Features are the runs of 1 to ``most_words`` words, hashed to ``buckets``.  A bucket's gain is
    the logarithm of its share of the target over its share of ``docs``, and a document's weight the
    mean gain of its features (0 if it has none), both in floored thousandths.  Noise added to
    the weight turns a ranking by score into a weighted draw: of the documents with at least
    ``min_words`` words, ``percent`` percent are taken.

    Returns the id, ``n_features``, ``weight``, ``score`` and ``rank`` (from 1; null if not drawn) of
    every document.  Null texts have no words; rows that share an id share their luck, and either
    table may be empty.

    Texts are read twice and never move.  One count per bucket reaches the driver.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    gains = bucket_gains(bucket_counts(texts, most_words, buckets), bucket_counts(target.select(F.col(text_col).alias("text")), most_words, buckets))

    @F.pandas_udf("n_features long, weight long")
    def weigh(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for found in bucket_batches(series, most_words, buckets):
            sizes = [len(places) for places in found]
            weights = [int(gains[places].sum()) // len(places) if len(places) else 0 for places in found]
            yield pd.DataFrame({"n_features": sizes, "weight": weights}, dtype="int64")

    weighed = stored(texts.select("id", weigh("text").alias("w")).select("id", "w.*"), "weights")
    scored = weighed.withColumn("score", F.col("weight") + luck(F.col("id"), seed))
    # a text of n words has n runs of one word, n - 1 of two, and so on
    fewest = sum(max(0, min_words - longer) for longer in range(most_words))
    wide = F.col("n_features") >= fewest
    most = scored.where(wide).count() * percent // 100
    return ranked(scored, F.when(wide, F.col("score")), most).withColumnRenamed("id", id_col)
