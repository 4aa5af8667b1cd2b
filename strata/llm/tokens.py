"""Token counts under a unigram reading of a public vocabulary."""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from itertools import takewhile
from math import log
from pathlib import Path

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The pattern that splits a text into pre-tokens, as published with the vocabulary.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


NOT_A_PIECE = float("-inf")
#: Pre-tokens that a task remembers between batches, some 100 MB.
REMEMBERED = 500_000
TEXTS_AT_ONCE = 200


def read_scores(path: str | Path) -> dict[bytes, float]:
    """Log-probability of each piece in a rank file (``base64 rank`` lines), and of each ending of a piece.

    Endings that are no pieces themselves have ``NOT_A_PIECE``; they tell when to stop looking.

    The file has ranks but no frequencies; pieces are taken to follow Zipf's law.
    The file lies with the program that plans the job, which sends the scores to all tasks: some
    ten thousand pieces, whatever the size of the corpus.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in lines if line.strip())}
    total = log(sum(1 / (rank + 1) for rank in ranks.values()))
    scores = {piece[start:]: NOT_A_PIECE for piece in ranks for start in range(len(piece))}
    return scores | {piece: -log(rank + 1) - total for piece, rank in ranks.items()}


def count_pieces(pre_tokens: Iterable[str], scores: dict[bytes, float]) -> dict[str, int]:
    """How many pieces the likeliest segmentation of each distinct pre-token has.

    The pre-tokens form a trie, which sorting lets us walk depth first: a node holds the best
    forward score of its prefix and the pieces that gives, and only the way from the root to the
    current node is kept.  A prefix that many pre-tokens share is so scored once.
    """
    counts = {}
    previous, way = b"", [(0.0, 0)]
    for text, word in sorted(((t, t.encode("utf-8", "surrogatepass")) for t in pre_tokens), key=lambda pair: pair[1]):
        shared = sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(previous, word)))
        del way[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            best, pieces = NOT_A_PIECE, 0
            for start in range(end - 1, -1, -1):
                score = scores.get(word[start:end])
                if score is None:
                    break
                before, count = way[start]
                if before + score > best:
                    best, pieces = before + score, count + 1
            way.append((best, pieces))
        counts[text] = way[-1][1]
        previous = word
    return counts


def token_count(text: Column, scores: dict[bytes, float]) -> Column:
    """Tokens of each text (null: 0).  A task scores each distinct pre-token once, some hundred texts at a time."""
    split = regex.compile(PRE_TOKEN)

    @F.pandas_udf("long")
    def batches(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces: dict[str, int] = {}
        for texts in series:
            counts = []
            for start in range(0, len(texts), TEXTS_AT_ONCE):
                found = [split.findall(text or "") for text in texts[start : start + TEXTS_AT_ONCE]]
                if len(pieces) > REMEMBERED:
                    pieces = {}
                pieces |= count_pieces(set().union(*found) - pieces.keys(), scores)
                counts += [sum(map(pieces.__getitem__, each)) for each in found]
            yield pd.Series(counts, dtype="int64")

    return batches(text)


def count_tokens(docs: DataFrame, vocabulary: str | Path, text_col: str = "text", into: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each text in column ``into``, which is replaced if it exists.

    ``vocabulary`` is the path of a byte-level rank file.  Rows stay where they are: nothing is shuffled.
    """
    return docs.withColumn(into, token_count(F.col(text_col), read_scores(vocabulary)))
