"""Words of a text, counted, listed or hashed."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
BASE, MIX = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)
#: Letters, digits and underscores, and all bytes of other characters than ASCII.
IN_WORD = np.array([byte >= 128 or chr(byte).isalnum() or chr(byte) == "_" for byte in range(256)])
BLOCK = 1 << 20


def word_count(text: Column) -> Column:
    """The number of words in a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0))


def lower_words(text: str | None) -> list[bytes]:
    """The words of ``text`` as UTF-8, with A-Z in lower case; none for a null text.

    Methods of ``bytes`` know ASCII only, so other letters and other white space stay.
    """
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def _hash_block(data: np.ndarray, first: int | None) -> np.ndarray:
    inside = IN_WORD[data]
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    since = np.zeros(len(data), dtype=np.int64)
    since[starts] = starts
    place = (np.arange(len(data)) - np.maximum.accumulate(since)) * inside
    powers = np.cumprod(np.full(place.max() + 1, BASE))
    if first:
        powers[first:] = 0
    sums = np.add.reduceat(powers[place] * data * inside, starts)
    return (sums ^ (sums >> np.uint64(32))) * MIX


def word_hashes(text: str | None, first: int | None = None) -> np.ndarray:
    """A 64-bit hash for each word of a text, in order, without case and ASCII punctuation.

    With ``first``, only so many bytes of each word count, which brings its inflections together.
    A word's hash is a polynomial of its bytes, so that whole blocks of text are hashed at once.
    """
    data = (text or "").lower().encode("utf-8", "surrogatepass")
    start, hashes = 0, [np.zeros(0, dtype=np.uint64)]
    while start < len(data):
        space = data.find(b" ", start + BLOCK)
        end = space if space >= 0 else len(data)
        hashes.append(_hash_block(np.frombuffer(data, np.uint8, end - start, start), first))
        start = end
    return np.concatenate(hashes)
