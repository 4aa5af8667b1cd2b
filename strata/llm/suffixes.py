"""Order of suffixes by a fixed number of bytes: deep-shallow sorting."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

SHALLOW = 32
SMALL = 1 << 14


def words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every place of ``data`` as one number that sorts like them; zeros follow the end."""
    words = np.concatenate([data, np.zeros(8, dtype=np.uint8)]).astype(np.uint64)
    for size in (1, 2, 4):
        words = (words[:-size] << np.uint64(8 * size)) | words[size:]
    return words


def multikey_quicksort(words: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` by the ``depth`` bytes from each, eight at a time.

    A pivot parts large segments into three, and only the middle one goes on to the next eight
    bytes.  Small segments are sorted outright.
    """
    todo, done = [(starts, 0)], [starts[:0]]
    while todo:
        part, at = todo.pop()
        if at >= depth or len(part) < 2:
            done.append(part)
        elif len(part) <= SMALL:
            done.append(part[np.lexsort([words[part + d] for d in range(at, depth, 8)][::-1])])
        else:
            keys = words[part + at]
            pivot = np.sort(keys[:: len(keys) // 255])[128]
            todo += [(part[keys > pivot], at), (part[keys == pivot], at + 8), (part[keys < pivot], at)]
    return np.concatenate(done)


def trie_groups(keys: Sequence[bytes]) -> list[list[int]]:
    """Places of ``keys``, all of one length, in their order; equal ones together.

    A blind trie keeps only the depths at which its keys part.  A new key first follows its bytes
    at those depths to some leaf; comparing the two tells where it really leaves the trie.
    """
    root = {"depth": None, "next": {}, "held": [0]}
    for i, key in enumerate(keys[1:], 1):
        node = root
        while node["next"]:
            node = node["next"].get(key[node["depth"]]) or next(iter(node["next"].values()))
        other = keys[node["held"][0]]
        if key == other:
            node["held"].append(i)
            continue
        differing = int.from_bytes(key) ^ int.from_bytes(other)
        shared = len(key) - (differing.bit_length() + 7) // 8
        node = root
        while node["next"] and node["depth"] < shared:
            node = node["next"][key[node["depth"]]]
        leaf = {"depth": None, "next": {}, "held": [i]}
        if node["next"] and node["depth"] == shared:
            node["next"][key[shared]] = leaf
        else:
            lower = dict(node)
            node.update(depth=shared, next={other[shared]: lower, key[shared]: leaf}, held=[])
    groups, todo = [], [root]
    while todo:
        node = todo.pop()
        if node["next"]:
            todo += [node["next"][byte] for byte in sorted(node["next"], reverse=True)]
        else:
            groups.append(node["held"])
    return groups


def suffix_order(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` by the ``length`` bytes from each, and where in that order other bytes begin.

    Multikey quicksort goes to a shallow depth only.  Groups that share more than that but
    not all of the ``length`` bytes are put in order by blind tries.
    """
    if not len(starts):
        return starts, np.zeros(0, dtype=bool)
    depth = min(SHALLOW, length // 8 * 8)
    words = words_at(data)
    order = multikey_quicksort(words, starts, depth)
    new = np.zeros(len(order), dtype=bool)
    new[0] = True
    for d in range(0, depth, 8):
        keys = words[order + d]
        new[1:] |= keys[1:] != keys[:-1]
    bounds = np.append(np.flatnonzero(new), len(order))
    part = np.zeros(len(order), dtype=bool)
    for d in {*range(depth, length - 8, 8), length - 8}:
        keys = words[order + d]
        part[1:] |= keys[1:] != keys[:-1]
    text = data.tobytes()
    for first in np.flatnonzero(np.logical_or.reduceat(part & ~new, bounds[:-1])):
        begin, end = bounds[first], bounds[first + 1]
        tied = order[begin:end].copy()
        place = begin
        for group in trie_groups([text[s + depth : s + length] for s in tied.tolist()]):
            order[place : place + len(group)] = tied[group]
            new[place] = True
            place += len(group)
    return order, new
