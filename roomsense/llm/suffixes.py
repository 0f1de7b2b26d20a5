"""Removing byte strings that occur twice, with suffix arrays.

Shards of text get a suffix array by induced sorting. Suffixes are classified as
smaller (S) or larger (L) than their right neighbour; the leftmost S suffixes of
each run split the text into substrings, which are sorted and named; the order of
the shorter text of names then induces the whole array. Both inducing passes go
bucket by bucket, so numpy moves many suffixes at a time.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from roomsense.llm import hashing
from roomsense.llm.tables import map_rows
from roomsense.llm.windows import Windows, covered, join_spans, repeated_spans, runs


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``text`` (values from 1) in sorted order."""
    s = np.append(text, 0).astype(np.int64)
    n = len(s)
    rises = np.append(np.sign(np.diff(s)), 1)
    known = np.where(rises != 0, np.arange(n), n)
    smaller = rises[np.minimum.accumulate(known[::-1])[::-1]] > 0
    left = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(left) == 1:
        return _induce(s, smaller, left)[1:]
    order = _induce(s, smaller, left)
    leftmost = np.zeros(n, bool)
    leftmost[left] = True
    order = order[leftmost[order]]
    names = np.zeros(n, np.int64)
    names[order] = np.cumsum(~_equal_to_previous(s, left, order))
    return _induce(s, smaller, left[_sort_named(names[left])])[1:]


def _equal_to_previous(s: np.ndarray, left: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Whether each substring between leftmost positions equals the one sorted before it."""
    size = np.zeros(len(s), np.int64)
    size[left] = np.diff(left, append=len(s) - 1) + 1
    a, b, length = order[1:], order[:-1], size[order[1:]]
    open_ = np.flatnonzero(length == size[order[:-1]])
    same = np.zeros(len(order), bool)
    offset = 0
    while len(open_):
        open_ = open_[s[a[open_] + offset] == s[b[open_] + offset]]
        offset += 1
        done = length[open_] == offset
        same[open_[done] + 1] = True
        open_ = open_[~done]
    return same


def _sort_named(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a text of names: names of neighbours merge into names of
    twice the length until all differ."""
    step, size = 1, len(names)
    while True:
        follow = np.zeros(size, np.int64)
        follow[:-step] = names[step:] + 1
        keys = names * (int(names.max()) + 2) + follow
        order = np.argsort(keys, kind="stable")
        names = np.empty(size, np.int64)
        names[order] = np.cumsum(np.diff(keys[order], prepend=keys[order[0]]) != 0)
        if names[order[-1]] == size - 1:
            return order
        step *= 2


def _induce(s: np.ndarray, smaller: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Sort all suffixes from the leftmost smaller ones, given in order within each bucket."""
    counts = np.bincount(s)
    ends = np.cumsum(counts)
    starts = ends - counts
    left = left[np.argsort(s[left], kind="stable")]
    cuts = np.searchsorted(s[left], np.arange(len(counts) + 1))
    array = np.full(len(s), -1, np.int64)
    present = np.flatnonzero(counts).tolist()

    heads = starts.copy()
    tails = ends.copy()

    def larger_before(block: np.ndarray) -> None:
        found = block[block > 0] - 1
        found = found[~smaller[found]]
        if len(found):
            found = found[np.argsort(s[found], kind="stable")]
            buckets, first, size = np.unique(s[found], return_index=True, return_counts=True)
            array[np.repeat(heads[buckets] - first, size) + np.arange(len(found))] = found
            heads[buckets] += size

    def smaller_before(block: np.ndarray) -> None:
        found = block[block > 0] - 1
        found = found[smaller[found]]
        if len(found):
            found = found[np.argsort(s[found], kind="stable")]
            buckets, first, size = np.unique(s[found], return_index=True, return_counts=True)
            array[np.repeat(tails[buckets] - 1 + first, size) - np.arange(len(found))] = found
            tails[buckets] -= size

    for c in present:
        at = starts[c]
        while at < heads[c]:
            at, block = heads[c], array[at:heads[c]]
            larger_before(block)
        larger_before(left[cuts[c]:cuts[c + 1]])
    for c in reversed(present):
        at = ends[c]
        while at > tails[c]:
            at, block = tails[c], array[tails[c]:at][::-1]
            smaller_before(block)
        smaller_before(array[starts[c]:heads[c]][::-1])
    array[0] = len(s) - 1
    return array


def common_prefixes(text: np.ndarray, array: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position, in text order, the suffix sorted before it and their common prefix length.

    Where the characters before both suffixes agree, the length is one less than at
    the position before; only the other positions are compared character by character.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[array[1:]] = array[:-1]
    padded = np.concatenate((text, np.zeros(9, text.dtype))).astype(np.uint64)
    at = np.arange(n)
    prior = np.concatenate(([0], padded[:n]))
    fresh = (at == 0) | (before <= 0) | (prior[at] != prior[np.maximum(before, 0)])
    fresh[1:] |= before[:-1] < 0
    open_ = np.flatnonzero(fresh & (before >= 0))
    length = np.zeros(n, np.int64)
    while len(open_):
        a, b = open_ + length[open_], before[open_] + length[open_]
        open_ = open_[(a < n) & (b < n) & (padded[np.minimum(a, n)] == padded[np.minimum(b, n)])]
        length[open_] += 1
    base = np.maximum.accumulate(np.where(fresh, at, 0))
    return before, length[base] - (at - base)


def repeated_strings(texts: list[bytes], copies: np.ndarray, width: int) -> list[list[tuple[int, int, int]]]:
    """For each text, runs of offsets of ``width``-byte strings that start twice in all copies of
    all texts."""
    joined = np.frombuffer(b"\0".join(texts), np.uint8).astype(np.int64) + 2
    sizes = np.array([len(t) for t in texts])
    begins = np.concatenate(([0], np.cumsum(sizes + 1)))[:-1]
    joined[begins[1:] - 1] = 1
    before, common = common_prefixes(joined, suffix_array(joined))
    twice = common >= width
    twice[before[twice]] = True
    twice |= np.repeat(np.append(copies, 0) > 1, np.append(sizes + 1, 0))[:len(twice)]
    return [[(b, e, -1) for b, e in zip(*(x.tolist() for x in runs(twice[begin:begin + size - width + 1])))]
            for begin, size in zip(begins.tolist(), sizes.tolist())]


def byte_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    at = np.arange(len(data) + 1)
    return at[:-1], at[1:]


def remove_repeated_strings(documents: DataFrame, width: int = 200) -> DataFrame:
    """Remove each byte covered by a ``width``-byte string that starts anywhere else as well.

    Takes ``doc_id, text`` and returns ``doc_id, n_bytes, n_removed, n_spans, kept``, the
    bytes kept. Null counts as empty, strings never cross documents and are judged on
    the input, and rows that repeat an id or a text count as separate documents.
    """
    how = Windows(hashing.byte_values, byte_bounds, width, max(1, width // 3),
                  lambda texts, firsts, copies: repeated_strings(texts, copies, width))
    spans = repeated_spans(documents, how)

    def keep(row: dict):
        data = row["text"] or b""
        gone = covered(row, len(data))
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes() if row["spans"] else data
        yield row["doc_id"], len(data), int(gone.sum()), len(runs(gone)[0]), kept

    joined = join_spans(documents.select("doc_id", "text"), spans).select("doc_id", "text", "spans")
    return map_rows(joined, keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary", 500)
