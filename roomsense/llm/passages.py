"""Removing passages that an earlier document already has.

Consecutive windows of words that share their least word group travel as one packed
string to its bucket, where sorting brings equal windows together.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsense.llm import hashing
from roomsense.llm.tables import map_rows
from roomsense.llm.windows import Windows, covered, join_spans, repeated_spans


def window_names(items: np.ndarray, width: int) -> np.ndarray:
    """Number equal runs of ``width`` items alike, by sorting ever longer runs."""
    names, span = items.astype(np.int64), 1
    while span < width:
        step = min(span, width - span)
        pairs = names[:-step] * (int(names.max()) + 1) + names[step:]
        names = np.unique(pairs, return_inverse=True)[1]
        span += step
    return names


def first_holders(texts: list[bytes], firsts: np.ndarray, width: int) -> list[list[tuple[int, int, int]]]:
    """For each text, runs of windows with the smallest first document that holds each window."""
    words = [text.split() for text in texts]
    sizes = np.array([len(w) for w in words])
    items = pa.array([w for text in words for w in text], pa.binary()).dictionary_encode().indices.to_numpy()
    owner = np.repeat(np.arange(len(texts)), sizes)
    valid = owner[:len(items) - width + 1] == owner[width - 1:]
    names, owner = window_names(items, width)[valid], owner[:len(valid)][valid]
    least = np.full(names.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, names, firsts[owner])
    least = least[names]
    change = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(least, prepend=-2) != 0))
    ends = np.append(change[1:], len(owner))
    begin = np.searchsorted(owner, owner[change])
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for text, b, e, first in zip(owner[change].tolist(), (change - begin).tolist(), (ends - begin).tolist(),
                                 least[change].tolist()):
        out[text].append((b, e, first))
    return out


def remove_repeated_passages(documents: DataFrame, words: int = 50) -> DataFrame:
    """Remove each word inside a run of ``words`` words that starts in a document of smaller id.

    Takes ``doc_id, text`` and returns ``doc_id, n_words, n_removed, text`` where ``text`` is
    the words kept, joined by blanks. Runs are judged on the input. Null texts have no
    words; rows without an id keep all theirs, and rows that repeat an id do not count
    as earlier than one another.
    """
    how = Windows(hashing.word_hashes, hashing.word_bounds, words, max(1, words // 5),
                  lambda texts, firsts, copies: first_holders(texts, firsts, words))
    known = documents.where(F.col("doc_id").isNotNull())
    later = repeated_spans(known, how).where(F.col("first") < F.col("doc_id"))

    def keep(row: dict):
        found = (row["text"] or b"").split()
        gone = covered(row, len(found))
        kept = b" ".join(w for w, g in zip(found, gone.tolist()) if not g) if gone.any() else b" ".join(found)
        yield row["doc_id"], len(found), int(gone.sum()), kept

    joined = join_spans(documents.select("doc_id", "text"), later).select("doc_id", "text", "spans")
    return map_rows(joined, keep, "doc_id long, n_words long, n_removed long, text string", 500)


