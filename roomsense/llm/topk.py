"""Exact top-k inner products by the threshold algorithm.

Vectors are dealt into blocks and each block meets the queries in blocks of their
own. Inside a block every dimension has a sorted list; the lists are read from the
end that favours the query until no unread vector can enter the query's best k.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomsense.llm.tables import ship_package

VECTORS_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 4096


def quantized(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null if the vector is null or empty or holds
    a null or non-finite component."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(whole & (F.size(vector) > 0),
                  F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


class SortedLists:
    """The vectors of one block with a sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.rising = np.argsort(self.vectors, axis=0, kind="stable").astype(np.int32)
        self.largest = int(np.abs(vectors).max(initial=0))
        self.floats = self.vectors.astype(np.float64)

    def best(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors except ``own``, ties to the smaller id."""
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        vectors = self.vectors
        if self.largest * int(np.abs(query).sum()) < 1 << 53:  # exact in floating point, and faster
            vectors, query = self.floats, query.astype(np.float64)
        unseen = self.ids != own
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        depth, n = 0, len(self.ids)
        while depth < n:
            until = min(n, max(8, depth * 8)) if len(up) + len(down) else n
            fresh = np.full(n, until == n)
            if until < n:
                fresh[self.rising[n - until:n - depth, up]] = True
                fresh[self.rising[depth:until, down]] = True
            fresh = np.flatnonzero(fresh & unseen)
            unseen[fresh] = False
            found = vectors[fresh] @ query if 2 * len(fresh) < n else (vectors @ query)[fresh]
            ids = np.concatenate((ids, self.ids[fresh]))
            scores = np.concatenate((scores, found.astype(np.int64)))
            if len(ids) > k:
                high = scores >= np.partition(scores, len(scores) - k)[-k]
                ids, scores = ids[high], scores[high]
            top = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top], scores[top]
            depth = until
            if depth < n and len(ids) == k:
                # No unread vector can beat the last value read of every list.
                bound = (vectors[self.rising[n - depth, up], up] @ query[up]
                         + vectors[self.rising[depth - 1, down], down] @ query[down])
                if bound < scores[-1]:
                    break
        return ids, scores


def nearest_by_inner_product(vectors: DataFrame, is_query: Column, k: int = 5,
                             scale: int = 256) -> DataFrame:
    """The ``k`` highest integer inner products of each query row with every other row.

    Takes ``vec_id, embedding`` and returns ``query_id, rank, vec_id, score``; ties go to
    the smaller id and a query with fewer partners has fewer rows. Vectors that are
    null, empty or hold null or non-finite components take no part, and vectors only
    meet vectors of their own length. Rows that repeat an id count as one another's copy
    and are not partners.
    """
    ship_package(vectors.sparkSession)
    clean = (vectors.select("vec_id", quantized(F.col("embedding"), scale).alias("v"), is_query.alias("asks"))
             .where(F.col("v").isNotNull() & F.col("vec_id").isNotNull()))
    total, asked = clean.agg(F.count("*"), F.count(F.when(F.col("asks"), 1))).first()
    rows, columns = max(1, ceil(total / VECTORS_PER_BLOCK)), max(1, ceil(asked / QUERIES_PER_BLOCK))
    size, place = F.size("v").alias("size"), F.xxhash64("vec_id")
    block = lambda n: F.pmod(place, F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    stored = clean.select("vec_id", "v", size, block(rows).alias("row"), every(columns).alias("column"))
    asking = (clean.where("asks")
              .select("vec_id", "v", size, block(columns).alias("column"), every(rows).alias("row")))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if left.num_rows and right.num_rows:
            lists = SortedLists(left["vec_id"].to_numpy(), _matrix(left["v"]))
            for own, query in zip(right["vec_id"].to_pylist(), _matrix(right["v"])):
                ids, scores = lists.best(own, query, k)
                found.append((np.full(len(ids), own), ids, scores))
        parts = [np.concatenate(x) for x in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), parts)))

    keys = ("size", "row", "column")
    local = (stored.groupBy(*keys).cogroup(asking.groupBy(*keys))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (local.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)
