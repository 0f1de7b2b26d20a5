"""Near-duplicate documents by a Jaccard join of word shingles.

Two sets as alike as asked share a shingle within their first few, under any order
of all shingles. Candidates must do so under two orders. The first puts shingles of
a single set first, so that only sets made up mostly of repeated shingles can meet;
the second is a plain hash, tested before the sets are compared.

Documents with equal sets count as one set. Sets that share an early shingle form a
cluster, named by its least set. Its members are first compared with that one, which
gathers large groups of copies. Of the others, those left outside their largest group are
then compared with all of them, block by block; only links that join something are returned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomsense.llm import hashing
from roomsense.llm.components import connected_components
from roomsense.llm.tables import broadcast_if_small, map_parts, map_rows, ship_package, stored

#: Shingles counted at a time in one task; the number of buckets follows from it.
BUCKET = 4_000_000
#: Shingles gathered before they are dealt to the buckets.
CHUNK = 1_000_000
#: Sets of a cluster that are held in memory and compared with a stream of others, and
#: the shingles that the held ones have together, on average.
HELD, HELD_SHINGLES, STREAMED = 1024, 500_000, 1024
#: What a set does in its cell: it is held, streamed past the held ones, or both.
HOLD, BOTH, STREAM = 0, 1, 2
#: Links gathered before they are handed on.
LINKS = 10_000


def prefix_size(size: int, percent: int) -> int:
    """How many first shingles of a set must hold one of any set that is ``percent`` alike."""
    return size - -(-percent * size // 100) + 1 if size else 0


def signature(found: np.ndarray) -> int:
    """One hash for a sorted set of shingles."""
    return int(hashing.range_hash(hashing.prefix_sums(found), np.array([0]), np.array([len(found)])).view(np.int64)[0])


def link_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of each row of ``doc_id, text``.

    Shingles are ``words`` consecutive words with A-Z lower-cased. A component holds the
    documents that links connect and is named by its least id. Null texts and texts
    without words have no shingle and are alone; so are rows without an id, with a null
    component. Rows that repeat an id count as one document.
    """
    documents = documents.select("doc_id", "text")

    def sign(row: dict) -> Iterator[tuple]:
        found = hashing.shingles(row["text"] or b"", words)
        yield row["doc_id"], len(found), signature(found)

    signed = stored(map_rows(documents, sign, "doc_id long, n_shingles long, sign long"), "signed")
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    sets = filled.groupBy("sign").agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"))
    total = signed.agg(F.sum("n_shingles")).first()[0] or 0
    clusters = _clusters(_repeated(documents, words, total), sets, percent)
    near = stored(_compared(documents, _with_lead(clusters, percent), words, percent), "near")
    rest = _compared(documents, _outside_largest_group(clusters, connected_components(near), percent), words, percent)
    copies = filled.join(sets, "sign").where("doc_id != node").select(F.col("node").alias("a"), F.col("doc_id").alias("b"))
    groups = connected_components(near.union(rest).union(copies))
    return (signed.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def _repeated(documents: DataFrame, words: int, total: int) -> DataFrame:
    """``sign, shingle`` for each shingle that several different sets hold; a row may repeat.

    Shingles travel packed, in buckets. Of a shingle that many sets of one chunk hold, two
    rows go to its bucket to make it known as repeated and the others go anywhere.
    """
    buckets = max(256, total // BUCKET)

    def parts(row: dict) -> list[tuple]:
        found = hashing.shingles(row["text"] or b"", words)
        return [(found, signature(found))] if len(found) and row["doc_id"] is not None else []

    def packed(held: list[tuple], target: pa.Schema) -> pa.RecordBatch:
        sets = {sign: found for found, sign in held}
        found = np.concatenate(list(sets.values()))
        signs = np.repeat(np.array(list(sets), np.int64), [len(f) for f in sets.values()])
        known = _places(found) >= 2
        bucket = (np.where(known, hashing.mix(found ^ signs.view(np.uint64)), found) % np.uint64(buckets)).astype(np.int64)
        key = 2 * bucket + known
        # Small numbers sort in linear time, and a stable sort keeps a set's shingles together.
        order = np.argsort(key.astype(np.min_scalar_type(2 * buckets)), kind="stable")
        found, signs, key = found[order], signs[order], key[order]
        cuts = np.append(np.flatnonzero(np.diff(key, prepend=-1)), len(key))
        # A set's shingles stand together in a piece, so its sign is written once with their number.
        runs = np.flatnonzero((np.diff(key, prepend=-1) != 0) | (np.diff(signs, prepend=signs[0]) != 0))
        lengths = np.diff(runs, append=len(key)).astype(np.uint32)
        pieces = lambda values, ends: [values[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
        run_cuts = np.searchsorted(runs, cuts)
        columns = [(key[cuts[:-1]] // 2).tolist(), (key[cuts[:-1]] % 2 == 1).tolist(),
                   pieces(signs[runs], run_cuts), pieces(lengths, run_cuts), pieces(found, cuts)]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, target)], schema=target)

    dealt = map_parts(documents, parts, "bucket long, known boolean, signs binary, lengths binary, shingles binary", CHUNK, packed,
                      lambda part: len(part[0]))
    width = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), buckets // 4)

    def rows(signs: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(signs), pa.array(found.view(np.int64))], names=["sign", "shingle"])

    def counted(pieces: list[tuple]) -> pa.RecordBatch:
        signs, found = (np.concatenate(c) for c in zip(*pieces))
        several = _several(found)
        found, signs = found[several], signs[several]
        # Two chunks may have brought the same set.
        order = np.lexsort((signs, found))
        found, signs = found[order], signs[order]
        new = np.append(True, (found[1:] != found[:-1]) | (signs[1:] != signs[:-1]))[:len(found)]
        found, signs = found[new], signs[new]
        several = _several(found)
        return rows(signs[several], found[several])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, pieces = None, []
        for batch in batches:
            for bucket, known, signs, lengths, found in zip(*(c.to_pylist() for c in batch.columns)):
                if bucket != current and pieces:
                    yield counted(pieces)
                    pieces = []
                current = bucket
                piece = (np.repeat(np.frombuffer(signs, np.int64), np.frombuffer(lengths, np.uint32)),
                         np.frombuffer(found, np.uint64))
                if known:
                    yield rows(*piece)
                else:
                    pieces.append(piece)
        if pieces:
            yield counted(pieces)

    return (dealt.repartition(width, "bucket").sortWithinPartitions("bucket")
            .mapInArrow(run, "sign long, shingle long"))


def _places(values: np.ndarray) -> np.ndarray:
    """For each value, how many equal ones were numbered before it."""
    order = np.argsort(values)
    ordered, at = values[order], np.arange(len(values))
    first = np.append(True, ordered[1:] != ordered[:-1])
    places = np.empty(len(values), np.int64)
    places[order] = at - np.maximum.accumulate(np.where(first, at, 0))
    return places


def _several(values: np.ndarray) -> np.ndarray:
    """Positions of the values that occur more than once, in order of value."""
    order = np.argsort(values)
    same = values[order[1:]] == values[order[:-1]]
    return order[np.append(False, same)[:len(order)] | np.append(same, False)[:len(order)]]


def _clusters(repeated: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``lead, node``: sets that share an early shingle, by the least of them.

    Shingles of one set only come first in the order, so a set with too few repeated ones has no partner.
    """
    own = Window.partitionBy("sign")
    rows = (repeated.repartition("sign").dropDuplicates(["sign", "shingle"])
            .withColumn("place", F.row_number().over(own.orderBy("shingle")))
            .withColumn("shared", F.count("*").over(own)))
    least = F.ceil(F.col("size") * percent / F.lit(100))
    early = (rows.join(sets, "sign").where((F.col("shared") >= least) & (F.col("place") <= F.col("shared") - least + 1))
             .select("shingle", "node", "sign", "size"))
    early = stored(early, "early")
    leads = (early.groupBy("shingle").agg(F.min(F.struct("node", "sign", "size")).alias("lead"), F.count("*").alias("count"))
             .where("count > 1").drop("count"))
    return stored(early.join(leads, "shingle").select("lead", F.struct("node", "sign", "size").alias("member")).distinct(), "clusters")


def _with_lead(clusters: DataFrame, percent: int) -> DataFrame:
    """Cells that compare each member of a cluster with its lead, if their sizes allow a link."""
    fits = F.least("lead.size", "member.size") * 100 >= F.greatest("lead.size", "member.size") * percent
    sizes = clusters.groupBy("lead").agg(F.ceil(F.count("*") / F.lit(STREAMED)).alias("parts"))
    part = F.pmod(F.xxhash64("member"), F.col("parts")).alias("part")
    members = clusters.join(sizes, "lead").where((F.col("lead") != F.col("member")) & fits).select(
        F.struct("lead.node", "lead.sign", part).alias("cell"), "lead", "member")
    return members.select("cell", F.lit(STREAM).alias("role"), "member.node", "member.sign").union(
        members.select("cell", F.lit(HOLD), "lead.node", "lead.sign").distinct())


def _outside_largest_group(clusters: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Cells that compare the members outside a cluster's largest group with all its members.

    The lead takes no part, as every member has been compared with it. Clusters are cut into
    overlapping bands of size, such that any two sizes that allow a link share a band. If all
    bands of a cluster fit one cell, they share it, so that each text is fetched once.
    """
    # Slightly wider than the least ratio of two linked sizes, so that rounding parts no pair.
    band = F.floor(F.log(F.col("member.size")) / (1e-9 - math.log(min(percent, 99) / 100)))
    bands = clusters.where(F.col("lead") != F.col("member")).select(
        "lead.node", "lead.sign", "member", F.explode(F.array(band, band + 1)).alias("band"))
    rows = (bands.select(F.struct("node", "sign", "band").alias("lead"), "member", F.col("member.node").alias("node")).join(groups, "node", "left")
            .withColumn("component", F.coalesce("component", "node")))
    sizes = rows.groupBy("lead", "component").agg(F.count("*").alias("count"), F.sum("member.size").alias("shingles"))
    largest = (sizes.groupBy("lead").agg(F.max(F.struct("count", "component", "shingles")).alias("largest"),
                                         F.sum("count").alias("all"), F.sum("shingles").alias("shingles"))
               .where("all > largest.count"))
    cluster = Window.partitionBy("lead.node", "lead.sign")
    largest = largest.withColumn("together", (F.sum("all").over(cluster) <= min(HELD, STREAMED))
                                 & (F.sum("shingles").over(cluster) <= HELD_SHINGLES))
    own_band = F.when(~F.col("together"), F.col("lead.band")).alias("band")
    blocks = lambda n, size: F.ceil(n / F.lit(size))
    rows = rows.join(largest, "lead").select(
        F.struct("lead.node", "lead.sign", own_band).alias("lead"), "member", (F.col("component") != F.col("largest.component")).alias("outside"),
        F.greatest(blocks(F.col("all") - F.col("largest.count"), HELD),
                   blocks(F.col("shingles") - F.col("largest.shingles"), HELD_SHINGLES)).alias("x"),
        blocks(F.col("all"), STREAMED).alias("y"))
    rows = stored(rows.groupBy("lead", "member", "x", "y").agg(F.max("outside").alias("outside")), "open")
    own = lambda blocks: F.pmod(F.xxhash64("member"), blocks)
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    cell = F.struct("lead", "i", "j").alias("cell")
    streamed = rows.withColumn("j", own(F.col("y"))).withColumn("i", every(F.col("x")))
    role = F.when(F.col("outside") & (F.col("i") == own(F.col("x"))), BOTH).otherwise(STREAM).alias("role")
    held = (rows.where("outside").withColumn("i", own(F.col("x"))).withColumn("j", every(F.col("y")))
            .where(F.col("j") != own(F.col("y"))))
    return streamed.select(cell, role, "member.node", "member.sign").union(held.select(cell, F.lit(HOLD), "member.node", "member.sign"))


class _Held:
    """Sets in memory that others are compared with."""

    def __init__(self, nodes: list[int], sets: list[np.ndarray], percent: int) -> None:
        self.nodes, self.percent = np.array(nodes), percent
        self.sizes = np.array([len(s) for s in sets])
        self.groups = np.arange(len(sets))
        self.whole, self.early = _index(sets), _index([_early(s, percent) for s in sets])

    def links(self, node: int, other: np.ndarray) -> Iterator[tuple[int, int]]:
        """Links of one more set, without those that join nothing new."""
        size, count = len(other), len(self.nodes)
        fits = np.minimum(self.sizes, size) * 100 >= self.percent * np.maximum(self.sizes, size)
        if not fits.any() or not (fits & (_shared(self.early, _early(other, self.percent), count) > 0)).any():
            return
        both = _shared(self.whole, other, count)
        alike = np.flatnonzero((100 * both >= self.percent * (self.sizes + size - both)) & (self.nodes != node))
        for at, group in zip(*np.unique(self.groups[alike], return_index=True)[::-1]):
            yield node, int(self.nodes[alike[at]])
            self.groups[self.groups == group] = self.groups[alike[0]]


def _early(found: np.ndarray, percent: int) -> np.ndarray:
    """The first shingles of a set in the second order."""
    return found[np.argsort(hashing.mix(found))[:prefix_size(len(found), percent)]]


def _index(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(found, kind="stable")
    return found[order], owner[order]


def _shared(index: tuple[np.ndarray, np.ndarray], other: np.ndarray, count: int) -> np.ndarray:
    """How many shingles each indexed set has in common with another."""
    found, owner = index
    low, high = np.searchsorted(found, other), np.searchsorted(found, other, "right")
    hits = high - low
    # The positions low..high of every hit, one after the other.
    at = np.arange(hits.sum()) + np.repeat(low - np.cumsum(hits) + hits, hits)
    return np.bincount(owner[at], minlength=count)


def _compared(documents: DataFrame, cells: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a, b`` between the held and the streamed sets of each cell of ``cell, role, node, sign``."""
    ship_package(documents.sparkSession)
    cells = stored(cells.withColumnRenamed("node", "doc_id").withColumn("cell", F.xxhash64("cell")), "cells")

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for at in range(batch.num_rows):
                cell, role, node, sign, text = (c[at].as_py() for c in batch.columns)
                found = hashing.shingles((text or "").encode(), words)
                if signature(found) == sign:
                    yield cell, role, node, found

    def links(own: Iterator[tuple]) -> Iterator[tuple[int, int]]:
        kept, streamed = [], iter(())
        for member in own:
            if member[1] == STREAM:
                streamed = chain([member], own)
                break
            kept.append(member)
        if kept:
            held = _Held([m[2] for m in kept], [m[3] for m in kept], percent)
            for _, _, node, found in chain((m for m in kept if m[1] == BOTH), streamed):
                yield from held.links(node, found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = lambda out: pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=["a", "b"])
        out = []
        for _, own in groupby(members(batches), itemgetter(0)):
            for link in links(own):
                out.append(link)
                if len(out) == LINKS:
                    yield batch(out)
                    out = []
        if out:
            yield batch(out)

    return (documents.join(broadcast_if_small(cells), "doc_id").select("cell", "role", "doc_id", "sign", "text")
            .repartition("cell").sortWithinPartitions("cell", "role").mapInArrow(run, "a long, b long"))
