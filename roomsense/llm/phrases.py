"""Collocations: phrases whose words occur together far more often than apart.

Words that follow each other form a weighted de Bruijn graph. Phrases of the greatest length
are its edges, and the phrases they start with are the nodes they leave. A shorter phrase
is counted by what flows out of its node, plus the places where a piece of text ends with it.

Two readings of the texts keep the graph small without losing a count: the first finds the
pairs and words that are frequent enough to matter, the second cuts the texts at all other
pairs. What is left between two cuts is one unbranched path; equal paths are added up and
travel as one row before they are taken apart into edges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomsense.llm import hashing
from roomsense.llm.tables import ship_package, stored

#: Hashes are told apart by so many bits when frequent ones are marked; the marks take 8 MB.
BUCKET_BITS = 26
#: Bits in one of the bitmaps that Spark builds.
BITMAP_BITS = 32_768
#: Bytes of text read at a time, and word places held before they are added up.
CHUNK, HELD = 1 << 20, 600_000
_KIND = np.zeros(256, np.int8)
_KIND[[9, 32]] = 1
_KIND[[*b".,;:!?", 10, 11, 12, 13]] = 2


@dataclass
class Words:
    """The words of several texts: hash, place in ``data``, language, and whether the next word follows in the same piece."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    lang: np.ndarray
    hashes: np.ndarray
    follows: np.ndarray

    @property
    def pairs(self) -> np.ndarray:
        """Hashes of each word and the one after it."""
        return hashing.mix(self.hashes[:-1] + hashing.mix(self.hashes[1:]))


def read_words(texts: list[bytes], langs: np.ndarray) -> Words:
    """Split lower-cased texts into pieces at marks and line ends, and pieces into words at blanks."""
    data = b"\n".join(texts).translate(hashing.LOWER)
    kind = _KIND[np.frombuffer(data, np.uint8)]
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = kind == 0
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[0::2], edges[1::2]
    piece = np.cumsum(kind == 2)[starts]
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, "right")
    hashes = hashing.range_hash(hashing.prefix_sums(hashing.byte_values(data)), starts, ends)
    return Words(data, starts, ends, langs[text], hashes, piece[1:] == piece[:-1])


def bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def _over_words(documents: DataFrame, found: Callable[[list[Words], list[str]], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``found`` to the words of some texts at a time; it also gets the names of the languages."""
    ship_package(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: dict[str, int] = {}
        held, texts, langs, size = [], [], [], 0

        def read() -> None:
            held.append(read_words(texts, np.array(langs)))
            texts.clear()
            langs.clear()

        for batch in batches:
            for text, lang in zip(batch.column("text").cast(pa.binary()), batch.column("lang").to_pylist()):
                texts.append(text.as_py())
                langs.append(names.setdefault(lang, len(names)))
                size += len(texts[-1])
                if size >= CHUNK:
                    read()
                    size = 0
                    if sum(len(w.hashes) for w in held) >= HELD:
                        yield found(held, list(names))
                        held.clear()
        if texts:
            read()
        if held:
            yield found(held, list(names))

    return documents.mapInArrow(run, schema)


def marked(frame: DataFrame, number: str) -> np.ndarray:
    """Bits for the bucket numbers in a column: at most ``2 ** BUCKET_BITS`` bits reach the driver."""
    place = F.col(number).cast("long") + 1
    bitmaps = (frame.groupBy(F.bitmap_bucket_number(place).alias("at"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")))
    bits = np.zeros((1 << BUCKET_BITS) // 8, np.uint8)
    for row in bitmaps.toLocalIterator():
        begin = (row["at"] - 1) * BITMAP_BITS // 8
        bits[begin:begin + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return bits


def is_marked(bits: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    return (bits[buckets >> 3] >> (buckets & 7).astype(np.uint8)) & 1 > 0


def frequent_buckets(texts: DataFrame, least: int) -> np.ndarray:
    """Marks for all words and pairs that may occur ``least`` times, in any language."""
    def counted(held: list[Words], _: list[str]) -> pa.RecordBatch:
        numbers, counts = np.unique(np.concatenate(
            [bucket(h) for w in held for h in (w.hashes, w.pairs[w.follows])]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(counts, pa.int64())], names=["bucket", "n"])

    counts = _over_words(texts, counted, "bucket int, n long")
    return marked(counts.groupBy("bucket").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "bucket")


def frequent_paths(texts: DataFrame, least: int) -> DataFrame:
    """``lang, phrase, n``: runs of words between cuts, as word hashes, and how often each occurs.

    Texts are cut at ends of pieces and at pairs that occur less than ``least`` times. Words left
    alone that are themselves rarer count for the empty run.
    """
    bits = texts.sparkSession.sparkContext.broadcast(frequent_buckets(texts, least))

    def paths(held: list[Words], names: list[str]) -> pa.RecordBatch:
        hashes = np.concatenate([w.hashes for w in held])
        lang = np.concatenate([w.lang for w in held])
        # No pair reaches from one chunk of texts to the next.
        joined = np.concatenate([np.append(w.follows & is_marked(bits.value, bucket(w.pairs)), False)[:len(w.hashes)]
                                 for w in held])
        begins = np.flatnonzero(~np.append(False, joined[:-1])[:len(hashes)])
        sizes = np.diff(begins, append=len(hashes))
        rare = (sizes == 1) & ~is_marked(bits.value, bucket(hashes[begins]))
        alone = np.bincount(lang[begins[rare]], minlength=len(names))
        begins, sizes = begins[~rare], sizes[~rare]
        whole = hashing.range_hash(hashing.prefix_sums(hashes), begins, begins + sizes)
        _, first, counts = np.unique(whole + hashing.mix(lang[begins].astype(np.uint64) + np.uint64(1)),
                                     return_index=True, return_counts=True)
        begins, sizes = begins[first], sizes[first]
        ends = np.append(0, np.cumsum(sizes))
        places = np.arange(ends[-1]) + np.repeat(begins - ends[:-1], sizes)
        offsets = np.append(ends, np.full(len(names), ends[-1]))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array(names, object)[np.append(lang[begins], np.arange(len(names)))], pa.string()),
             pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes[places].view(np.int64))),
             pa.array(np.append(counts, alone), pa.int64())], names=["lang", "phrase", "n"])

    return (_over_words(texts, paths, "lang string, phrase array<long>, n long")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n")))


def phrase_counts(paths: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang, phrase, n`` of all phrases up to ``longest`` words that occur ``least`` times, and of the
    empty phrase, which occurs before every word."""
    size = F.size("phrase")
    starts = F.transform(F.sequence(F.lit(1), size), lambda i: F.slice("phrase", i, F.lit(longest)))
    edges = paths.select("lang", F.explode(F.when(size == 0, F.array("phrase")).otherwise(starts)).alias("phrase"), "n")
    edges = stored(edges.groupBy("lang", "phrase").agg(F.sum("n").alias("n")), "edges")
    nodes = edges.where(size == longest)
    found = nodes.where(F.col("n") >= least)
    for length in range(longest - 1, -1, -1):
        leaving = nodes.withColumn("phrase", F.slice("phrase", 1, length))
        ending = edges.where(size == length)
        nodes = leaving.unionByName(ending).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
        found = found.unionByName(nodes.where((F.col("n") >= least) | (size == 0)))
    return found


def _exact(number: Column) -> Column:
    """A count that products cannot overflow."""
    return number.cast("decimal(28, 0)")


def scored(counts: DataFrame) -> DataFrame:
    """Phrases of two words and more with ``a, l, r, score``: counts of the phrase and of its parts at
    the cut where they hold together least."""
    phrases = counts.where(F.size("phrase") > 1).withColumnRenamed("n", "a")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("cut"))
    parts = cuts.withColumns({"left": F.slice("phrase", F.lit(1), F.col("cut")),
                              "right": F.slice("phrase", F.col("cut") + 1, F.size("phrase"))})
    for part, name in (("left", "l"), ("right", "r")):
        parts = parts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    score = F.expr("(cast(2000000 as decimal(10, 0)) * cast(a as decimal(27, 0))) div (cast(l as decimal(28, 0)) + r)")
    weakest = parts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("at"))
    return weakest.select("lang", "phrase", "a", "at.l", "at.r", "at.score")


def outgrown(phrases: DataFrame, share: int) -> DataFrame:
    """``lang, phrase`` of phrases that mostly, in ``share`` percent of cases, are part of one longer phrase."""
    size = F.size("phrase")
    within = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda i: F.slice("phrase", i, n))))
    longer = (phrases.where(size > 2).select("lang", F.explode(within).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    return (phrases.join(longer, ["lang", "phrase"])
            .where(100 * _exact(F.col("longer")) >= share * _exact(F.col("a"))).select("lang", "phrase"))


def spelled(texts: DataFrame, hashes: DataFrame) -> DataFrame:
    """``hash, word`` for the wanted word ``hashes``."""
    shift = F.shiftrightunsigned("hash", 64 - BUCKET_BITS).alias("bucket")
    bits = texts.sparkSession.sparkContext.broadcast(marked(hashes.select(shift), "bucket"))

    def words(held: list[Words], _: list[str]) -> pa.RecordBatch:
        found = {}
        for w in held:
            hashes, first = np.unique(w.hashes, return_index=True)
            hit = is_marked(bits.value, bucket(hashes))
            for number, i in zip(hashes[hit].view(np.int64).tolist(), first[hit]):
                found[number] = w.data[w.starts[i]:w.ends[i]].decode()
        return pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.string())],
                                          names=["hash", "word"])

    return (_over_words(texts, words, "hash long, word string").join(hashes, "hash", "left_semi")
            .dropDuplicates(["hash"]))


def mine_phrases(documents: DataFrame, longest: int = 4, least: int = 30, share: int = 80, most: int = 2000) -> DataFrame:
    """The ``most`` strongest phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts, ``n`` all words of the language. Repeated rows
    count each time, null texts hold no words and a null language is ``und``. Equal scores go by ``a``,
    then by the phrase.
    """
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    counts = stored(phrase_counts(frequent_paths(texts, least), longest, least), "counts")
    phrases = stored(scored(counts), "phrases")
    order = [F.desc("score"), F.desc("a")]
    best = stored(phrases.join(outgrown(phrases, share), ["lang", "phrase"], "left_anti")
                  .withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*order)))
                  .where(F.col("rank") <= most).drop("rank"), "best")
    words = best.select("lang", "phrase", F.posexplode("phrase").alias("at", "hash"))
    spelling = spelled(texts, stored(words.select("hash").distinct(), "wanted"))
    named = (words.join(spelling, "hash").groupBy("lang", "phrase")
             .agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words")))
    total = counts.where(F.size("phrase") == 0).select("lang", "n")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    return (best.join(named, ["lang", "phrase"]).withColumn("phrase", F.array_join("words.word", " "))
            .withColumn("rank", rank.cast("long")).where(F.col("rank") <= most).join(total, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
