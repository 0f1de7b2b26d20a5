"""Finding repeated windows across documents.

A window is a run of ``width`` consecutive items (bytes or words) of one document.
The hash of the least ``gram`` items inside a window is its anchor. Equal windows
have equal anchors, and consecutive windows mostly share theirs, so they travel
together as one piece. Only pieces whose anchor occurs again can hold a repeated
window, and copies of one piece are judged once: a piece that is alone with its
anchor needs no text, the others meet as text in the bucket of their anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomsense.llm import hashing
from roomsense.llm.tables import map_arrays, map_rows, ship_package, stored

#: Bits for a position inside a document.
_PLACE = np.uint64(30)
SPANS = "array<struct<begin: int, end: int, first: long>>"


@dataclass(frozen=True)
class Windows:
    """How documents are cut: items, window width, anchor length, and the judge of a bucket.

    ``judge(texts, firsts, copies)`` takes the texts of different pieces, the smallest document
    id of each and how often each occurs; for each piece it returns runs ``(begin, end,
    first)`` of window offsets that occur again, ``first`` being the smallest document id
    that holds them, where that matters.
    """

    items: Callable[[bytes], np.ndarray]
    bounds: Callable[[bytes], tuple[np.ndarray, np.ndarray]]
    width: int
    gram: int
    judge: Callable[[list[bytes], np.ndarray, np.ndarray], list[list[tuple[int, int, int]]]]
    #: An anchor with more different pieces than this has its windows counted one by one.
    crowd: int = 20_000
    #: Bytes of text judged together.
    bucket_bytes: int = 1 << 19


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values."""
    size, span = len(values) - width + 1, 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:size], values[width - span:width - span + size])


def pieces(items: np.ndarray, width: int, gram: int) -> tuple[np.ndarray, ...]:
    """Start, number of windows, anchor and hash of each piece of one document."""
    if len(items) < width:
        return (np.zeros(0, np.int64),) * 4
    sums = hashing.prefix_sums(items)
    at = np.arange(len(items) - gram + 1)
    grams = hashing.range_hash(sums, at, at + gram)
    least = sliding_minimum((grams >> _PLACE << _PLACE) | at.astype(np.uint64), width - gram + 1)
    least &= (np.uint64(1) << _PLACE) - np.uint64(1)
    starts = np.flatnonzero(np.diff(least, prepend=least[0] + np.uint64(1)))
    counts = np.diff(starts, append=len(least))
    whole = hashing.range_hash(sums, starts, starts + counts + width - 1)
    return starts, counts, grams[least[starts]].view(np.int64), whole.view(np.int64)


def runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], marks.astype(np.int8), [0]))))
    return edges[0::2], edges[1::2]


def repeated_spans(documents: DataFrame, how: Windows) -> DataFrame:
    """Runs of repeated windows of each document: ``row, begin, end, first, doc_id``.

    ``row`` is the hash of id and text that ``with_row`` adds. ``begin`` and ``end`` are item
    positions covered by the run.
    """
    rows = with_row(documents).select("row", "doc_id", "text")

    def anchors(row: dict) -> tuple[np.ndarray]:
        return (pieces(how.items(row["text"] or b""), how.width, how.gram)[2],)

    def cut(row: dict) -> tuple[np.ndarray, ...]:
        found = pieces(how.items(row["text"] or b""), how.width, how.gram)
        return np.full(len(found[0]), row["row"]), np.full(len(found[0]), row["doc_id"] or 0), *found

    again = stored(map_arrays(rows.select("text"), anchors, "anchor long")
                   .groupBy("anchor").count().where("count > 1").select("anchor"), "anchors")
    shared = stored(map_arrays(rows, cut, "row long, doc_id long, start int, windows int, anchor long, whole long")
                    .join(again, "anchor", "left_semi"), "pieces")
    kinds = shared.groupBy("anchor", "whole").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first"),
        F.min(F.struct("row", "start", "windows")).alias("sample"))
    kinds = stored(kinds, "kinds")
    crowds = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"))
    alone = kinds.join(crowds.where("kinds = 1"), "anchor", "left_semi").select(
        "anchor", "whole", F.array(F.struct(F.lit(0).alias("begin"), F.col("sample.windows").alias("end"),
                                            "first")).cast(SPANS).alias("spans"))
    texts = stored(_texts(rows, kinds.join(crowds.where("kinds > 1"), "anchor"), how), "texts")
    found = (alone.unionByName(_judged(texts.where(F.col("kinds") <= how.crowd), how))
             .unionByName(_counted(texts.where(F.col("kinds") > how.crowd), how)))
    found = stored(found, "found")
    return (shared.join(found, ["anchor", "whole"])
            .select("row", "doc_id", "start", F.inline("spans"))
            .select("row", "doc_id", (F.col("start") + F.col("begin")).alias("begin"),
                    (F.col("start") + F.col("end") + how.width - 1).alias("end"), "first"))


def with_row(documents: DataFrame) -> DataFrame:
    """Add ``row``, which tells documents apart even where ids repeat."""
    return documents.withColumn("row", F.xxhash64("doc_id", "text"))


def spans_by_row(spans: DataFrame) -> DataFrame:
    """One row for each document that has spans, holding them merged and in text order."""
    def merge(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["begin"].alias("begin"), F.greatest(last["end"], span["end"]).alias("end"))
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))
        return F.when(span["begin"] <= last["end"], joined).otherwise(F.concat(done, F.array(span)))

    sorted_spans = F.array_sort(F.collect_list(F.struct("begin", "end")))
    none = F.array().cast("array<struct<begin: int, end: int>>")
    return spans.groupBy("row").agg(sorted_spans.alias("spans")).select(
        "row", F.aggregate("spans", none, merge).alias("spans"))


def join_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Each document with the array of its spans, null where it has none."""
    return with_row(documents).join(spans_by_row(spans), "row", "left")


def covered(row: dict, size: int) -> np.ndarray:
    """Which of ``size`` items the row's spans cover."""
    steps = np.zeros(size + 1, np.int64)
    for span in row["spans"] or ():
        steps[span["begin"]] += 1
        steps[span["end"]] -= 1
    return np.cumsum(steps[:-1]) > 0


def _texts(rows: DataFrame, kinds: DataFrame, how: Windows) -> DataFrame:
    """Look up the text of one copy of each kind of piece."""
    wanted = kinds.groupBy("sample.row").agg(F.collect_list(
        F.struct("anchor", "whole", "copies", "first", "kinds", "sample.start", "sample.windows")).alias("wanted"))
    texts = rows.select("row", "text").join(wanted, "row")

    def look_up(row: dict) -> Iterator[tuple]:
        begins, ends = how.bounds(row["text"])
        for kind in row["wanted"]:
            last = kind["start"] + kind["windows"] + how.width - 2
            yield (kind["anchor"], kind["whole"], kind["copies"], kind["first"], kind["kinds"],
                   row["text"][begins[kind["start"]]:ends[last]])

    return (map_rows(texts, look_up, "anchor long, whole long, copies long, first long, kinds long, text binary", 2_000)
            .dropDuplicates(["anchor", "whole"]))


def _judged(texts: DataFrame, how: Windows) -> DataFrame:
    """Judge whole buckets, several at a time."""
    ship_package(texts.sparkSession)
    schema = pa.schema([("anchor", pa.int64()), ("whole", pa.int64()), ("spans", pa.list_(pa.struct(
        [("begin", pa.int32()), ("end", pa.int32()), ("first", pa.int64())])))])

    def judged(rows: list[tuple]) -> pa.RecordBatch:
        anchor, whole, copies, first, text = zip(*rows)
        spans = how.judge(list(text), np.array([-1 if f is None else f for f in first], np.int64),
                          np.array(copies))
        records = [[dict(zip(("begin", "end", "first"), span)) for span in own] for own in spans]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip((anchor, whole, records), schema)],
                                          schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "whole", "copies", "first", "text"))):
                if size > how.bucket_bytes and row[0] != held[-1][0]:
                    yield judged(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[-1])
        if held:
            yield judged(held)

    return (texts.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(run, f"anchor long, whole long, spans {SPANS}"))


def _counted(texts: DataFrame, how: Windows) -> DataFrame:
    """Count windows one by one, for anchors with too many different pieces for one task."""
    def single(row: dict) -> tuple[np.ndarray, ...]:
        items = how.items(row["text"])
        at = np.arange(len(items) - how.width + 1)
        hashes = hashing.range_hash(hashing.prefix_sums(items), at, at + how.width).view(np.int64)
        same = [np.full(len(at), row[c]) for c in ("anchor", "whole", "copies", "first")]
        return *same[:2], at, hashes, *same[2:]

    windows = map_arrays(texts.select("anchor", "whole", "copies", "first", "text"), single,
                       "anchor long, whole long, begin int, window long, copies long, first long")
    again = (windows.groupBy("window").agg(F.sum("copies").alias("copies"), F.min("first").alias("first"))
             .where("copies > 1").drop("copies"))
    return (windows.drop("first", "copies").join(again, "window").groupBy("anchor", "whole")
            .agg(F.collect_list(F.struct("begin", (F.col("begin") + 1).alias("end"), "first")).cast(SPANS)
                 .alias("spans")))
