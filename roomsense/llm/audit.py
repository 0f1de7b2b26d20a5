"""How corpus filters overlap: what each removes in every order, alone, and of good or toxic texts.

Each filter keeps, for every part of the corpus and range of document ids, the sorted list
of documents that fail it. Differences and unions of these lists give what a filter removes
after others have run. Their sizes add up over the ranges, so no list grows with the corpus,
and texts are read only once for any number of orders.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomsense.llm.tables import ship_package, stored

FILTERS = "ABCDE"
#: Ids in one range.
RANGE = 1 << 12
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
SPACES = " \t\n\x0b\f\r"


def failures(text: Column) -> dict[str, Column]:
    """The filters that judge a text by itself: A fewer than 200 words, B under half of the words
    distinct, C over 2% capitals, D markup and currency signs."""
    words = F.split(F.btrim(text, F.lit(SPACES)), "[\\x20\\x09-\\x0D]+")
    count = F.when(F.btrim(text, F.lit(SPACES)) == "", 0).otherwise(F.size(words))
    return {"A": count < 200,
            "B": (count > 0) & (100 * F.size(F.array_distinct(words)) < 50 * count),
            "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
            "D": text.rlike("[#$%&*|]")}


def difference(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """What a sorted list holds beyond another one.

    Each id is looked up by a search that goes on from where the last one ended, so long
    stretches of the other list are skipped.
    """
    if len(one) == 0 or len(other) == 0:
        return one
    at = np.searchsorted(other, one)
    return one[other[np.minimum(at, len(other) - 1)] != one]


def _range_counts(lists: dict[str, np.ndarray], size: int) -> Iterator[tuple]:
    """Sizes for each filter and each set of filters before it: ``step_filter, before``, then the counts."""
    good, toxic = lists["good"], lists["toxic"]
    fails = {f: lists[f] for f in FILTERS}

    def held(ids: np.ndarray, others: np.ndarray) -> int:
        return len(ids) - len(difference(ids, others))

    alone = {}
    removed = {}
    # Each set of filters before a filter adds one filter to a smaller set.
    for name in FILTERS:
        left = {"": fails[name]}
        for other in FILTERS.replace(name, ""):
            left |= {before + other: difference(ids, fails[other]) for before, ids in left.items()}
        removed |= {(name, before): ids for before, ids in left.items()}
        alone[name] = len(left[FILTERS.replace(name, "")])
    union = {"": 0}
    for before in sorted({b for _, b in removed} | {FILTERS}, key=len)[1:]:
        union[before] = union[before[:-1]] + len(removed[before[-1], before[:-1]])
    for (name, before), ids in removed.items():
        after = "".join(sorted(before + name))
        shapley = sum(len(removed[name, b]) * factorial(len(b)) * factorial(len(FILTERS) - 1 - len(b))
                      for n, b in removed if n == name)
        yield (name, before, size - union[after], len(ids), len(fails[name]) - len(ids), alone[name],
               held(ids, good), held(ids, toxic), shapley)


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, filter_order, step`` and counts for every order of the five filters in every source.

    ``kept`` documents are left after the step; it ``removed`` some, while ``redundant`` ones fail its
    filter but were gone. ``unique_fails`` fail this filter only. ``good_lost`` and ``toxic_lost`` are the
    labelled ones among the removed. ``shapley`` sums what the filter removes over all orders.

    Filter E fails texts that a document with a smaller id has too, in any part. A null text is
    empty, a null source is the part '', and null ids count as the smallest. Rows that repeat an id count
    each on its own, by their texts; a document is good or toxic if any of its labels says so.
    """
    text = F.coalesce("text", F.lit(""))
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    rows = stored(documents.select(
        F.coalesce("source", F.lit("")).alias("part"), number.alias("number"), F.xxhash64(number, text).alias("id"),
        F.unhex(F.sha2(text, 256)).alias("digest"), *[c.alias(f) for f, c in failures(text).items()]), "judged")
    firsts = rows.groupBy("digest").agg(F.min("number").alias("number")).withColumn("first", F.lit(True))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("number")).agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    judged = (rows.join(firsts, ["digest", "number"], "left").withColumn("E", F.col("first").isNull())
              .join(marks, "number", "left"))
    names = [*FILTERS, "good", "toxic"]
    lists = judged.groupBy("part", F.floor(F.col("number") / RANGE).alias("range")).agg(
        F.count("*").alias("size"), *[F.array_sort(F.collect_list(F.when(F.col(n), F.col("id")))).alias(n) for n in names])
    ship_package(documents.sparkSession)

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [(row.part, *counts) for row in frame.itertuples() for counts in _range_counts(
                {n: np.asarray(getattr(row, n), np.int64) for n in names}, row.size)]
            yield (pd.DataFrame(found, columns=["part", "filter", "before", *COUNTS])
                   .groupby(["part", "filter", "before"], as_index=False).sum())

    columns = ", ".join(f"{c} long" for c in COUNTS)
    sizes = (lists.mapInPandas(counted, f"part string, filter string, before string, {columns}")
             .groupBy("part", "filter", "before").agg(*[F.sum(c).alias(c) for c in COUNTS]))
    orders = [("".join(order), step + 1, order[step], "".join(sorted(order[:step])))
              for order in permutations(FILTERS) for step in range(len(FILTERS))]
    steps = documents.sparkSession.createDataFrame(orders, "filter_order string, step int, filter string, before string")
    return sizes.join(F.broadcast(steps), ["filter", "before"]).select("part", "filter_order", "step", *COUNTS)
