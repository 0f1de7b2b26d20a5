"""Mixing sources to target weights by systematic sampling.

Each document of a source expects the same number of copies, its source's target
over its source's size. Along one order of the source's documents these
expectations are summed from a random offset, and a document is emitted once for
each integer the sum passes. The order goes by size, so documents taken and passed
over are alike and the words taken stay near the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomsense.llm.tables import broadcast_if_small, stored

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of one source and size band are numbered in this many separate groups.
GROUPS = 32


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: float) -> DataFrame:
    """Share the total of ``source, source_size`` rows by weight.

    Sources take the weights in turn by code point order, null last. No target
    exceeds ``most`` times its source's size; what is cut is shared out again by weight.
    With the sources in the order in which they reach their limit, the share of one
    unit of weight is the greatest that any source could still be given.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(most))
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (sizes.withColumn("weight", weight)
            .withColumn("total", F.sum("source_size").over(everything))
            .withColumn("unit", (F.col("total") - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
                        / F.sum("weight").over(onward))
            .withColumn("unit", F.max("unit").over(everything))
            .select("source", "source_size",
                    F.least(limit, F.col("unit") * F.col("weight")).alias("target")))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: float = 3.0,
                seed: int = 11) -> DataFrame:
    """Add ``size, source_size, target, copies, taken`` to each document.

    ``copies`` is how often the mix holds the document and ``taken`` the words this
    takes. Null texts and texts without words have size 0 and take nothing; a null
    source is a source like any other. Rows that repeat an id are numbered each on its
    own. The same rows and seed give the same mix.
    """
    cell = ["source", "band", "lane"]
    given = [c for c in documents.columns if c not in ("size", "source_size", "target", "copies", "taken")]
    # The given columns stay in one struct, so that none of them meets a working column of its name.
    sized = (documents.select(F.struct(*given).alias("given"), "source", "doc_id", "text")
             .withColumn("size", word_count(F.col("text")))
             .withColumn("band", F.floor(4 * F.log2(F.col("size") + 1.0)))
             .withColumn("lane", F.pmod(F.xxhash64("doc_id"), F.lit(GROUPS))).drop("text"))
    cells = stored(sized.groupBy(*cell).agg(F.count("*").alias("rows"), F.sum("size").alias("words")), "cells")
    targets = source_targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    ahead = (Window.partitionBy("source").orderBy(F.desc("band"), "lane")
             .rowsBetween(Window.unboundedPreceding, -1))
    placed = (cells.withColumn("ahead", F.coalesce(F.sum("rows").over(ahead), F.lit(0)))
              .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))))
    placed = stored(placed.select(*(F.col(c).alias(f"cell_{c}") for c in cell),
                                  "ahead", "source_size", "target"), "placed")
    inside = Window.partitionBy(*cell).orderBy(F.desc("size"), "doc_id")
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    expected = F.coalesce(F.try_divide("target", F.col("source_size").cast("double")), F.lit(0.0))
    last = F.col("ahead") + F.col("number")
    return (sized.withColumn("number", F.row_number().over(inside))
            .join(broadcast_if_small(placed), [F.col(c).eqNullSafe(F.col(f"cell_{c}")) for c in cell])
            .withColumn("copies", F.floor(last * expected + offset) - F.floor((last - 1) * expected + offset))
            .withColumn("taken", F.col("copies") * F.col("size"))
            .select(*[F.col("given")[c].alias(c) for c in given], "size", "source_size", "target", "copies", "taken"))
