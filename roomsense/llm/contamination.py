"""Finding benchmark texts in documents by greedy string tiling.

Documents that share enough word runs with a benchmark text are tiled against it:
the longest common run that is still free on both sides is marked, again and again.
The share of the benchmark text under tiles tells a leak, whatever the order of its
passages in the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsense.llm import hashing
from roomsense.llm.tables import broadcast_if_small, map_arrays, map_rows, stored

#: Cells of the filter that spares most word runs the join; its size does not depend on the data.
FILTER_CELLS = 1 << 22
#: Benchmark texts of all candidates together that may be broadcast.
BROADCAST_BYTES = 50_000_000


def run_hashes(data: bytes, words: int) -> np.ndarray:
    """Karp-Rabin hashes of all runs of ``words`` lower-cased words, in text order.

    A shorter text is one run; a text without words has none.
    """
    found = hashing.word_hashes(data.translate(hashing.LOWER))
    width = min(words, len(found))
    starts = np.arange(len(found) - width + 1 if width else 0)
    return hashing.range_hash(hashing.prefix_sums(found), starts, starts + width)


def free_starts(starts: np.ndarray, used: np.ndarray, length: int) -> np.ndarray:
    """Those of the starts from which ``length`` words are all free."""
    taken = np.concatenate(([0], np.cumsum(used)))
    starts = starts[starts + length <= len(used)]
    return starts[taken[starts + length] == taken[starts]]


def tiled_words(test: bytes, text: bytes, least: int) -> tuple[int, int]:
    """Words of ``test`` covered by tiles of at least ``least`` words, and all its words.

    The longest common run with all its words free is marked first; of equally long ones
    that which comes first in ``test``, then in ``text``. Memory grows with the two texts
    and not with the number of their matches.
    """
    sums, used = [], []
    for data in (test, text):
        found = hashing.word_hashes(data.translate(hashing.LOWER))
        sums.append(hashing.prefix_sums(found))
        used.append(np.zeros(len(found), bool))
    size, longest = len(used[0]), min(map(len, used))
    least = min(least, size)
    starts = [np.arange(len(u)) for u in used]

    def common(length: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Starts and hashes of the free runs that both texts have."""
        free = [free_starts(s, u, length) for s, u in zip(starts, used)]
        runs = [hashing.range_hash(s, f, f + length) for s, f in zip(sums, free)]
        both = np.intersect1d(*runs)
        return [(f[shared], r[shared]) for f, r in zip(free, runs) for shared in [np.isin(r, both)]]

    while 0 < least <= longest:
        starts = [found for found, _ in common(least)]
        if not len(starts[0]):
            break
        low = least
        while low < longest:
            middle = (low + longest + 1) // 2
            low, longest = (middle, longest) if len(common(middle)[0][0]) else (low, middle - 1)
        (ours, our_runs), (theirs, their_runs) = common(longest)
        places: dict[int, list[int]] = {}
        for at, run in zip(theirs[::-1].tolist(), their_runs[::-1].tolist()):
            places.setdefault(run, []).append(at)
        for at, run in zip(ours.tolist(), our_runs.tolist()):
            while places[run] and not used[0][at:at + longest].any():
                other = places[run].pop()
                if not used[1][other:other + longest].any():
                    used[0][at:at + longest] = used[1][other:other + longest] = True
        longest -= 1
    return int(used[0].sum()), size


def find_leaks(documents: DataFrame, benchmark: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id, item_id, n_words, n_tiled`` for each benchmark text that a document holds.

    A text counts as held if tiles of at least ``words`` words cover ``percent`` of its words.
    A-Z are lower-cased. A benchmark text of fewer words than a tile is held by documents that
    have the same words and no others. Null texts and texts without words match nothing. Rows
    without an id are not reported. Where ids repeat with different texts, each text is
    compared, and the best covered one is reported.
    """
    def seeds(name: str, cells: np.ndarray | None = None):
        def find(row: dict) -> tuple[np.ndarray, ...]:
            found = run_hashes(row["text"] or b"", words)
            if cells is not None:
                found = found[cells[found % np.uint64(FILTER_CELLS)]]
            found, times = np.unique(found[:None if row[name] is not None else 0], return_counts=True)
            return found.view(np.int64), np.full(len(found), row[name] or 0), times
        return find

    tests = (benchmark.select("item_id", "text").where("item_id IS NOT NULL").distinct()
             .withColumn("test_id", F.xxhash64("item_id", "text")))
    test_seeds = stored(map_arrays(tests, seeds("test_id"), "seed long, test_id long, times long"), "seeds")
    cells = np.zeros(FILTER_CELLS, bool)
    taken = test_seeds.select(F.pmod("seed", F.lit(FILTER_CELLS)).cast("int").alias("cell")).distinct().toPandas()
    cells[taken["cell"].to_numpy()] = True
    found = map_arrays(documents.select("doc_id", "text"), seeds("doc_id", cells), "seed long, doc_id long, times long")
    runs = test_seeds.groupBy("test_id").agg(F.sum("times").alias("runs"))
    # Every tiled word lies in a shared run, and a run has ``words`` words, so no text that tiling would report is lost.
    shared = (found.drop("times").join(test_seeds, "seed").groupBy("doc_id", "test_id").agg(F.sum("times").alias("shared"))
              .join(runs, "test_id").where(F.col("shared") * 100 * words >= F.col("runs") * percent))
    wanted = (shared.join(tests.withColumnRenamed("text", "test"), "test_id")
              .groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "test")).alias("tests")))

    def tile(row: dict) -> Iterator[tuple]:
        text = row["text"] or b""
        for test in row["tests"]:
            tiled, size = tiled_words(test["test"].encode(), text, words)
            if 100 * tiled >= percent * size:
                yield row["doc_id"], test["item_id"], size, tiled

    size = F.aggregate("tests", F.lit(0).cast("long"), lambda total, test: total + F.octet_length(test["test"]))
    candidates = broadcast_if_small(stored(wanted, "candidates"), BROADCAST_BYTES, size)
    found = map_rows(documents.select("doc_id", "text").join(candidates, "doc_id"), tile,
                     "doc_id long, item_id long, n_words long, n_tiled long")
    best = F.max_by(F.struct("n_words", "n_tiled"), F.struct(F.col("n_tiled") / F.col("n_words"), "n_words"))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")
