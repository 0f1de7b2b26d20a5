"""Tiling of benchmark texts against a plain version. All texts are made up for the tests."""

import numpy as np

from roomsense.llm import contamination


def plain_tiling(test, text, least):
    """Mark the longest free common run, the first of equals, until none is left."""
    used_a, used_b = [False] * len(test), [False] * len(text)
    while True:
        best = (0, 0, 0)
        for i in range(len(test)):
            for j in range(len(text)):
                n = 0
                while (i + n < len(test) and j + n < len(text) and test[i + n] == text[j + n]
                       and not used_a[i + n] and not used_b[j + n]):
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < least:
            return sum(used_a), len(test)
        used_a[i:i + n] = used_b[j:j + n] = [True] * n


def random_texts(rng):
    kinds = int(rng.integers(1, 5))
    return [[f"w{w}" for w in rng.integers(0, kinds, rng.integers(5, 26))] for _ in range(2)]


def test_tiling_equals_plain_version():
    rng = np.random.default_rng(5)
    for _ in range(300):
        test, text = random_texts(rng)
        assert contamination.tiled_words(" ".join(test).encode(), " ".join(text).encode(), 5) == plain_tiling(test, text, 5)


def test_no_leak_is_lost_before_tiling(spark):
    rng = np.random.default_rng(6)
    texts = [random_texts(rng) for _ in range(40)]
    documents = [(i, " ".join(text)) for i, (_, text) in enumerate(texts)]
    tests = [(i, " ".join(test)) for i, (test, _) in enumerate(texts)]
    want = set()
    for i, text in documents:
        for j, test in tests:
            tiled, size = plain_tiling(test.split(), text.split(), 5)
            if 100 * tiled >= 75 * size:
                want.add((i, j, size, tiled))
    found = contamination.find_leaks(spark.createDataFrame(documents, "doc_id long, text string"),
                                     spark.createDataFrame(tests, "item_id long, text string"))
    assert {tuple(r) for r in found.collect()} == want and len(want) > 20


def test_short_and_repeated_benchmark_texts(spark):
    long = "one two three four five six seven"
    documents = spark.createDataFrame([(1, "Forty  TWO"), (2, "forty two and more"), (3, long), (3, long), (4, None), (5, " ")],
                                      "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "forty two"), (2, long), (2, long), (2, "other words of the same item"), (3, ""),
                                       (4, None), (None, long)], "item_id long, text string")
    found = contamination.find_leaks(documents, benchmark).collect()
    assert sorted(tuple(r) for r in found) == [(1, 1, 2, 2), (3, 2, 7, 7)]


def test_many_equal_words():
    assert contamination.tiled_words(b"a " * 300, b"a " * 20_000, 5) == (300, 300)
