"""Repeated strings, passages and near copies against brute force over small rows made up for the tests."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from roomsense.llm import hashing, jaccard, passages, suffixes, windows

random.seed(5)
VOCABULARY = [random.choice(["ab", "cé", "x", "long-word"]) + str(i) for i in range(400)]


def words(n):
    return random.choices(VOCABULARY, k=n)


def rows():
    shared, base = words(70), words(120)
    texts = [" ".join(words(60) + shared + words(30)), " ".join(shared), "\n".join(words(20) + shared),
             " ".join(base), " ".join(base), " ".join(base[:60] + ["edit"] + base[61:]), " ".join(base[:100]).upper(),
             "aaaa" * 120, "ab " * 200, "", " \n\t", None, "one two", "ONE two", "é" * 150, " ".join(words(3000) + shared)]
    return list(enumerate(texts))


ROWS = rows()
SCHEMA = "doc_id long, text string, row string, spans string, anchor string"


@pytest.fixture(scope="module")
def documents(spark):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "r", "s", "a") for i, t in ROWS], SCHEMA).repartition(3)


def covered(starts, size, width):
    marks = [False] * size
    for start in starts:
        marks[start:start + width] = [True] * width
    return marks


@pytest.mark.parametrize("crowd", [20_000, 0])
def test_repeated_strings(documents, monkeypatch, crowd):
    monkeypatch.setattr(windows.Windows, "__init__", with_crowd(crowd))
    data = {i: (t or "").encode() for i, t in ROWS}
    seen = Counter(d[k:k + 50] for d in data.values() for k in range(len(d) - 49))
    for row in suffixes.remove_repeated_strings(documents, 50).collect():
        d = data[row["doc_id"]]
        gone = covered([k for k in range(len(d) - 49) if seen[d[k:k + 50]] > 1], len(d), 50)
        assert bytes(row["kept"]) == bytes(b for b, g in zip(d, gone) if not g)
        assert (row["n_bytes"], row["n_removed"]) == (len(d), sum(gone))
        assert row["n_spans"] == sum(g and not before for before, g in zip([False, *gone], gone))


def with_crowd(crowd, init=windows.Windows.__init__):
    return lambda self, *args, **given: init(self, *args, **{**given, "crowd": crowd})


@pytest.mark.parametrize("crowd", [20_000, 0])
def test_repeated_passages(documents, monkeypatch, crowd):
    monkeypatch.setattr(windows.Windows, "__init__", with_crowd(crowd))
    data = {i: (t or "").split() for i, t in ROWS}
    first = {}
    for i, d in data.items():
        for k in range(len(d) - 19):
            first.setdefault(tuple(d[k:k + 20]), i)
    for row in passages.remove_repeated_passages(documents, 20).collect():
        d = data[row["doc_id"]]
        gone = covered([k for k in range(len(d) - 19) if first[tuple(d[k:k + 20])] < row["doc_id"]], len(d), 20)
        assert row["text"] == " ".join(w for w, g in zip(d, gone) if not g)
        assert (row["n_words"], row["n_removed"]) == (len(d), sum(gone))


def test_near_duplicates(documents):
    sets = {}
    for i, t in ROWS:
        w = (t or "").encode().translate(hashing.LOWER).split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = jaccard.link_near_duplicates(documents).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
        i: (len(sets[i]), group[i]) for i in sets}
    assert len(set(group.values())) < len(group)


@pytest.mark.parametrize("held, streamed", [(1024, 1024), (3, 2)])
def test_near_duplicates_in_blocks(spark, monkeypatch, held, streamed):
    """Chains of near copies that also share a passage, a repeated id and rows without id or text."""
    monkeypatch.setattr(jaccard, "HELD", held)
    monkeypatch.setattr(jaccard, "STREAMED", streamed)
    rng = np.random.default_rng(3)
    common, rows = [f"c{k}" for k in range(40)], [(None, "a b c d e f"), (900, None), (900, "x y z"), (901, "x y z")]
    for family in range(6):
        own = [f"f{family}w{k}" for k in range(10 + 4 * family)]
        for step in range(5):
            own[rng.integers(len(own))] = f"n{family}s{step}"
            rows.append((family + 10 * step, " ".join(common + own)))
    sets = {i: {tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)} for i, t in rows[4:]}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = jaccard.link_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent=85).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == group | {None: None, 900: 900, 901: 900}
    assert len(found) == len(rows) and 1 < len(set(group.values())) < len(group)


def test_each_text_of_a_small_cluster_is_fetched_once(spark):
    """Members of several sizes and groups share one cell, in which each stands once."""
    clusters = spark.createDataFrame(
        [((0, 0, 100), (n, n, 60 + 10 * n)) for n in range(1, 9)],
        "lead struct<node: long, sign: long, size: int>, member struct<node: long, sign: long, size: int>")
    groups = spark.createDataFrame([(1, 1), (2, 1)], "node long, component long")
    cells = jaccard._outside_largest_group(clusters, groups, 75).collect()
    assert sorted(r["node"] for r in cells) == list(range(1, 9))
    assert len({r["cell"] for r in cells}) == 1


def test_suffix_array_and_common_prefixes():
    rng = np.random.default_rng(0)
    for _ in range(300):
        text = rng.integers(1, rng.integers(2, 6), rng.integers(1, 60))
        array = suffixes.suffix_array(text)
        assert array.tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
        before, common = suffixes.common_prefixes(text, array)
        for j, i in zip(array, array[1:]):
            length = next((k for k, (a, b) in enumerate(zip(text[i:], text[j:])) if a != b), len(text) - max(i, j))
            assert (before[i], common[i]) == (j, length)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for operator in (suffixes.remove_repeated_strings, passages.remove_repeated_passages, jaccard.link_near_duplicates):
        assert operator(empty).count() == 0
