"""Phrase mining against plain counting. All texts are made up for the test."""

import re
from collections import Counter, defaultdict

import numpy as np

from roomsense.llm import phrases


def plain_phrases(rows: list[tuple], least: int, share: int, most: int) -> set[tuple]:
    counts, total, found = defaultdict(Counter), Counter(), set()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        gone = {p[i:i + n] for p, a in frequent.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                if 100 * a >= share * f[p[i:i + n]]}
        kept = []
        for p, a in frequent.items():
            if p not in gone:
                score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:most], 1):
            found.add((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return found


def test_phrases_equal_plain_counting(spark):
    rng = np.random.default_rng(6)
    words = [*"abcdefgh", "É", "New", "York", "é", "x\x0b", " ", "w.", "v,", "u\n", "t\t", " "]
    chance = 1 / np.arange(1, len(words) + 1)
    rows = [(" ".join(rng.choice(words, rng.integers(1, 80), p=chance / chance.sum())), ["en", "de", None][i % 3])
            for i in range(400)]
    rows += [(" ".join(f"w{i}" for i in range(100)), "en")] * 40
    rows += [(None, "en"), ("", "fr"), (" . ", "fr"), ("one", "it"), ("ab " * 30_000, "long"), ("a b", "en"), ("a b", "en")]
    documents = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, n long, phrase string")
    for most in (2000, 25):
        found = [tuple(r) for r in phrases.mine_phrases(documents.repartition(5), most=most).collect()]
        expected = plain_phrases(rows, 30, 80, most)
        assert len(found) == len(expected) and set(found) == expected
    assert phrases.mine_phrases(documents.limit(0)).count() == 0
