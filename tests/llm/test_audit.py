"""The filter audit against a plain count of every order. All texts are made up for the test."""

from itertools import permutations

import numpy as np

from roomsense.llm import audit

COLUMNS = ["part", "filter_order", "step", *audit.COUNTS]


def plain_failures(rows: list[tuple]) -> list[set[str]]:
    found = []
    for number, text, _ in rows:
        text = text or ""
        words = text.split()
        failed = {"A"} if len(words) < 200 else set()
        failed |= {"B"} if 100 * len(set(words)) < 50 * len(words) else set()
        failed |= {"C"} if 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text) else set()
        failed |= {"D"} if set(text) & set("#$%&*|") else set()
        order = lambda n: -1 if n is None else n
        failed |= {"E"} if any((t or "") == text and order(n) < order(number) for n, t, _ in rows) else set()
        found.append(failed)
    return found


def plain_audit(rows: list[tuple], good: set[int], toxic: set[int]) -> set[tuple]:
    failed, found = plain_failures(rows), set()
    for part in {r[2] or "" for r in rows}:
        own = [(r[0], f) for r, f in zip(rows, failed) if (r[2] or "") == part]
        steps = {}
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [n for n, f in left if name in f]
                left = [(n, f) for n, f in left if name not in f]
                steps[order, step] = (len(left), len(gone), sum(name in f for _, f in own) - len(gone),
                                      sum(f == {name} for _, f in own), sum(n in good for n in gone),
                                      sum(n in toxic for n in gone))
        for (order, step), counts in steps.items():
            shapley = sum(c[1] for (o, s), c in steps.items() if o[s - 1] == order[step - 1])
            found.add((part, order, step, *counts, shapley))
    return found


def test_every_order_equals_a_plain_count(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(150):
        words = rng.choice(["ab", "cd", "EFG", "h%", *map(str, range(400))], rng.choice([20, 210, 450]))
        rows.append((i * 397, " ".join(words), ["x", "y", None][i % 3]))
    rows += [(90000 + i, rows[i * 4][1], "x") for i in range(20)]
    rows += [(7, None, "x"), (8, "", "x"), (9, " \n", "lone"), (9, "same id, other text", "y"), (9, "same id, other text", "y"),
             (None, "no id", "y"), (None, "no id", "y"), (10, "no id", "y"), (11, "w " * 60_000, "long")]
    documents = spark.createDataFrame([(*r, True, "x") for r in rows], "doc_id long, text string, source string, A boolean, id string")
    good, toxic = {r[0] for r in rows[::3] if r[0]}, {r[0] for r in rows[::5] if r[0]}
    labels = spark.createDataFrame([(n, int(n in good), int(n in toxic)) for n in good | toxic] + [(7, None, None), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    found = audit.audit_filters(documents, labels)
    assert found.columns == COLUMNS
    found = [tuple(r) for r in found.collect()]
    assert len(found) == 600 * 5 and set(found) == plain_audit(rows, good, toxic)
    assert audit.audit_filters(documents.limit(0), labels).count() == 0
    assert audit.audit_filters(documents.limit(2), labels.limit(0)).count() > 0
