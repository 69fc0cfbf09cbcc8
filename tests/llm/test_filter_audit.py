"""The filter audit against filters that are applied one after the other."""

import random
import re
from itertools import permutations

from statefold.llm import filter_audit
from statefold.llm.filter_audit import audit_filters


def plainly(rows, labels):
    """All documents are kept in lists and filtered in every order."""
    first, docs = {}, []
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    for i, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": i is not None and first[text] < i,
        }
        docs.append((source or "", {f for f in fails if fails[f]}, *(i is not None and any(n == i and v[k] == 1 for n, *v in labels) for k in (0, 1))))
    out = {}
    for part in {d[0] for d in docs}:
        for order in permutations("ABCDE"):
            left = mine = [d for d in docs if d[0] == part]
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[1]], [d for d in left if f not in d[1]]
                fail = [d for d in mine if f in d[1]]
                out[part, "".join(order), step] = [
                    len(left), len(gone), len(fail) - len(gone), sum(d[1] == {f} for d in fail), sum(d[2] for d in gone), sum(d[3] for d in gone)
                ]
    removed = {}
    for (part, order, step), row in out.items():
        key = part, order[step - 1]
        removed[key] = removed.get(key, 0) + row[1]
    return {k: (*row, removed[k[0], k[1][k[2] - 1]]) for k, row in out.items()}


def test_all_orders(spark, monkeypatch):
    rng = random.Random(8)
    vocabulary = [f"w{k}" for k in range(900)]

    def text():
        words = rng.choices(vocabulary[: rng.choice([90, 900])], k=rng.choice([0, 3, 199, 200, 260]))
        return " ".join(words + rng.choice([[], [], ["A" * 40], ["#"], ["É"]]))

    rows = [(i, text(), rng.choice(["a", "b", "", None])) for i in range(120)]
    rows += [(200 + i, rows[rng.choice([0, 0, 1, 2, 3])][1], rng.choice("ab")) for i in range(60)]
    rows += [(300, None, "a"), (301, "", "b"), (None, rows[0][1], "a"), (None, None, None), (5, rows[5][1], "b"), rows[7], (302, "x y\x1cz " * 300, "c")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 250, 2)] + [(4, 1, 0), (4, 0, 1), (None, 1, 1)]
    documents = spark.createDataFrame([(*r, "k", 1) for r in rows], "doc_id long, text string, source string, part string, good long").repartition(3)
    labelled = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    want = plainly(rows, labels)
    for counters in (16, 1):  # with few counters, most texts are possible repeats
        monkeypatch.setattr(filter_audit, "COUNTERS_PER_TEXT", counters)
        got = {tuple(r)[:3]: tuple(r)[3:] for r in audit_filters(documents, labelled).collect()}
        assert got == want
    assert audit_filters(documents.limit(0), labelled).count() == 0
