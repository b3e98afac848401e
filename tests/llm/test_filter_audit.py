"""The audit of filter orders against running every order row by row, on made-up rows."""
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

from sensorium.llm import filter_audit

RULES = {
    "A": lambda text, words: len(words) < 100,
    "B": lambda text, words: 100 * len(set(words)) < 80 * len(words),
    "C": lambda text, words: 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
    "D": lambda text, words: bool(re.search(r"[#$%&*|]", text)),
}


def run_every_order(rows, labels):
    """Counts by part, order and step; ``rows`` are (doc_id, text, part)."""
    first = {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(first.get(text or "", i), i)
    parts = defaultdict(list)
    for i, text, part in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {f for f, rule in RULES.items() if rule(text, words)} | ({"E"} if i is not None and first[text] < i else set())
        parts[part or ""].append((failed, *labels.get(i, (0, 0))))
    expected = {}
    for part, members in parts.items():
        removed, steps = Counter(), {}
        for order in permutations("ABCDE"):
            left = members
            for step, f in enumerate(order, 1):
                gone = [m for m in left if f in m[0]]
                left = [m for m in left if f not in m[0]]
                removed[f] += len(gone)
                steps["".join(order), step] = (
                    len(left), len(gone), sum(f in m[0] for m in members) - len(gone), sum(m[0] == {f} for m in members),
                    sum(m[1] for m in gone), sum(m[2] for m in gone))
        for (order, step), counts in steps.items():
            expected[part, order, step] = (*counts, removed[order[step - 1]])
    return expected


def test_every_order_is_counted(spark):
    rng = random.Random(21)
    words = [f"w{i}" for i in range(150)] + ["É", "x y"]
    rows = []
    for i in range(120):
        text = " ".join(rng.sample(words, 130)) if rng.random() < 0.6 else " ".join(rng.choices(words[:40], k=rng.choice([5, 120])))
        text = text.upper() if rng.random() < 0.2 else text
        rows.append((i, text + rng.choice(["", "", " a|b", "\n"]), rng.choice(["en", "de", "", None])))
    rows += [(i + 200, rows[i % 7][1], "en") for i in range(40)]  # many copies of few texts
    rows += [(500, None, None), (501, "", "en"), (3, rows[3][1], "en"), (None, rows[0][1], "de"), (None, None, "de")]
    labels = {i: (rng.random() < 0.5, rng.random() < 0.2) for i in range(0, 240, 3)}
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id LONG, text STRING, lang STRING, failed INT")
    marks = spark.createDataFrame([(i, int(q), int(t)) for i, (q, t) in labels.items()] + [(7, None, None)],
                                  "doc_id LONG, quality INT, toxic INT")
    out = filter_audit.audit_filters(filter_audit.document_failures(docs), marks).collect()
    expected = run_every_order(rows, labels)
    assert len(out) == len(expected)
    assert {tuple(r[:3]): tuple(r[3:]) for r in out} == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "en")], "doc_id LONG, text STRING, lang STRING")
    labels = spark.createDataFrame([], "doc_id LONG, quality INT, toxic INT")
    failures = filter_audit.document_failures
    assert filter_audit.audit_filters(failures(docs.limit(0)), labels).count() == 0
    assert {(r["good_lost"], r["toxic_lost"]) for r in filter_audit.audit_filters(failures(docs), labels).collect()} == {(0, 0)}
