"""Removal by quality filters against applying them one after the other."""

import random
from collections import Counter
from itertools import permutations

import re

from runoff.llm import filter_audit


def fails(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    capitals = len(re.findall("[A-Z]", text))
    checks = [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * capitals > 10 * len(text), re.search(r"[#$%&*|]", text), text in earlier]
    return {name for name, x in zip("ABCDE", checks) if x}


def expected(rows, labels):
    """The audit's rows, found by applying every order to every document."""
    seen, parts = set(), {}
    for doc_id, text, lang in sorted(rows, key=lambda r: r[0]):
        parts.setdefault(lang or "", []).append((fails(text or "", seen), labels.get(doc_id, (None, None))))
        seen.add(text or "")
    out = {}
    for part, docs in parts.items():
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                removed = [d for d in left if name in d[0]]
                kept = [d for d in left if name not in d[0]]
                redundant = sum(name in d[0] for d in docs) - len(removed)
                alone = sum(d[0] == {name} for d in docs)
                out[part, "".join(order), step] = [len(kept), len(removed), redundant, alone, sum(d[1][0] == 1 for d in removed), sum(d[1][1] == 1 for d in removed)]
                shapley[name] += len(removed)
                left = kept
        for (own, order, step), row in out.items():
            if own == part:
                row.append(shapley[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def audited(docs, labels):
    found = filter_audit.interactions(filter_audit.failed_sets(docs, labels)).collect()
    return {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley) for r in found}


def test_every_order_matches_plain_filtering(spark):
    chance = random.Random(12)
    make = lambda n, pool: " ".join(chance.choice(["w", "W", "é"]) + str(chance.randrange(pool)) for _ in range(n))
    texts = [make(chance.choice([20, 99, 100, 150]), chance.choice([60, 5000])) + chance.choice(["", "", " #", "\x0b|\x1c"]) for _ in range(60)]
    texts += [None, "", " \n", "A" * 10, "Aaaaaaaaaa", "\x85", *texts[:15], texts[0]]
    rows = [(100 - i, t, chance.choice(["en", "de", None, ""])) for i, t in enumerate(texts)]
    labels = {100 - i: (chance.choice([0, 1, None]), chance.choice([0, 1, None])) for i in range(0, len(rows), 2)}
    docs = spark.createDataFrame([(*r, 7, "clash") for r in rows], "doc_id long, text string, lang string, failed int, good string")
    found = audited(docs, spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int"))
    assert found == expected(rows, labels) and len(found) == 3 * 120 * 5


def test_empty_tables_and_repeated_rows(spark, docs):
    labels = spark.createDataFrame([(3, 1, 0), (3, 1, 1)], "doc_id long, quality int, toxic int")
    assert audited(docs.limit(0), labels) == {}
    found = audited(docs, labels.limit(0))
    assert sum(v[0] + v[1] for (_, order, step), v in found.items() if order == "ABCDE" and step == 1) == docs.count()
    # The text of document 3 is in five rows, one of which counts as the first.
    assert sum(v[1] for (_, order, step), v in found.items() if order == "EABCD" and step == 1) == 3 + 1 + 1
