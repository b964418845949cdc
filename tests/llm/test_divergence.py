"""Divergence between sources against plain integer arithmetic."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from runoff.llm import divergence


def expected(rows):
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
        groups[lang or ""].add(source or "")
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= 10]
        own = {s: {t: counts[lang, s][t] for t in kept} for s in sources}
        own[None] = {t: sum(own[s][t] for s in sources) for t in kept}
        size = {s: sum(x.values()) + 2 * len(kept) for s, x in own.items()}
        p = {s: {t: 1 + 10**9 * (n + 2) // size[s] for t, n in x.items()} for s, x in own.items()}
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for s in sources:
            pairs = [(sum(f(p[s][t], p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(f(p[s][t], p[None][t]), t) for t in kept if own[s][t] > 0 and p[s][t] > p[None][t]]
            for part, items in (("pair", pairs), ("term", terms)):
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                out |= {(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(items, 1) if part == "pair" or rank <= 10}
    return out


def test_pairs_and_terms_match_plain_arithmetic(spark):
    chance = random.Random(13)
    words = [chance.choice(["ab", "Éa", "zz", "日本", "Q"]) + "abcdefghij"[i % 10] * (i // 10 + 1) for i in range(60)]
    rows = [(" ".join(words[min(59, int(chance.paretovariate(0.6)))] for _ in range(chance.randrange(60))) + " x1y-z", chance.choice(["en", None, "de"]), chance.choice(["a", "b", "Ü", None])) for _ in range(300)]
    rows += [(None, "xx", "only"), ("never seen", "yy", "a"), ("", "yy", "b"), ("", "en", "silent")] + rows[:40]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "text string, lang string, source string, term string, n int").repartition(5)
    found = [tuple(r) for r in divergence.audit(docs).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows)
    assert divergence.audit(docs.limit(0)).count() == 0


def test_skyband_holds_the_first_terms_of_every_monotone_ranking():
    chance = np.random.default_rng(14)
    n, total = chance.zipf(1.5, 5000).clip(max=10**6), chance.zipf(1.3, 5000).clip(max=10**6)
    spelling = chance.permutation(5000)
    kept = divergence.undominated(n, total, spelling, 10)
    at_least = [((n >= n[i]) & (total <= total[i]) & (spelling < spelling[i])).sum() for i in range(5000)]
    assert set(kept) == {i for i, count in enumerate(at_least) if count < 10}


def test_shares_of_very_large_counts_stay_exact():
    counts, tokens = np.array([0, 10**12, 9 * 10**14]), 10**15
    assert divergence.shares(counts, tokens, 10**9).tolist() == [1 + 10**9 * (c + 2) // (tokens + 2 * 10**9) for c in counts.tolist()]


def test_counts_are_passed_on_in_parts(spark, monkeypatch):
    monkeypatch.setattr(divergence, "HELD_TERMS", 3)
    rows = [("a b c d e f a", "en", "s")] * 4
    found = Counter()
    for r in divergence.count_terms(spark.createDataFrame(rows, "text string, lang string, source string")).where("term IS NOT NULL").collect():
        found[r.term] += r.n
    assert found == {"a": 8, **dict.fromkeys("bcdef", 4)}
