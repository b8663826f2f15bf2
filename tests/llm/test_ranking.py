import itertools
import math
import random
import re
from collections import Counter

import pyarrow as pa

from lakekit.llm import ranking
from lakekit.llm.ranking import search
from lakekit.session import store

DOCS, ITEMS = "doc_id long, text string, score int, `rank` string, key int", "item_id long, text string, weight int"


def brute_force(docs, items, places=50):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    n, total = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    asked = {}
    for item_id, text in items:
        asked.setdefault(item_id, set()).update(terms(text))
    rows = []
    for item_id, wanted in asked.items():
        scored = []
        for doc_id, counts in held:
            m = 50 + 50 * sum(counts.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1_000_000_000 * counts[t] // (1000 * counts[t] + 20 * m)) for t in wanted if counts[t])
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored)[:places], 1)]
    return sorted(rows, key=repr)


def run(table, docs, items, **options):
    got = search(table([(i, t, 7, "x", 1) for i, t in docs], DOCS).repartition(3), table([(i, t, 5) for i, t in items], ITEMS), **options)
    return sorted(map(tuple, got.collect()), key=repr)


def made_up(rng, count, most):
    words = ["Tree", "tree", "öl", "x9", "the"] + [f"w{int(rng.paretovariate(0.6))}" for _ in range(2000)]
    return [rng.choice([" ", "-", "\n"]).join(rng.choices(words, k=rng.randrange(most))) for _ in range(count)]


def test_same_as_brute_force(table, monkeypatch):
    rng = random.Random(5)
    docs = [*enumerate(made_up(rng, 2500, 80)), (5000, None), (5001, ""), (5002, "tree " * 30_000 + "w3 w4"), (None, "tree öl x9")]
    items = [*enumerate(made_up(rng, 60, 25)), (100, None), (101, "nowhere-else"), (None, "tree"), (3, "x9 öl")]
    assert run(table, docs, items) == brute_force(docs, items)
    monkeypatch.setattr(ranking, "BLOCK", 7)
    assert run(table, docs, items, places=3) == brute_force(docs, items, 3)


def test_copies_and_ties(table):
    docs = [(i, "same old words") for i in range(300)] + [(i + 300, f"other {i}") for i in range(400)] + [(5, "same old words")]
    assert run(table, docs, [(1, "old words"), (2, "other")]) == brute_force(docs, [(1, "old words"), (2, "other")])


def test_empty_tables(table):
    assert run(table, [], [(1, "a")]) == []
    assert run(table, [(1, "a")], []) == []
    assert run(table, [(1, "...")], [(1, "a")]) == []


def test_terms_are_cut_like_the_pattern():
    rng = random.Random(8)
    alphabet = [chr(c) for c in range(128)] + list("aZ09" * 20) + ["é", "É", "語", " ", "\U0001f333"]
    texts = ["", "Ab", "ab", "", "x" * 64, "x" * 65, "X" * 65 + "-" + "x" * 66, "12345678", "123456789", "."]
    texts += ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(500)]
    expected = [re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)) for t in texts]
    rows = pa.array([t.encode() for t in ["cut off", *texts]], pa.large_binary()).slice(1)
    terms, ends = ranking.hashed_terms(rows)
    assert [b - a for a, b in itertools.pairwise(ends)] == [len(e) for e in expected]
    flat = [term for e in expected for term in e]
    assert len(set(zip(flat, terms))) == len(set(flat)) == len(set(terms))


def test_texts_are_not_searched_for_terms_by_pattern(table, monkeypatch):
    """A pattern search over every text took most of the time, and a filter on its result did it again."""
    plans = []
    monkeypatch.setattr(ranking, "store", lambda df, name: plans.append(df) or store(df, name))
    plans.append(search(table([(1, "a b")], "doc_id long, text string"), table([(1, "a")], "item_id long, text string")))
    assert not any("regexp" in df._jdf.queryExecution().optimizedPlan().toString() for df in plans)
