"""Greedy string tiling against a direct search for the longest free match."""

import random
import re

from lakekit.llm.contamination import benchmark_overlaps


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def brute_tiling(doc, item, least):
    """Number of words and tiles, by repeatedly searching all free places for the longest match."""
    doc, item, covered, count = list(doc), list(item), 0, 0
    while True:
        best = (0, 0, 0)
        for p in range(len(doc)):
            for q in range(len(item)):
                n = 0
                while p + n < len(doc) and q + n < len(item) and doc[p + n] is not None and doc[p + n] == item[q + n]:
                    n += 1
                if n > best[0]:
                    best = (n, p, q)
        n, p, q = best
        if n < least:
            return covered, count
        doc[p:p + n], item[q:q + n] = [None] * n, [None] * n
        covered, count = covered + n, count + 1


def made_up():
    """Made-up items, and documents that hold them whole, cut up and reordered, edited or not at all."""
    rng = random.Random(9)
    vocabulary = [f"{a}{b}" for a in "abcdé" for b in "xyz"]
    item = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [item(rng.randint(20, 50)) for _ in range(12)] + [item(3)]
    docs = []
    for i in range(60):
        passage = list(items[i % len(items)])
        if i % 4 == 1:
            cut = len(passage) // 2
            passage = passage[cut:] + item(3) + passage[:cut]
        if i % 4 == 2:
            passage[len(passage) // 3] = "changed"
        if i % 4 == 3:
            passage = passage[: len(passage) // 3]
        docs.append((i, " ".join(item(15) + passage + item(15)).upper() + "."))
    return docs, [(i, " ".join(x)) for i, x in enumerate(items)]


def test_coverage_matches_direct_search(table):
    docs, items = made_up()
    docs += [(100, None), (101, ""), (None, items[0][1]), (102, "z " * 40000 + items[1][1]), (103, items[2][1]), (103, items[2][1])]
    items += [(50, None), (51, "")]
    got = benchmark_overlaps(table([(*d, "x") for d in docs], "doc_id long, text string, item_id string"), table(items, "item_id long, text string"))
    found = sorted((str(r["doc_id"]), r["item_id"], r["covered_words"], r["tiles"]) for r in got.collect())
    expected = []
    for i, text in docs:
        doc = words(text)[-60:] if i == 102 else words(text)
        for j, passage in items:
            item = words(passage)
            covered, count = brute_tiling(doc, item, 5) if len(item) >= 5 else (0, 0)
            if covered and covered >= 0.6 * len(item):
                expected.append((str(i), j, covered, count))
    assert found == sorted(expected) and len({d for d, *_ in found}) > 40


def test_empty_tables(table):
    docs, items = made_up()
    docs, items = table(docs, "doc_id long, text string"), table(items, "item_id long, text string")
    assert benchmark_overlaps(docs.limit(0), items).count() == 0
    assert benchmark_overlaps(docs, items.limit(0)).count() == 0
