"""N-gram Jaccard join against a comparison of all pairs."""

import random
import re
from collections import Counter
from itertools import combinations

from lakekit.llm.jaccard import ngram_links


def grams(text, n=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute(rows, threshold=0.8):
    """Links per row and the smallest id of its class, from every pair of rows."""
    sets = [grams(t) for _, t in rows]
    links, root = Counter(), list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        union = len(sets[i] | sets[j])
        if union and len(sets[i] & sets[j]) >= threshold * union:
            links[i] += 1
            links[j] += 1
            old, new = root[j], root[i]
            root = [new if r == old else r for r in root]
    ids = {}
    for (doc_id, _), r in zip(rows, root):
        if doc_id is not None:
            ids[r] = min(doc_id, ids.get(r, doc_id))
    return sorted((str(doc_id), str(ids.get(root[i])), links[i]) for i, (doc_id, _) in enumerate(rows))


def made_up_rows(families, size, edits, seed=0):
    """Made-up texts: families of edited copies, exact copies and loners."""
    rng, rows = random.Random(seed), []
    vocabulary = [f"w{i}é" for i in range(3000)]
    for _ in range(families):
        words = rng.choices(vocabulary, k=rng.randint(60, 300))
        for _ in range(rng.randint(1, size)):
            if rng.random() < 0.7:
                words = list(words)
                for _ in range(rng.randint(0, edits)):
                    words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append(" ".join(words))
    rng.shuffle(rows)
    return list(enumerate(rows))


def found(df):
    return sorted((str(r["doc_id"]), str(r["class_id"]), r["links"]) for r in df.collect())


def test_links_match_all_pairs(table):
    rows = made_up_rows(25, 8, 4)
    rows += [(900, None), (901, ""), (902, "-- !!"), (903, "Short One"), (904, "short, one"), (905, "short"), (None, rows[0][1])]
    rows += [(906, "again and again " * 4), (906, "again and again " * 4), (907, "long " * 30000 + "tail"), (908, "long " * 30000 + "tail")]
    docs = table([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, key int, words string")
    assert found(ngram_links(docs)) == brute(rows)


def test_large_family_spans_tasks(table):
    rows = made_up_rows(2, 420, 1, seed=5) + [(5000 + i, f"lonely text number {i} here") for i in range(20)]
    assert found(ngram_links(table(rows, "doc_id long, text string"))) == brute(rows)


def test_empty_table(table):
    assert ngram_links(table([], "doc_id long, text string")).count() == 0
