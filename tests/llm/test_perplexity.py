"""Word pair model against Kneser-Ney computed from plain dictionaries."""

import random
import re
from collections import Counter
from math import log10

import pytest

from lakekit.llm import perplexity
from lakekit.llm.perplexity import fit, score

END = None


def tokens(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [w for w in re.split(r"[\x20\x09-\x0D]+", lower) if w] + [END]


def discounts(counts):
    n = Counter(counts)
    if not (n[1] and n[2] and n[3]):
        return [0, 0.5, 1.0, 1.5]
    y = n[1] / (n[1] + 2 * n[2])
    found = [0] + [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
    return found if all(0 < d <= k for k, d in enumerate(found[1:], 1)) else [0, 0.5, 1.0, 1.5]


class Plain:
    def __init__(self, texts):
        stream = [t for text in texts for t in tokens(text)]
        self.words, self.pairs = Counter(stream), Counter(zip([END] + stream, stream))
        self.after = Counter(w for _, w in self.pairs)
        self.d, self.e = discounts(self.pairs.values()), discounts(self.after.values())
        self.rest = Counter()
        for (u, _), c in self.pairs.items():
            self.rest[u] += self.d[min(c, 3)]
        self.shared = sum(self.e[min(c, 3)] for c in self.after.values())

    def probability(self, u, w):
        a, c = self.after[w], self.pairs[u, w]
        lower = (a - self.e[min(a, 3)] + self.shared / (len(self.words) + 1)) / len(self.pairs)
        return (c - self.d[min(c, 3)] + self.rest[u] * lower) / self.words[u] if self.words[u] else lower

    def score(self, text):
        t = tokens(text)
        return sum(log10(self.probability(u, w)) for u, w in zip([END] + t, t))

    def base(self, text):
        n, v = sum(self.words.values()), len(self.words)
        return sum(log10((self.words[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens(text))


def made_up(n, seed):
    """Made-up texts in which a word often decides the next."""
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        at, words = rng.randrange(60), []
        for _ in range(rng.randint(0, 60)):
            words.append(rng.choice(["W{}", "é{}", "{}x"]).format(at))
            at = (at * 7 + rng.choice([1, 1, 1, 2, 3, rng.randrange(60)])) % 60
        out.append(rng.choice([" ", "\n", "\t "]).join(words))
    return out


@pytest.mark.parametrize("chars", [perplexity.SHARD_CHARS, 2000])
def test_scores_match_plain_dictionaries(table, monkeypatch, chars):
    monkeypatch.setattr(perplexity, "SHARD_CHARS", chars)
    train, test = made_up(300, 1) + [None, ""], made_up(60, 2) + [None, "", "never seen words", "w1 " * 30000, "w1 " * 30000]
    plain = Plain(train)
    assert sum(plain.probability("w1", w) for w in [*plain.words, "unknown"]) == pytest.approx(1)
    model = fit(table([(t, 1) for t in train], "text string, words int").repartition(3))
    docs = table([(i, t, 2) for i, t in enumerate(test)], "doc_id long, text string, score int")
    got = {r["doc_id"]: r for r in score(docs, model).collect()}
    assert len(got) == len(test)
    for i, text in enumerate(test):
        row = got[i]
        assert row["n_tokens"] == len(tokens(text)) and row["train_tokens"] == sum(plain.words.values())
        assert row["n_known"] == sum(w in plain.words for w in tokens(text))
        assert row["score"] == pytest.approx(plain.score(text), rel=1e-6)
        assert row["base_score"] == pytest.approx(plain.base(text), rel=1e-9)
    held_out = range(60)
    assert sum(got[i]["score"] for i in held_out) > sum(got[i]["base_score"] for i in held_out)


def test_empty_tables(table):
    nothing = table([], "doc_id long, text string")
    model = fit(nothing)
    assert score(nothing, model).count() == 0
    row = score(table([(1, "a b")], "doc_id long, text string"), model).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["score"]) == (3, 0, 0, 0)
