import hashlib
import math
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from lakekit.llm.radix import ranked
from lakekit.llm.resampling import draw_like

SCHEMA = "doc_id long, text string, rank int, words string"


def brute_force(docs, target, percent=10, least_words=20, longest=1, buckets=10_000, seed=2024):
    def words(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    def features(text):
        w = words(text)
        return [zlib.crc32(" ".join(w[i:i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(w) - n + 1)]

    source, wanted = Counter(), Counter()
    for _, text in docs:
        source.update(features(text))
    for text in target:
        wanted.update(features(text))
    s_all, t_all = sum(source.values()), sum(wanted.values())
    rows = []
    for doc_id, text in docs:
        found = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s_all + buckets) / ((source[b] + 1) * (t_all + buckets)))) for b in found)
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, len(words(text))])
    able = sorted((r for r in rows if r[5] >= least_words), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[:percent * len(able) // 100], 1):
        row[4] = rank
    return sorted(tuple(r[:5]) for r in rows)


def made_up_texts(rng, count):
    vocabulary = ["River", "stone", "é1", "42", "NIGHT", "of", "the", "ÄRA"] + [f"w{i}" for i in range(300)]
    return [rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, k=rng.randrange(60))) for _ in range(count)]


def test_same_as_brute_force(table):
    rng = random.Random(3)
    docs = [*enumerate(made_up_texts(rng, 800)), (900, None), (901, ""), (902, "long words " * 20_000)]
    target = made_up_texts(rng, 30)
    for longest, percent in ((1, 10), (2, 35)):
        got = draw_like(table([(i, t, 1, "x") for i, t in docs], SCHEMA), table([(t,) for t in target], "text string"), percent=percent, longest=longest)
        assert sorted(map(tuple, got.collect())) == brute_force(docs, target, percent, longest=longest)


def test_repeated_rows_and_empty_tables(table):
    text = "one two three four five " * 5
    rows = [(i % 3 or None, text, 0, "") for i in range(40)]
    got = draw_like(table(rows, SCHEMA), table([], "text string"), percent=50).collect()
    assert len(got) == 40 and len({(r.doc_id, r.score) for r in got}) == 3
    assert sorted(r["rank"] for r in got if r["rank"]) == list(range(1, 21))
    assert draw_like(table([], SCHEMA), table([("a",)], "text string")).collect() == []


def test_radix_ranks_follow_all_keys(table):
    rng = random.Random(4)
    rows = [(rng.choice([None, -5, 0, 7, 1 << 40]), rng.randrange(-3000, 3000), "x" * rng.randrange(3)) for _ in range(3000)]
    df = table(rows, "place long, chunk long, row string").repartition(5)
    got = sorted(ranked(df, [F.col("place"), F.col("chunk")]).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == list(range(1, 3001))
    assert Counter(tuple(r)[:3] for r in got) == Counter(rows)
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert [order(r) for r in got] == sorted(map(order, rows))
