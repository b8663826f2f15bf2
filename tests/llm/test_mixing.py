"""Source mixing: shares by water-filling in plain Python, and the laws of the rounding."""

from collections import defaultdict

from lakekit.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, source string, size string, id string"


def shares(sizes, weights=(1, 2, 3), most=3):
    """Targets by repeated resharing, one source at a time."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, free, out = sum(sizes.values()), set(names), {}
    while free:
        level = left / sum(weight[s] for s in free)
        over = [s for s in free if weight[s] * level > most * sizes[s]]
        if not over:
            return out | {s: weight[s] * level for s in free}
        for s in over:
            out[s] = most * sizes[s]
            left -= out[s]
            free.remove(s)
    return out


def rows():
    out = [(i, "word " * (1 + i * 7 % 40), "éa" if i % 3 else "web", "made up", "clash") for i in range(900)]
    out += [(1000 + i, "tiny text", None, None, None) for i in range(5)]
    out += [(2000, None, "web", None, None), (2001, "", "web", None, None), (None, "a b\tc", "Zed", None, None)]
    return out + [(3000, "one two three four", "web", None, None)] * 70


def test_mixture_meets_targets(table):
    got = mix_sources(table(rows(), SCHEMA)).collect()
    assert len(got) == len(rows())
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, text, source, *_ in rows():
        sizes[source] += len((text or "").split())
    expected = shares(sizes)
    for r in got:
        taken[r["source"]] += r["taken"]
        assert r["taken"] == r["copies"] * r["size"] and 0 <= r["copies"] <= 3
        assert r["source_size"] == sizes[r["source"]]
        assert abs(r["target"] - expected[r["source"]]) < 1e-6
    assert all(abs(taken[s] - expected[s]) <= 40 for s in sizes)


def test_mixture_ignores_row_order_and_layout(table):
    a = sorted(map(str, mix_sources(table(rows(), SCHEMA)).collect()))
    b = sorted(map(str, mix_sources(table(rows()[::-1], SCHEMA).repartition(7)).collect()))
    assert a == b


def test_extra_copies_are_fair(table):
    """Short and long documents are taken at the same rate, the ratio of their source."""
    docs = table([(i, "w " * (3 + i % 2 * 9), "ab"[i // 2 % 2]) for i in range(6000)], "doc_id long, text string, source string")
    taken, rows = defaultdict(int), mix_sources(docs, weights=(1, 2)).collect()
    for r in rows:
        taken[r["source"], r["size"]] += r["copies"]
    for (source, _), copies in taken.items():
        assert abs(copies / 1500 - {"a": 2 / 3, "b": 4 / 3}[source]) < 0.06


def test_empty_tables_and_texts(table):
    assert mix_sources(table([], SCHEMA)).count() == 0
    got = mix_sources(table([(1, None, "a", None, None), (2, " \n", None, None, None)], SCHEMA)).collect()
    assert [(r["size"], r["taken"], r["target"]) for r in got] == [(0, 0, 0.0)] * 2
