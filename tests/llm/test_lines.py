"""Line dedup against a comparison of all pairs of lines."""

import random

from pyspark.sql import functions as F

from lakekit.llm import lines
from lakekit.llm.components import components
from lakekit.llm.lines import SHINGLE, dedupe_lines


def shingles(line):
    return {line[i:i + SHINGLE] for i in range(len(line))}


def brute(docs, threshold=0.8):
    """Texts after keeping the first line of each group, by comparing all pairs."""
    places = sorted(
        (i is None, i or 0, at, row) for row, (i, text) in enumerate(docs) for at, line in enumerate((text or "").split("\n")) if line.strip()
    )
    lines = {}
    for _, _, at, row in places:
        lines.setdefault(docs[row][1].split("\n")[at].strip(), []).append((row, at))
    sets = {line: shingles(line) for line in lines}
    group = {line: line for line in lines}
    names = list(lines)
    for i, a in enumerate(names):
        for b in names[:i]:
            both = len(sets[a] & sets[b])
            if both >= threshold * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {k: new if g == old else g for k, g in group.items()}
    kept = {}
    for line in names:
        kept.setdefault(group[line], lines[line][0])
    kept = set(kept.values())
    return [
        (i, None if text is None else "\n".join(x for at, x in enumerate(text.split("\n")) if not x.strip() or (row, at) in kept))
        for row, (i, text) in enumerate(docs)
    ]


def made_up_docs():
    """Made-up lines: copies, small edits, short ones, blanks and one very long one."""
    rng = random.Random(4)
    base = ["".join(rng.choices("abcdefgh éñ", k=rng.randint(80, 260))) for _ in range(60)]
    out = []
    for i in range(120):
        lines = []
        for _ in range(rng.randint(1, 6)):
            line = rng.choice(base)
            if rng.random() < 0.5:
                at = rng.randrange(len(line))
                line = line[:at] + "X" + line[at + 1:]
            lines.append(rng.choice([line, line, line.upper(), "", "ok", f"  {line}\t", f"unique {rng.random()}"]))
        out.append((i, "\n".join(lines)))
    return out + [(500, None), (501, ""), (502, "\n\n"), (503, "q" * 50000 + "end"), (504, "q" * 50000 + "ends"), (None, base[0] + "\nlast")]


def test_same_lines_stay_as_by_all_pairs(table):
    docs = made_up_docs()
    got = dedupe_lines(table([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, key int, `group` string"))
    assert got.columns == ["doc_id", "text", "key", "group", "lines", "lines_removed"]
    rows = {r["doc_id"]: r for r in got.collect()}
    expected = dict(brute(docs))
    assert sum(r["text"] != expected[i] for i, r in rows.items()) <= 0.02 * len(docs)  # banding may miss a link
    for i, text in docs:
        assert rows[i]["lines"] == (0 if text is None else text.count("\n") + 1)


def test_repeated_rows_lose_the_same_lines(table):
    docs = table([(1, "a line\nanother"), (1, "a line\nanother"), (2, "another\nthird")], "doc_id long, text string")
    assert sorted(r["text"] for r in dedupe_lines(docs).collect()) == ["a line\nanother", "a line\nanother", "third"]


def test_lines_that_differ_late_in_a_long_word_stay(table):
    lines = ["see https://example.com/a/first-page for more info", "see https://example.com/x/other-item for more info"]
    docs = table(list(enumerate(lines)), "doc_id long, text string")
    assert sorted(r["text"] for r in dedupe_lines(docs).collect()) == lines


def test_each_line_of_a_large_family_finds_its_partner(table, monkeypatch):
    """Made-up lines of one template: each is similar to one other line and to no third."""
    monkeypatch.setattr(lines, "CHUNK", 16)
    rng = random.Random(6)
    word = lambda n: "".join(rng.choices("abcdefghijklmnop", k=n))
    template, docs = word(170), []
    for i in range(150):
        own = word(36)
        docs += [(2 * i, f"{template}{own}{word(8)}"), (2 * i + 1, f"{template}{own}{word(8)}")]
    expected = {i for i, text in brute(docs) if text}
    got = {r["doc_id"] for r in dedupe_lines(table(docs, "doc_id long, text string")).where("lines_removed = 0").collect()}
    assert len(expected) == 150 and expected <= got and len(got) <= 152  # banding may miss a link


def test_sets_at_the_threshold_are_similar_and_intersected_once(table):
    sets = [(list(range(100)), list(range(common))) for common in (54, 55, 56)]
    similar = lines._similar(F.col("a"), F.col("b"), 0.55)
    got = table(sets, "a array<long>, b array<long>").select(F.size("b").alias("common"), similar.alias("similar")).collect()
    assert {r["common"]: r["similar"] for r in got} == {54: False, 55: True, 56: True}
    assert str(similar).count("array_intersect") == 1


def test_lines_of_several_common_bands_are_compared_in_the_first(table):
    texts = table([(1, "a line that is here twice"), (2, "A line that is here twice")], "key long, line string")
    found = []
    for band in (10, 20, 30):
        members = [(key, [5 + key, 10, 20, 30], band, 1, key) for key in (1, 2)]
        members = table(members, "key long, bands array<long>, band long, chunks long, root long")
        found.append([tuple(r) for r in lines._links_across(members, texts, 0.8).collect()])
    assert found == [[(1, 2)], [], []]


def test_signatures_do_not_depend_on_the_shingles_in_a_row(table, monkeypatch):
    docs = table([("a\nab\nabc\nabcd\nabcde\n" + "".join(map(chr, range(200, 265))),), (None,)], "text string")
    signatures = []
    for step in (lines.STEP, 2, 3):
        monkeypatch.setattr(lines, "STEP", step)
        signatures.append(sorted(map(tuple, lines._signatures(docs).collect())))
    assert len(signatures[0]) == 6 and signatures[0] == signatures[1] == signatures[2]


def test_empty_table(table):
    assert dedupe_lines(table([], "doc_id long, text string")).count() == 0


def test_components_of_chains_and_stars(table):
    chain = [(i, i + 1) for i in range(100, 164)]
    star = [(1000, i) for i in range(1001, 1040)]
    got = components(table(chain + star + [(7, 7), (None, 3), (5, 4), (4, 5)], "a long, b long")).collect()
    expected = {i: 100 for i in range(100, 165)} | {i: 1000 for i in range(1000, 1040)} | {4: 4, 5: 4}
    assert {r["id"]: r["root"] for r in got} == expected and len(got) == len(expected)
