"""Secret scan: features against plain Python and accuracy on findings not used for fitting.

All credentials are made up.
"""

import random
import re

import pytest

from lakekit.llm.secrets import CANDIDATE, candidates, describe, fit_forest, known_words, scan_secrets

SCHEMA = "doc_id long, text string, source string, id string, word string"
WORDS = ["understanding", "responsibility", "communication", "international", "configuration"]


def made_up(i):
    """A text with one made-up credential and look-alikes, and the credential."""
    rng = random.Random(i)
    secret = "".join(rng.choices("0123456789abcdefABCDEF", k=rng.randint(24, 40)))
    name = "_".join(rng.sample(WORDS, 2))
    commit = "".join(rng.choices("0123456789abcdef", k=40))
    return f'The {name} of commit {commit} has\n{rng.choice(["token", "password"])} = "{secret}" and {rng.randrange(10**16, 10**17)} rows.', secret


def test_held_out_findings(table):
    docs = table([(i, made_up(i)[0], f"src/app{i % 3}", "x", "y") for i in range(400)], SCHEMA)
    found, words = candidates(docs), known_words(docs)
    secrets = {i: made_up(i)[1] for i in range(400)}
    rows = [(*r, int(r["candidate"] == secrets[r["id"]])) for r in found.collect()]
    labelled = table(rows, "id long, path string, nth int, candidate string, before string, after string, is_secret int")
    forest = fit_forest(labelled.where("id < 250"), words)
    kept = scan_secrets(found.where("id >= 250"), words, forest).collect()
    right = sum(r["candidate"] == secrets[r["id"]] for r in kept)
    assert right >= 0.95 * 150 and right >= 0.95 * len(kept)


def test_candidates_and_features(table):
    long = "x" * 30000
    texts = ['key="abcdefgh12345678" then Communication-Line-42', None, "", "short", long, "abcdefgh12345678 twice abcdefgh12345678"]
    docs = table([(i, t, None, None, None) for i, t in enumerate(texts)] + [(None, texts[0], "test/a", None, None)], SCHEMA)
    got = describe(candidates(docs), table([("communication",), ("line",)], "word string")).collect()
    for i, text in enumerate(texts):
        expected = [(m[0], text[:m.start()]) for m in re.finditer(CANDIDATE, text or "")]
        rows = sorted((r for r in got if r["id"] == i), key=lambda r: r["nth"])
        assert [r["candidate"] for r in rows] == [c for c, _ in expected]
        assert all(before.endswith(r["before"]) for r, (_, before) in zip(rows, expected))
    row = next(r for r in got if r["id"] == 0 and r["nth"] == 1)["features"]
    assert row["known_words"] == pytest.approx(17 / 21) and row["digits"] == pytest.approx(2 / 21)
    assert next(r for r in got if r["id"] is None)["features"]["harmless_path"] == 1


def test_empty_table_and_one_kind_of_label(table):
    words = known_words(table([], SCHEMA))
    assert candidates(table([], SCHEMA)).count() == words.count() == 0
    found = candidates(table([(i, made_up(i)[0], None, "x", "y") for i in range(5)], SCHEMA))
    for labels, kept in ((None, 0), (0, 0), (1, found.count())):
        forest = fit_forest(found.selectExpr("*", f"cast({'NULL' if labels is None else labels} AS int) AS is_secret"), words)
        assert scan_secrets(found, words, forest).count() == kept
