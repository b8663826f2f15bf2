"""Quality rules: statistics against plain Python, and accuracy on documents not used for fitting."""

import random
import re

import pytest
from pyspark.sql import functions as F

from lakekit.llm.quality import STATISTICS, fit_rules, labelled_statistics, text_statistics, tree_rules
from lakekit.llm.text import fold_of

LETTERS = "abcdefghijklmnopqrstuvwxyzéñ"


def made_up(seed):
    """A made-up document: plain prose (label 1), shouting, or one word over and over (label 0)."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(LETTERS, k=rng.randint(2, 9))) for _ in range(rng.randint(8, 90))]
    kind = seed % 4
    if kind == 0:
        return " ".join(w.upper() + "!!" for w in words), 0
    if kind == 1:
        return " ".join(words[:2] * len(words)), 0
    return " ".join(words) + ".\n" + " ".join(words[::-1]), 1


def test_statistics_match_plain_python(table):
    texts = ["One two two\n\nOne two two\n$$ 12 ÉT", "", None, " \n\t", "x" * 40000, "|"]
    got = {r["text"]: r["s"] for r in text_statistics(table([(t, 1.0) for t in texts], "text string, letters double"), into="s").collect()}
    for text in texts:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        solid = "".join(words)
        lines = [x for x in (text or "").split("\n") if x.strip()]
        row = got[text]
        if not words:
            assert all(row[s] == 0 for s in STATISTICS)
            continue
        assert row["letters"] == pytest.approx(sum(c.isalpha() for c in solid) / len(solid))
        assert row["digits"] == pytest.approx(sum(c.isdecimal() for c in solid) / len(solid))
        assert row["distinct_words"] == pytest.approx(len(set(words)) / len(words))
        assert row["echoes"] == pytest.approx(sum(a == b for a, b in zip(words, words[1:])) / len(words))
        assert row["repeated_lines"] == pytest.approx(1 - len(set(lines)) / len(lines))


def test_held_out_accuracy(table):
    docs = [(i, *made_up(i)) for i in range(900)]
    measured = text_statistics(table([d[:2] for d in docs], "doc_id long, text string"))
    labels = table([(i, q) for i, _, q in docs] + [(5, None), (None, 1), (7, 1)], "doc_id long, quality int")
    held_out = fold_of(F.col("doc_id"), 3) == 1
    rules = fit_rules(labelled_statistics(measured.where(~held_out), labels, "quality"))
    assert rules.rules and len(rules.describe()) == len(rules.rules)
    scored = measured.where(held_out).select("doc_id", rules.score().alias("score")).collect()
    right = sum((r["score"] >= 0.5) == docs[r["doc_id"]][2] for r in scored)
    assert len(scored) > 200 and right / len(scored) > 0.97


def test_without_two_labels_the_score_is_constant(table):
    measured = text_statistics(table([(1, "a b"), (2, None), (None, "")], "doc_id long, text string"))
    for rows, expected in (([], 0.5), ([(1, 1), (2, 1)], 0.75)):
        rules = fit_rules(labelled_statistics(measured, table(rows, "doc_id long, quality int"), "quality"))
        assert [r[0] for r in measured.select(rules.score()).collect()] == pytest.approx([expected] * 3)


def test_tree_paths_become_rules():
    forest = """Tree 0 (weight 1.0):
    If (feature 0 <= 2.5)
     If (feature 0 <= 1.5)
      Predict: 0.0
     Else (feature 0 > 1.5)
      Predict: 1.0
    Else (feature 0 > 2.5)
     Predict: 1.0"""
    low, high = ("log_words", False), ("log_words", True)
    assert tree_rules(forest) == {((*low, 2.5),), ((*low, 1.5),), ((*low, 2.5), (*high, 1.5)), ((*high, 2.5),)}
