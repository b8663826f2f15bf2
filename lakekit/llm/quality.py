"""A quality classifier made of rules: tree paths weighed by a lasso.

Text statistics are plain Spark columns.  Shallow trees fitted on labelled
documents propose conjunctive rules ("few distinct words and a long text"), a
lasso logistic regression keeps the few that matter, and the kept rules become
one column expression, so scoring needs no model object on the executors and the
reasons for a score can be read.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from math import log

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.llm.text import WORD, unit_hash
from lakekit.session import store

# Statistics that rules may test; none depends on the language or the source.
STATISTICS = (
    "log_words", "word_length", "letters", "capitals", "digits", "marks",
    "bare_marks", "distinct_words", "echoes", "repeated_lines",
)

Condition = tuple[str, bool, float]  # statistic, whether it must be above, threshold


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def _kept(text: Column, pattern: str) -> Column:
    """Number of characters left after removing what ``pattern`` matches."""
    return F.length(F.regexp_replace(text, pattern, ""))


def text_statistics(docs: DataFrame, text_col: str = "text", into: str = "text_statistics") -> DataFrame:
    """``docs`` with a struct ``into`` of the doubles named in ``STATISTICS``, over each whole text.

    NULL and empty texts have zero in every statistic.
    """
    words, lines, solid, text = F.col("_words"), F.col("_lines"), F.col("_solid"), F.col("_text")
    n = F.size(words)
    values = {
        "log_words": F.log1p(n.cast("double")),
        "word_length": _share(solid, n),
        "letters": _share(_kept(text, r"[^\p{L}]+"), solid),
        "capitals": _share(_kept(text, r"[^\p{Lu}]+"), solid),
        "digits": _share(_kept(text, r"[^\p{Nd}]+"), solid),
        "marks": _share(_kept(text, r"[^!?#$%&*|<>=~^]+"), solid),
        "bare_marks": _share(F.size(F.filter(words, lambda w: ~w.rlike(r"[\p{L}\p{N}]"))), n),
        "distinct_words": _share(F.size(F.array_distinct(words)), n),
        "echoes": _share(F.size(F.filter(words, lambda w, i: (i > 0) & (w == F.get(words, i - 1)))), n),
        "repeated_lines": _share(F.size(lines) - F.size(F.array_distinct(lines)), F.size(lines)),
    }
    return (
        docs.select(F.struct(*[c for c in docs.columns if c != into]).alias("_row"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
        .withColumn("_words", F.regexp_extract_all("_text", F.lit(WORD), F.lit(0)))
        .withColumn("_lines", F.filter(F.split("_text", "\n"), lambda x: F.length(F.trim(x)) > 0))
        .withColumn("_solid", _kept(text, r"[\x20\x09-\x0D]+"))
        .select("_row.*", F.struct(*[values[s].cast("double").alias(s) for s in STATISTICS]).alias(into))
    )


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; a text's score is the logistic of the weights of the rules that hold."""

    intercept: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...] = ()

    def score(self, statistics: str = "text_statistics") -> Column:
        """Probability of label 1, over the struct column made by ``text_statistics``."""
        total = F.lit(self.intercept)
        for conditions, weight in self.rules:
            total = total + F.when(holds(conditions, statistics + "."), F.lit(weight)).otherwise(0.0)
        return 1.0 / (1.0 + F.exp(-total))

    def describe(self) -> list[str]:
        """One line per rule, heaviest first."""
        return [
            f"{weight:+.3f} if " + " and ".join(f"{s} {'>' if above else '<='} {at:.4g}" for s, above, at in conditions)
            for conditions, weight in sorted(self.rules, key=lambda r: -abs(r[1]))
        ]


def holds(conditions: tuple[Condition, ...], prefix: str = "") -> Column:
    """Whether every condition is met; statistics are columns named with ``prefix``."""
    out = F.lit(True)
    for statistic, above, at in conditions:
        value = F.col(prefix + statistic)
        out = out & (value > at if above else value <= at)
    return out


def tree_rules(description: str) -> set[tuple[Condition, ...]]:
    """Every path from the root of each tree in Spark's text form of a forest, as a conjunction."""
    rules, path = set(), []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            path = [step for step in path if step[0] < depth]
            path.append((depth, (STATISTICS[int(found[2])], found[3] == ">", float(found[4]))))
            rules.add(_tightest([condition for _, condition in path]))
    return rules


def _tightest(conditions: list[Condition]) -> tuple[Condition, ...]:
    """Conditions in a fixed order, one per statistic and side."""
    best: dict[tuple[str, bool], float] = {}
    for statistic, above, at in conditions:
        old = best.get((statistic, above), at)
        best[statistic, above] = max(old, at) if above else min(old, at)
    return tuple(sorted((s, above, at) for (s, above), at in best.items()))


def fit_rules(
    labelled: DataFrame, label_col: str = "label", max_rows: int = 100_000,
    trees: int = 20, depth: int = 3, penalty: float = 0.002, seed: int = 7,
) -> RuleEnsemble:
    """Fit a rule ensemble on rows of ``STATISTICS`` and a 0/1 label.

    At most about ``max_rows`` rows, chosen evenly by a hash of their statistics, are
    fitted.  Rows with a NULL label are left out.  Without rows of both labels the
    result is a constant: their smoothed share of label 1.
    """
    known = labelled.where(F.col(label_col).isin(0, 1)).select(F.col(label_col).cast("double").alias("label"), *STATISTICS)
    count, ones = known.agg(F.count(F.lit(1)), F.sum("label")).first()
    if not count or ones in (0, count):
        share = ((ones or 0) + 1) / (count + 2)
        return RuleEnsemble(float(_logit(share)))
    if count > max_rows:
        known = known.where(unit_hash(F.lit(seed), *STATISTICS) < max_rows / count)
    rows = store(VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(known), "quality-rows")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=64, seed=seed, featureSubsetStrategy="0.5").fit(rows)
    rules = sorted(tree_rules(forest.toDebugString))
    if not rules:
        return RuleEnsemble(float(_logit(ones / count)))
    names = [f"rule_{i}" for i in range(len(rules))]
    tested = VectorAssembler(inputCols=names, outputCol="features").transform(
        rows.select("label", *[holds(rule).cast("double").alias(name) for rule, name in zip(rules, names)])
    ).select("label", "features")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(tested)
    weighed = [(rule, float(w)) for rule, w in zip(rules, lasso.coefficients.toArray()) if w]
    return RuleEnsemble(float(lasso.intercept), tuple(weighed))


def _logit(p: float) -> float:
    return log(p / (1 - p))


def labelled_statistics(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """``STATISTICS`` and ``label`` of the documents that ``labels`` knows, both by ``doc_id``.

    A document labelled several times takes the label given more often (1 in a tie).
    ``docs`` holds ``text_statistics``.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).groupBy("doc_id").agg((F.avg(label_col) >= 0.5).cast("int").alias("label"))
    return docs.select("doc_id", "text_statistics").join(known, "doc_id").select("label", "text_statistics.*")
