"""Secret scanning with a random forest that removes false positives.

Any long run of key-like characters is a candidate, and so is a shorter value assigned to
a name that announces a credential, such as a password.  What tells a credential from a long
word, a card number or a file name is how its characters alternate, how much of it is made
of known words, where it was found and which words stand around it.  A random forest
learns this from labelled findings.

Everything runs as built-in column functions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.llm.text import unit_hash
from lakekit.session import store

CANDIDATE = r"[A-Za-z0-9+/_-]{16,}={0,2}"
# Characters kept on either side of a candidate.
AROUND = 60
# Words that announce a credential, and words that announce a placeholder.
ANNOUNCING = "token|secret|password|passwd|pwd|apikey|api_key|key|auth|credential|bearer|private"
HARMLESS = "example|sample|test|dummy|fake|placeholder|fixture|checksum|commit|hash|sha"
# A value of at least six characters right after an announcing name and a sign of assignment.
ASSIGNED = (
    r"(?<=[=:\s\"'`])(?<=[=:]\s{0,2}[\"'`]?)"
    rf"(?<=(?i:{ANNOUNCING})[A-Za-z0-9_-]{{0,16}}[\"'`]?\s{{0,2}}[=:]\s{{0,2}}[\"'`]?)"
    r"[^\s\"'`]{5,}[^\s\"'`,;.)]"
)
# Forms that services give to their keys and tokens.
KNOWN_FORM = (
    r"^(A[KS]IA[0-9A-Z]{16}|gh[oprsu]_[A-Za-z0-9]{30,}|github_pat_\w{30,}|glpat-[\w-]{20,}|xox[abeprs]-[\w-]{10,}"
    r"|AIza[\w-]{35}|[prs]k[-_](live_|test_|proj-|ant-)?[\w-]{20,}|npm_[A-Za-z0-9]{30,}|hf_[A-Za-z0-9]{30,}|eyJ[\w-]{15,}.*)$"
)
WORD_BUCKETS = 16

FEATURES = (
    "length", "digits", "capitals", "vowels", "distinct", "switches", "known_words",
    "known_form", "announced", "harmless", "assigned", "quoted", "harmless_path", "path_depth",
    *(f"word_{i}" for i in range(WORD_BUCKETS)),
)


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """One row per candidate of each whole text: ``id``, ``path``, ``nth``, ``candidate``, ``before`` and ``after``."""
    pattern = f"{ASSIGNED}|{CANDIDATE}"
    # What stands before a candidate may be another one, such as a long name.
    earlier = F.concat(F.array(F.lit("")), F.slice("found", 1, F.size("found") - 1))
    found = F.arrays_zip(
        F.col("found").alias("candidate"),
        F.zip_with(earlier, F.slice("gaps", 1, F.size("found")), lambda name, gap: F.concat(F.right(name, F.lit(AROUND)), gap)).alias("before"),
        F.slice("gaps", 2, F.size("found")).alias("after"),
    )
    return (
        docs.select(F.col(id_col).alias("id"), F.col(path_col).cast("string").alias("path"), F.col(text_col).alias("text"))
        .where(F.col("text").rlike(pattern))
        .select("id", "path", F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("found"), F.split("text", pattern, -1).alias("gaps"))
        .select("id", "path", F.posexplode(found).alias("nth", "at"))
        .select(
            "id", "path", "nth", "at.candidate", F.right("at.before", F.lit(AROUND)).alias("before"),
            F.left("at.after", F.lit(AROUND)).alias("after"),
        )
    )


def known_words(docs: DataFrame, text_col: str = "text", min_docs: int = 5) -> DataFrame:
    """Runs of at least three letters a-z, in lower case, that occur in ``min_docs`` documents."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(text_col), F.lit("[a-z]{3,}"), F.lit(0)))
    return docs.select(F.explode(words).alias("word")).groupBy("word").count().where(F.col("count") >= min_docs).select("word")


def _share(count: Column, of: Column) -> Column:
    return F.when(of > 0, count / of).otherwise(0.0)


def describe(found: DataFrame, words: DataFrame) -> DataFrame:
    """``found`` with the numbers in ``FEATURES``.

    Equal candidates are looked up among the known words once.
    """
    text, size = F.col("candidate"), F.length("candidate")
    pieces = (
        found.select("candidate").distinct()
        .select("candidate", F.explode(F.regexp_extract_all(F.lower("candidate"), F.lit("[a-z]{3,}"), F.lit(0))).alias("word"))
        .join(words, "word").groupBy("candidate").agg(F.sum(F.length("word")).alias("letters"))
        .withColumnRenamed("candidate", "_candidate")
    )
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))
    near = F.lower(F.col("before"))
    word = F.pmod(F.hash(F.regexp_extract(near, r"([a-z]+)[^a-z]*$", 1)), F.lit(WORD_BUCKETS))
    path = F.lower(F.coalesce("path", F.lit("")))
    values = {
        "length": size,
        "digits": _share(count("[0-9]"), size),
        "capitals": _share(count("[A-Z]"), size),
        "vowels": _share(count("[AEIOUaeiou]"), size),
        "distinct": _share(F.size(F.array_distinct(F.split(text, ""))), size),
        "switches": _share(count("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]|(?<=[a-z])[A-Z]"), size),
        "known_words": _share(F.coalesce("letters", F.lit(0)), size),
        "known_form": text.rlike(KNOWN_FORM),
        "announced": near.rlike(f"({ANNOUNCING})[^a-z]*$"),
        "harmless": F.concat(near, F.lit(" "), F.lower("after")).rlike(rf"\b({HARMLESS})\b"),
        "assigned": near.rlike(r"[=:]\s*[\"'`]?$"),
        "quoted": near.rlike("[\"'`]$"),
        "harmless_path": path.rlike(f"{HARMLESS}|docs?/|readme"),
        "path_depth": F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit(""))),
        **{f"word_{i}": word == i for i in range(WORD_BUCKETS)},
    }
    features = F.struct(*[values[name].cast("double").alias(name) for name in FEATURES]).alias("features")
    return found.join(pieces, F.col("candidate") == F.col("_candidate"), "left").select(*found.columns, features)


def fit_forest(labelled: DataFrame, words: DataFrame, label_col: str = "is_secret", max_rows: int = 50_000, trees: int = 30, depth: int = 6) -> PipelineModel | float:
    """Learn from labelled findings, which have the columns of ``candidates`` and a 0/1 label.

    At most about ``max_rows`` of each label are used, chosen by hash.  NULL labels are left out.
    With one kind of label there is nothing to tell apart: the result is then that label
    for all candidates, and 0 without any labels.
    """
    known = store(labelled.where(F.col(label_col).isin(0, 1)), "labelled-findings")
    share = {r[0]: min(1.0, max_rows / r[1]) for r in known.groupBy(F.col(label_col).cast("int")).count().collect()}
    if set(share) != {0, 1}:
        return float(1 in share)
    limit = F.when(F.col(label_col) == 1, share[1]).otherwise(share[0])
    chosen = known.where(unit_hash(F.col("candidate"), F.col("before"), F.col("nth")) < limit)
    rows = store(describe(chosen, words).select(F.col(label_col).cast("double").alias("label"), "features.*"), "finding-features")
    stages = [VectorAssembler(inputCols=list(FEATURES), outputCol="vector"),
              RandomForestClassifier(featuresCol="vector", numTrees=trees, maxDepth=depth, seed=5)]
    return Pipeline(stages=stages).fit(rows)


def scan_secrets(found: DataFrame, words: DataFrame, forest: PipelineModel | float, certain: float = 0.5) -> DataFrame:
    """The candidates that the forest takes for secrets.

    Returns ``id``, ``path``, ``nth`` (place among the candidates of the text), ``candidate``,
    ``before``, ``after`` and ``probability``.  NULL and empty texts have no candidates;
    repeated rows are reported one by one; an empty table has no secrets.
    """
    if isinstance(forest, float):
        return found.withColumn("probability", F.lit(forest)).where(F.col("probability") >= certain)
    rows = describe(found, words).select(F.struct(*found.columns).alias("finding"), "features.*")
    scored = forest.transform(rows).withColumn("chance", vector_to_array("probability")[1])
    return scored.where(F.col("chance") >= certain).select("finding.*", F.col("chance").alias("probability"))
