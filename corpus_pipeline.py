"""Cleaning a text corpus: stages applied one after another to the documents table.

Every stage works on all that the one before it kept.  The stages hand on the columns of
the documents table; the last one adds how many copies of each document the finished
mixture takes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm.contamination import benchmark_overlaps
from lakekit.llm.jaccard import ngram_links
from lakekit.llm.lines import dedupe_lines
from lakekit.llm.mixing import mix_sources
from lakekit.llm.quality import fit_rules, labelled_statistics, text_statistics
from lakekit.llm.sieve import likely_in
from lakekit.session import store
from lakekit.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    measured = store(text_statistics(docs), "measured")
    rules = fit_rules(labelled_statistics(measured, read_table(spark, sf_dir, "labels"), "quality"))
    return measured.where(rules.score() >= 0.5).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with only the first of similar lines kept in the whole corpus.

    A document goes when nothing but blanks is left of its text.
    """
    kept = dedupe_lines(docs)
    return kept.where((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S")).select(
        *[F.length("text").cast("long").alias(c) if c == "n_chars" else c for c in docs.columns]
    )


def drop_similar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of similar ones, the one with the smallest id.

    Of repeated rows one stays; documents without words are similar to nothing.
    """
    keyed = docs.withColumn("_row", _row_key())
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_row")
    links = store(ngram_links(keyed.withColumn("_place", place), id_col="_place").select(
        F.col("_place._row").alias("_row"), (F.col("_place") != F.col("class_id")).alias("other"), F.col("key").isNotNull().alias("words")
    ), "similar")
    others = links.where("other").select("_row").distinct()
    repeated = links.where("words AND NOT other").groupBy("_row").count().where("count > 1").select("_row")
    once = likely_in(keyed, "_row", repeated).join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
    rest = keyed.join(others.unionByName(repeated), "_row", "left_anti")
    return rest.unionByName(once).select(docs.columns)


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not hold a benchmark item."""
    keyed = docs.withColumn("_row", _row_key())
    leaks = store(benchmark_overlaps(keyed, read_table(spark, sf_dir, "benchmark"), id_col="_row").select("_row").distinct(), "leaks")
    return keyed.join(leaks, "_row", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mixture of sources takes, with ``copies``, how often it takes each.

    A column of that name is replaced.  Documents without words add nothing and are left out.
    """
    keyed = docs.withColumn("_row", _row_key())
    taken = mix_sources(keyed, id_col="_row").where("taken > 0").groupBy("_row").agg(F.max("copies").alias("_copies"))
    return keyed.join(taken, "_row").select(
        *[c for c in docs.columns if c != "copies"], F.col("_copies").alias("copies")
    )


STAGES: list[tuple[str, Stage]] = [
    ("quality", drop_low_quality),
    ("repeated lines", drop_repeated_lines),
    ("similar documents", drop_similar_documents),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each on the stored result of the one before."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
