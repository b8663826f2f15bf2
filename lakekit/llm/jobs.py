"""Corpus jobs over a folder of tables, one function per result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm import pieces
from lakekit.llm.contamination import benchmark_overlaps
from lakekit.llm.jaccard import ngram_links
from lakekit.llm.lines import dedupe_lines
from lakekit.llm.mixing import mix_sources
from lakekit.llm.neighbours import nearest
from lakekit.llm.perplexity import fit, score
from lakekit.llm.personal import KINDS, find_personal_data, fit_field
from lakekit.llm.quality import fit_rules, labelled_statistics, text_statistics
from lakekit.llm.ranking import search
from lakekit.llm.resampling import draw_like
from lakekit.llm.text import fold_of
from lakekit.llm.webpage import extract_articles
from lakekit.session import store
from lakekit.sources.tables import read_table


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words each document gives to a mixture that weighs its sources 1, 2, 3 in turn."""
    mixed = mix_sources(read_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document by rules learned from two of three folds of the labels."""
    measured = store(text_statistics(read_table(spark, root, "documents").select("doc_id", "text")).drop("text"), "quality-statistics")
    held_out = fold_of(F.col("doc_id"), 3) == 1
    rules = fit_rules(labelled_statistics(measured.where(~held_out), read_table(spark, root, "labels"), "quality"))
    return measured.select("doc_id", held_out.alias("held_out"), rules.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Class and number of similar documents of every document, by its word 5-grams."""
    return ngram_links(read_table(spark, root, "documents"))


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document with only the first of similar lines kept in the whole corpus."""
    return dedupe_lines(read_table(spark, root, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain most of a benchmark item, whole or in pieces."""
    return benchmark_overlaps(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = read_table(spark, root, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))


def text_probability(spark: SparkSession, root: str) -> DataFrame:
    """log10 probability of every document under word pairs learned from four of five folds."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = fold_of(F.col("doc_id"), 5) == 1
    scored = score(docs, fit(docs.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page, without menus, adverts and other surroundings."""
    return extract_articles(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the usual forms, and all spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit_field(docs))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    usual = F.filter("spans", lambda s: s["usual"])
    kinds = F.transform(usual, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(written(usual), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def piece_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digest of the ids of every document, and a digest of the text they decode to.

    The vocabulary is a file in ``tokenizers``, by default the folder named in TOKENIZER_DIR.
    """
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return pieces.decode(pieces.encode(docs, model), model).select(
        "doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256")
    )


def target_draw(spark: SparkSession, root: str) -> DataFrame:
    """A draw of a tenth of the documents whose words are distributed as in the benchmark texts."""
    return draw_like(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match the words of each benchmark item best."""
    return search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
