"""The corpus pipeline on made-up documents with planted junk, copies and benchmark passages."""

import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, copies int"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(n))


def made_up():
    """Documents by id: prose from 0, shouting from 1000, near copies from 2000, leaks from 3000, odd rows from 4000."""
    rows = [(i, f"{prose(i, 40)}.\n{prose(i + 10**6, 40)}.") for i in range(300)]
    rows += [(1000 + i, " ".join(w.upper() + "!!" for w in prose(i + 2 * 10**6, 60).split())) for i in range(80)]
    rows += [(2000 + i, f"{rows[i][1][:-1]} changed.") for i in range(20)]
    rows += [(3000 + i, f"{prose(3 * 10**6 + i, 30)} {prose(f"item {i % 3}", 30)} {prose(4 * 10**6 + i, 30)}") for i in range(9)]
    rows += [(4000, None), (4001, ""), (None, prose(77, 50)), (None, prose(78, 50)), (4002, prose(79, 50)), (4002, prose(79, 50))]
    return [(i, t, "en", "ab"[n % 2] if n % 50 else None, len(t or ""), None) for n, (i, t) in enumerate(rows)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(made_up(), DOCUMENTS).write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i < 1000), 0) for i, *_ in made_up() if i is not None and i < 2000]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(i, prose(f"item {i}", 30)) for i in range(3)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_every_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").drop("copies")
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        before = docs.columns
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        left[name] = [r["doc_id"] for r in docs.select("doc_id").collect()]
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == before
    ids = {name: set(x) for name, x in left.items()}
    clean = set(range(300))
    assert clean <= ids["quality"] and not ids["quality"] & set(range(1000, 1080))
    assert not ids["repeated lines"] & set(range(2000, 2020)) and clean <= ids["repeated lines"]
    assert clean <= ids["similar documents"] and left["similar documents"].count(4002) == 1
    assert left["similar documents"].count(None) == 2
    assert clean <= ids["benchmark leaks"] and not ids["benchmark leaks"] & set(range(3000, 3009))
    assert ids["source mix"] <= ids["benchmark leaks"]


def test_similar_documents_keep_one(spark):
    rows = [(i, f"{prose(5, 100)} {i}", "en", "a", 1) for i in range(3, 8)] + [(1, prose(6, 100), "en", "a", 1), (None, f"{prose(5, 100)} x", "en", "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert sorted(r["doc_id"] for r in corpus_pipeline.drop_similar_documents(spark, docs, "").collect()) == [1, 3]


def test_whole_run_and_empty_table(spark, folder, tmp_path):
    assert corpus_pipeline.run(spark, folder).where("copies < 1 OR text IS NULL").count() == 0
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
