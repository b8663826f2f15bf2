"""Similarity join of documents on the Jaccard overlap of their word n-grams.

1. Every distinct text gets a MinHash sketch of its n-grams.  Texts that agree on a
   band of the sketch fall into one family; unrelated texts practically never do.
2. Within a family, pairs are compared a few hash values at a time.  A pair is
   dropped as soon as the posterior probability that its similarity reaches the
   threshold, given the values that agreed so far, is below a tolerance.
3. What survives is decided by the exact similarity of the n-gram sets.

Copies of a text are compared once and counted.  A large family is cut into chunks
and every pair of chunks is a task of its own, so memory stays bounded and the work
spreads; what a task reports is one row per document, not its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.llm.components import components
from lakekit.llm.sieve import likely_in
from lakekit.session import store

# Words of the comparison: runs of letters and digits, without case.
TOKEN = r"[\p{L}\p{N}]+"
# Hash values in a sketch, cut into bands of ROWS values.
VALUES, ROWS = 252, 6
# Hash values compared between two looks at the posterior.
STEP = 28
# Documents of a family that meet in one task are at most about twice this number.
CHUNK = 256
# Prior of the similarity is uniform; a pair is dropped below this posterior.
TOLERANCE = 1e-6


def _multipliers() -> np.ndarray:
    rng = np.random.default_rng(11)
    return rng.integers(0, 1 << 31, VALUES, dtype=np.uint32) * 2 + 1


def shingle_set(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``n`` words; a shorter text is one run."""
    words = words.view(np.uint64)
    runs = max(1, len(words) - n + 1)
    mixed = np.zeros(runs, np.uint64)
    for i in range(min(n, len(words))):
        mixed = (mixed ^ words[i:i + runs]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def sketch(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Smallest value of the set under each of the hash functions."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(multipliers), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(low), 2048):
        np.minimum(least, (low[start:start + 2048, None] * multipliers).min(axis=0), out=least)
    return least


@lru_cache
def needed_matches(threshold: float, tolerance: float = TOLERANCE) -> tuple[int, ...]:
    """Fewest agreeing values that keep a pair, after each ``STEP`` values.

    With a uniform prior, P(similarity >= t | m of n agree) is the probability that a
    binomial of n + 1 trials with chance t is at most m.
    """
    out = []
    for n in range(STEP, VALUES + 1, STEP):
        below, m = (1 - threshold) ** (n + 1), 0
        while below < tolerance and m < n:
            m += 1
            below += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return tuple(out)


def similar_pairs(
    sets: list[np.ndarray], sketches: np.ndarray, threshold: float, right_from: int = 0
) -> Iterator[tuple[int, int]]:
    """Pairs ``i < j`` with Jaccard similarity of at least ``threshold``.

    With ``right_from``, only pairs with one member on either side of it.
    """
    sizes = np.array([len(s) for s in sets])
    needed = needed_matches(threshold)
    for i in range(right_from or len(sets)):
        alive = np.arange(max(i + 1, right_from), len(sets))
        smaller, larger = np.minimum(sizes[alive], sizes[i]), np.maximum(sizes[alive], sizes[i])
        alive = alive[smaller >= threshold * larger]
        matches = np.zeros(len(alive), np.int32)
        for step, least in enumerate(needed):
            if not len(alive):
                break
            at = slice(step * STEP, (step + 1) * STEP)
            matches = matches + (sketches[alive, at] == sketches[i, at]).sum(axis=1)
            alive, matches = alive[matches >= least], matches[matches >= least]
        for j in alive:
            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if both >= threshold * (sizes[i] + sizes[j] - both):
                yield i, int(j)


def _words(text: str) -> Column:
    """Hashes of the words of a text, in order; empty for a NULL text."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN), F.lit(0))
    return F.transform(words, lambda w: F.xxhash64(w))


def _key(words: str) -> Column:
    return F.when(F.size(words) > 0, F.xxhash64(words))


def _bands(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        multipliers = _multipliers()
        weights = np.random.default_rng(12).integers(0, 1 << 62, (VALUES // ROWS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        numbers = np.arange(VALUES // ROWS, dtype=np.uint64)
        for batch in batches:
            words = batch.column("words")
            flat, ends = words.values.to_numpy(), words.offsets.to_numpy()
            bands = [
                (sketch(shingle_set(flat[a:b], n), multipliers).reshape(-1, ROWS) * weights).sum(axis=1, dtype=np.uint64) + numbers
                if a < b else numbers[:0] for a, b in zip(ends, ends[1:])
            ]
            offsets = np.concatenate([[0], np.cumsum([len(b) for b in bands])]).astype(np.int32)
            values = np.concatenate([numbers[:0], *bands]).view(np.int64)
            yield pa.record_batch(
                [*batch.columns[:3], pa.ListArray.from_arrays(offsets, values)], names=["id", "text_hash", "key", "bands"]
            )

    return run


def _compare(n: int, threshold: float):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        multipliers, found = _multipliers(), []
        for _, family in group.groupby("family", sort=False):
            family = family.sort_values(["side", "key"])
            split = int((family["side"] == 0).sum()) if family["across"].iloc[0] else 0
            if family["across"].iloc[0] and split in (0, len(family)):
                continue
            keys, copies = family["key"].to_numpy(), family["copies"].to_numpy()
            sets = [shingle_set(np.asarray(w, np.int64), n) for w in family["words"]]
            sketches = np.stack([sketch(s, multipliers) for s in sets])
            root, partners, texts = np.arange(len(keys)), np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
            for i, j in similar_pairs(sets, sketches, threshold, split):
                partners[i] += copies[j]
                partners[j] += copies[i]
                texts[[i, j]] += 1
                a, b = root[i], root[j]
                if a != b:
                    root[root == max(a, b)] = min(a, b)
            some = texts > 0
            found.append(pd.DataFrame({"key": keys[some], "root": keys[root[some]], "partners": partners[some], "texts": texts[some]}))
        return pd.concat(found) if found else pd.DataFrame({c: np.zeros(0, np.int64) for c in ("key", "root", "partners", "texts")})

    return run


def ngram_links(docs: DataFrame, n: int = 5, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Classes of documents whose word n-grams overlap by at least ``threshold``.

    Returns one row per input row: the id column; ``key``, equal for texts with the
    same words; ``class_id``, the smallest id among all documents linked to this one
    directly or through others; ``links``, the number of other rows whose text is
    similar to this one's, copies included; and ``linked_texts``, the number of
    different texts among them.

    Texts shorter than ``n`` words match only their copies.  NULL texts and texts
    without words match nothing: each keeps its own id as its class and a NULL
    ``key``.  A row with a NULL id has the class of its group, if any.
    """
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = narrow.schema["id"].dataType.simpleString()
    rows = store(
        narrow.select("id", F.xxhash64("text").alias("text_hash"), _words("text").alias("words"))
        .select("id", "text_hash", _key("words").alias("key"), "words")
        .mapInArrow(_bands(n), f"id {id_type}, text_hash long, key long, bands array<long>"),
        "jaccard-bands",
    )
    texts = rows.where("key IS NOT NULL").groupBy("key").agg(
        F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"), F.min("text_hash").alias("text_hash")
    )
    banded = rows.select("key", F.explode("bands").alias("band")).distinct()
    leaders = banded.groupBy("band").agg(F.min("key").alias("leader"), F.max("key").alias("other")).where("leader <> other")
    families = components(banded.join(leaders, "band").select("key", "leader"), "key", "leader")
    sizes = families.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / CHUNK).alias("chunks"))
    members = store(
        families.join(sizes, "root").join(texts.select(F.col("key").alias("id"), "text_hash", "copies"), "id")
        .select(F.col("id").alias("key"), "text_hash", F.col("root").alias("family"), "copies", "chunks"),
        "jaccard-families",
    )
    bins = max(1, members.count() // CHUNK)
    found = store(_pairs(narrow, members, bins, n, threshold), "jaccard-links")

    classes = components(found, "key", "root").select(F.col("id").alias("key"), "root")
    totals = found.groupBy("key").agg(F.sum("partners").alias("partners"), F.sum("texts").alias("linked_texts"))
    known = store(
        texts.join(classes, "key", "left").join(totals, "key", "left").withColumn("root", F.coalesce("root", "key")), "jaccard-texts"
    )
    firsts = known.groupBy("root").agg(F.min("first_id").alias("class_id"))
    per_text = known.join(firsts, "root").select(
        F.col("key").alias("_key"), "class_id",
        (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("links"),
        F.coalesce("linked_texts", F.lit(0)).alias("linked_texts"),
    )
    return rows.select("id", "key").join(per_text, F.col("key") == F.col("_key"), "left").select(
        F.col("id").alias(id_col), "key",
        F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("linked_texts", F.lit(0)).alias("linked_texts"),
    )


def _pairs(docs: DataFrame, members: DataFrame, bins: int, n: int, threshold: float) -> DataFrame:
    """Similar texts within each family: per text its partners and the smallest text it leads to.

    Small families share ``bins`` tasks; each pair of chunks of a large one has its own.
    """
    texts = (
        likely_in(docs.select("text", F.xxhash64("text").alias("text_hash")), "text_hash", members.select("text_hash"))
        .join(members, "text_hash").dropDuplicates(["key"])
        .withColumn("chunk", F.pmod(F.xxhash64("key", F.lit(3)), F.col("chunks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
        .withColumns({"low": F.least("chunk", "other"), "high": F.greatest("chunk", "other")})
    )
    alone = F.col("chunks") == 1
    dealt = texts.select(
        F.when(alone, F.pmod(F.xxhash64("family"), F.lit(bins))).otherwise(F.col("family")).alias("deal"),
        F.when(alone, F.lit(-1)).otherwise(F.col("low")).alias("low"), "high",
        "family", "key", "copies", (F.col("low") != F.col("high")).alias("across"),
        (F.col("chunk") != F.col("low")).cast("int").alias("side"), _words("text").alias("words"),
    )
    return dealt.groupBy("deal", "low", "high").applyInPandas(
        _compare(n, threshold), "key long, root long, partners long, texts long"
    )
