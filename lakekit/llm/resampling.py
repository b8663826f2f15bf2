"""Drawing documents whose words are distributed as in a target text.

Words, or runs of words, fall into hashed buckets.  How much more frequent a bucket is in
the target than in the corpus gives its gain, and a document weighs the sum of the gains
of its features.  Adding noise from a Gumbel distribution to the log weights and taking
the highest sums draws without replacement, in proportion to the weights.

The gains are one array of fixed size that scores whole batches of documents; a
distributed radix sort (``radix``) ranks them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.llm.radix import ranked
from lakekit.session import store

# A word is a run of digits, letters in lower case and characters beyond ASCII.
FEATURE_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(FEATURE_WORD), F.lit(0))


def _features(words: Column, longest: int, buckets: int) -> Column:
    """Buckets of all runs of up to ``longest`` consecutive words."""
    bucket = lambda run: (F.crc32(run.cast("binary")) % buckets).cast("int")

    def runs(words: Column, length: int) -> Column:
        run = lambda word, at: bucket(F.concat_ws(" ", word, *[F.get(words, at + i) for i in range(1, length)]))
        return F.slice(F.transform(words, run), 1, F.greatest(F.size(words) - length + 1, F.lit(0)))

    # A variable keeps the words from being taken out of the text again for every run.
    return F.transform(F.array(words), lambda words: F.concat(*[runs(words, length) for length in range(1, longest + 1)]))[0]


def _counts(features: DataFrame, buckets: int) -> np.ndarray:
    """Features in each bucket."""
    counts = np.zeros(buckets)
    for row in features.select(F.explode("features").alias("bucket")).groupBy("bucket").count().collect():  # one row per bucket
        counts[row["bucket"]] = row["count"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target to source frequency, with one added to every count."""
    buckets = len(source)
    ratios = (target + 1) * (source.sum() + buckets) / ((source + 1) * (target.sum() + buckets))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def draw_like(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
              buckets: int = 10_000, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Weight, score and rank of every document in a draw of ``percent`` % that resembles ``target``.

    ``docs`` has whole-number ids; both tables have ``text_col``.  Returns the id,
    ``n_features``, ``weight`` and ``score`` (in thousandths) and ``rank``, which is NULL
    for documents that are not drawn.  Only documents with ``least_words`` words take part;
    equal scores go by id, NULL ids last.  The draw depends on ``seed`` and the ids alone,
    so repeated rows score alike.  NULL and empty texts have no features and weigh 0.
    """
    of = lambda df, *rest: df.select(*rest, _words(F.col(text_col)).alias("words")).select(
        *[F.col("id")] * len(rest), F.size("words").alias("length"), _features(F.col("words"), longest, buckets).alias("features")
    )
    corpus = of(docs, F.col(id_col).cast("long").alias("id"))
    gains = bucket_gains(_counts(corpus, buckets), _counts(of(target), buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch.column("features")
            sums = np.r_[0, np.cumsum(gains[features.values.to_numpy()])]
            ends = features.offsets.to_numpy()
            yield pa.record_batch(
                [batch.column("id"), batch.column("length"), pa.array(np.diff(ends).astype(np.int64)), pa.array(sums[ends[1:]] - sums[ends[:-1]])],
                names=["id", "length", "n_features", "weight"],
            )

    drawn = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(seed), "id").cast("binary"), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / float(1 << 32))))
    scored = store(corpus.mapInArrow(weigh, "id long, length int, n_features long, weight long").withColumn("score", F.col("weight") + noise), "draw-scores")
    able = scored.where(F.col("length") >= least_words)
    quota = percent * able.count() // 100
    ranks = ranked(able, [-F.col("score"), F.col("id")]).withColumn("rank", F.when(F.col("rank") <= quota, F.col("rank")))
    return ranks.unionByName(scored.where(F.col("length") < least_words), allowMissingColumns=True).select(
        F.col("id").alias(id_col), "n_features", "weight", "score", "rank"
    )
