"""Scoring texts with an interpolated modified Kneser-Ney model of word pairs.

Spark counts words and pairs in two passes.  Every batch sorts and merges its own
counts first, so a frequent pair travels once per batch.  The model is a set of sorted
arrays in the shared folder, split by hash: word hashes with their counts, and pairs of
word numbers with theirs.  Workers map these files into memory and look up a whole
batch of texts at once, in sorted order.

A word's number is its place in the sorted word hashes, so pairs fit one integer, and
what the model knows about a context is a plain array by number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.llm import arrays
from lakekit.llm.text import WORD
from lakekit.session import fresh_work_dir, store

# Characters of training text behind one file of the model.
SHARD_CHARS = 16_000_000
# Hash that stands for the end of a text, which also begins the next one.
END = np.uint64(0x9E3779B97F4A7C15)
# Pairs are kept multiplied by an odd number, which deals those of a frequent word evenly.
_SPREAD = 0xD6E8FEB86659FD93
_GATHER = np.uint64(pow(_SPREAD, -1, 1 << 64))
# Tokens looked up at once, and counts a task merges before it passes them on.
PIECE, MERGE = 1_000_000, 3_000_000
_BLOBS = "shard long, keys binary, counts binary"


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text with A-Z in lower case; empty for a NULL text."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.transform(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches cut between texts, so that a piece has about ``PIECE`` words."""
    for batch in batches:
        ends = batch.column("words").offsets.to_numpy()
        start = 0
        while start < len(batch):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + PIECE, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def _stream(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of a batch with an end after each text, and the place of each end."""
    flat, ends = column.values.to_numpy().view(np.uint64), column.offsets.to_numpy()
    return np.insert(flat[ends[0]:ends[-1]], ends[1:] - ends[0], END), ends[1:] - ends[0] + np.arange(len(column))


def _merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with summed counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def _tallied(parts: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct keys with their counts, merged over as many parts as fit."""
    held, size = [], 0
    for part in parts:
        held.append(np.unique(part, return_counts=True))
        size += len(held[-1][0])
        if size > MERGE:
            yield _merged(*map(np.concatenate, zip(*held)))
            held, size = [], 0
    if held:
        yield _merged(*map(np.concatenate, zip(*held)))


def _find(where: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of keys in a sorted array, and whether they are there."""
    at = np.searchsorted(where, keys)
    at[at == len(where)] = 0
    return at, where[at] == keys if len(where) else np.zeros(len(keys), bool)


@dataclass
class PairModel:
    """A fitted model: where its files are, and the totals that probabilities need."""

    folder: str
    shards: int
    starts: tuple[int, ...]  # first word number of each file of words
    tokens: int
    pairs: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    word_rest: float  # discounted mass of the words, shared evenly by all words and the unknown one

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_files"}

    @cached_property
    def _files(self) -> dict:
        return {}

    def _file(self, name: str, dtype: type) -> np.ndarray:
        if name not in self._files:
            self._files[name] = arrays.load(self.folder, name, dtype)
        return self._files[name]

    def word_numbers(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number (-1 if unknown) and count of each word."""
        numbers, counts = np.full(len(hashes), -1, np.int64), np.zeros(len(hashes), np.int64)
        for shard, at in _by_shard(_shard(hashes, self.shards), hashes):
            place, known = _find(self._file(f"words-{shard}", np.uint64), hashes[at])
            at, place = at[known], place[known]
            numbers[at] = place + self.starts[shard]
            counts[at] = self._file(f"word-counts-{shard}", np.int64)[place]
        return numbers, counts

    def pair_counts(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Training count of each pair of word numbers; 0 with an unknown word."""
        counts = np.zeros(len(left))
        known = np.flatnonzero((left >= 0) & (right >= 0))
        keys = _pair(left[known], right[known])
        for shard, at in _by_shard(_shard(keys, self.shards), keys):
            place, there = _find(self._file(f"pairs-{shard}", np.uint64), keys[at])
            counts[known[at[there]]] = self._file(f"pair-counts-{shard}", np.float32)[place[there]]
        return counts

    def by_number(self, name: str, numbers: np.ndarray) -> np.ndarray:
        """Values of an array kept by word number; 0 for unknown words."""
        out = np.zeros(len(numbers))
        file = np.searchsorted(self.starts, numbers, "right") - 1
        for shard in np.unique(file[numbers >= 0]):
            at = np.flatnonzero((file == shard) & (numbers >= 0))
            out[at] = self._file(f"{name}-{shard}", np.float64)[numbers[at] - self.starts[shard]]
        return out

    def log_probability(self, hashes: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 P(word | word before it), and the word's training count."""
        numbers, counts = self.word_numbers(hashes)
        contexts, seen = numbers[before], counts[before]
        after = self.by_number("followed", numbers)
        lower = (after - _discount(after, self.word_discounts) + self.word_rest / (self.starts[-1] + 1)) / max(self.pairs, 1)
        if not self.pairs:
            lower = np.ones(len(hashes))
        both = self.pair_counts(contexts, numbers)
        rest = self.by_number("rest", contexts)
        upper = (both - _discount(both, self.pair_discounts) + rest * lower) / np.maximum(seen, 1)
        return np.log10(np.where(seen > 0, upper, lower)), counts


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    """File of each key; files follow the order of the keys."""
    return ((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return ((left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)) * np.uint64(_SPREAD)


def _by_shard(shard: np.ndarray, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Places of the keys of each file, in key order."""
    order = np.argsort(keys)
    shard = shard[order]
    starts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]][:len(shard)])
    for a, b in zip(starts, np.r_[starts[1:], len(shard)]):
        yield int(shard[a]), order[a:b]


def _discount(counts: np.ndarray, discounts: tuple[float, float, float]) -> np.ndarray:
    return np.array([0.0, *discounts])[np.minimum(counts, 3).astype(int)]


def _discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """Discounts of counts 1, 2 and 3 or more, from how many keys have counts 1 to 4."""
    if not (n1 and n2 and n3):
        return 0.5, 1.0, 1.5
    y = n1 / (n1 + 2 * n2)
    found = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return found if all(0 < d <= k for k, d in enumerate(found, 1)) else (0.5, 1.0, 1.5)


def _emit(keys: np.ndarray, counts: np.ndarray, shard: np.ndarray) -> pa.RecordBatch:
    """One row per shard with its keys and counts as bytes."""
    rows = [(int(s), keys[at].tobytes(), counts[at].tobytes()) for s, at in _by_shard(shard, keys)]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 3, (pa.int64(), pa.binary(), pa.binary()))],
                           names=["shard", "keys", "counts"])


def _gathered(group: pd.DataFrame, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    return _merged(np.frombuffer(b"".join(group["keys"]), np.uint64), np.frombuffer(b"".join(group["counts"]), dtype))


def _save_words(folder: str):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        keys, counts = _gathered(group, np.int64)
        shard = int(group["shard"].iloc[0])
        arrays.save(folder, f"words-{shard}", keys)
        arrays.save(folder, f"word-counts-{shard}", counts)
        return pd.DataFrame({"shard": [shard], "words": [len(keys)], "tokens": [int(counts.sum())]})

    return run


def _save_pairs(folder: str):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        keys, counts = _gathered(group, np.int64)
        shard = int(group["shard"].iloc[0])
        arrays.save(folder, f"pairs-{shard}", keys)
        arrays.save(folder, f"pair-counts-{shard}", counts.astype(np.float32))
        return pd.DataFrame({"shard": [shard]} | {f"n{k}": [int((counts == k).sum())] for k in range(1, 5)} | {"pairs": [len(keys)]})

    return run


def _contexts(model: PairModel):
    """From each file of pairs: how often a word follows (odd) and is followed by counts 1, 2, 3+ (even)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = np.array(model.starts)
        for batch in batches:
            for shard in batch.column("shard").to_pylist():
                keys = arrays.load(model.folder, f"pairs-{shard}", np.uint64) * _GATHER
                rest = _discount(arrays.load(model.folder, f"pair-counts-{shard}", np.float32), model.pair_discounts)
                for keep, numbers, values in ((0, keys >> np.uint64(32), rest), (1, keys & np.uint64(0xFFFFFFFF), np.ones(len(keys)))):
                    numbers, sums = _merged(numbers, values)
                    yield _emit(numbers * np.uint64(2) + np.uint64(keep), sums, np.searchsorted(starts, numbers.astype(np.int64), "right") - 1)

    return run


def _save_contexts(model: PairModel):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        keys, sums = _gathered(group, np.float64)
        shard = int(group["shard"].iloc[0])
        size, out = model.starts[shard + 1] - model.starts[shard], {}
        for keep, name in enumerate(("rest", "followed")):
            values, at = np.zeros(size), keys % np.uint64(2) == keep
            values[(keys[at] >> np.uint64(1)).astype(np.int64) - model.starts[shard]] = sums[at]
            arrays.save(model.folder, f"{name}-{shard}", values)
            out |= {f"n{k}": [int((values == k).sum())] for k in range(1, 5)} | {"more": [int((values >= 3).sum())]}
        return pd.DataFrame({"shard": [shard]} | out)

    return run


def fit(docs: DataFrame, text_col: str = "text") -> PairModel:
    """Count words and pairs of all texts and write the model to the shared folder."""
    spark = docs.sparkSession
    folder = fresh_work_dir(spark, "pair-model")
    shards = 1 + (docs.agg(F.sum(F.length(text_col))).first()[0] or 0) // SHARD_CHARS
    texts = docs.select(word_hashes(F.col(text_col)).alias("words"))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in _tallied(_stream(piece.column("words"))[0] for piece in _pieces(batches)):
            yield _emit(keys, counts, _shard(keys, shards))

    saved = store(
        texts.mapInArrow(words, _BLOBS).groupBy("shard").applyInPandas(_save_words(folder), "shard long, words long, tokens long"), "model-words"
    )
    sizes = {r["shard"]: r for r in saved.collect()}  # one row per file
    starts = np.cumsum([0] + [sizes[s]["words"] if s in sizes else 0 for s in range(shards)])
    if starts[-1] >= 1 << 32:
        raise ValueError("more distinct words than word numbers")
    tokens = sum(r["tokens"] for r in sizes.values())
    model = PairModel(folder, shards, tuple(int(s) for s in starts), tokens, 0, (0.5, 1.0, 1.5), (0.5, 1.0, 1.5), 0.0)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = (model.word_numbers(np.insert(_stream(piece.column("words"))[0], 0, END))[0] for piece in _pieces(batches))
        for keys, counts in _tallied(_pair(n[:-1], n[1:]) for n in numbers):
            yield _emit(keys, counts, _shard(keys, shards))

    counted = store(
        texts.mapInArrow(pairs, _BLOBS).groupBy("shard")
        .applyInPandas(_save_pairs(folder), "shard long, n1 long, n2 long, n3 long, n4 long, pairs long"), "model-pairs",
    )
    *ns, model.pairs = (x or 0 for x in counted.agg(*[F.sum(c) for c in ("n1", "n2", "n3", "n4", "pairs")]).first())
    model.pair_discounts = _discounts(*ns)
    contexts = store(
        counted.select("shard").repartition(min(shards, 1000), "shard").mapInArrow(_contexts(model), _BLOBS).groupBy("shard")
        .applyInPandas(_save_contexts(model), "shard long, n1 long, n2 long, n3 long, n4 long, more long"), "model-contexts",
    )
    *ns, more = (x or 0 for x in contexts.agg(*[F.sum(c) for c in ("n1", "n2", "n3", "n4", "more")]).first())
    model.word_discounts = _discounts(*ns)
    model.word_rest = sum(d * n for d, n in zip(model.word_discounts, (ns[0], ns[1], more)))
    return model


def score(docs: DataFrame, model: PairModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """log10 probability of each whole text, its end included.

    Returns the id column, ``n_tokens`` (words and the end), ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (the same text under single words
    with half a count added), ``score`` and ``perplexity``.  NULL and empty texts are an
    end alone.
    """
    texts = docs.select(F.col(id_col).alias("id"), word_hashes(F.col(text_col)).alias("words"))
    spread = np.log10(model.tokens + 0.5 * (model.starts[-1] + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            stream, ends = _stream(batch.column("words"))
            before = np.r_[ends[-1], np.arange(len(stream) - 1)]  # the last end begins the first text
            found, counts = model.log_probability(stream, before)
            starts = np.r_[0, ends[:-1] + 1]
            sums = [np.add.reduceat(x, starts) for x in ((counts > 0).astype(np.int64), np.log10(counts + 0.5) - spread, found)]
            yield pa.record_batch(
                [batch.column("id"), pa.array(ends - starts + 1), *map(pa.array, sums)],
                names=["id", "n_tokens", "n_known", "base_score", "score"],
            )

    id_type = texts.schema["id"].dataType.simpleString()
    scored = texts.mapInArrow(run, f"id {id_type}, n_tokens long, n_known long, base_score double, score double")
    return scored.select(
        F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
