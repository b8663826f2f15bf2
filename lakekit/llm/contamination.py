"""Benchmark passages inside documents, found by greedy string tiling.

Documents and benchmark items are compared as words.  Runs of a few words that both
share are seeds, found with a rolling hash.  Seeds grow into the longest matching
stretches; the longest is marked as a tile, then the longest that is left among the
unmarked words, and so on.  The share of an item's words under tiles is its coverage,
so a passage is found when it is cut up, reordered or edited in places.

The benchmark is handed to the tasks in blocks of bounded size, and every block scans
the documents once without a shuffle.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.session import store

# Words of the comparison: runs of letters and digits, without case.
TOKEN = r"[\p{L}\p{N}]+"
# Benchmark words sent to the tasks at once (8 bytes each, and as much for the seeds).
BLOCK_WORDS = 2_000_000
_BASE = np.uint64(0x100000001B3)
_FILTER_BITS = 22


def _words(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN), F.lit(0)), lambda w: F.xxhash64(w))


def rolling_hash(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words."""
    runs = max(0, len(words) - length + 1)
    out = np.zeros(runs, np.uint64)
    for i in range(length):
        out = out * _BASE + words[i:i + runs]
    return out ^ (out >> np.uint64(31))


def tiles(doc: np.ndarray, item: np.ndarray, seeds: list[tuple[int, int]], least: int) -> list[tuple[int, int, int]]:
    """Greedy tiling of an item with stretches of a document: (place, place in item, words).

    ``seeds`` are the places of equal runs of ``least`` words.
    """
    stretches, ends = [], {}
    for p, q in sorted(seeds):
        if p < ends.get(p - q, 0) or not np.array_equal(doc[p:p + least], item[q:q + least]):
            continue
        n = least
        while p + n < len(doc) and q + n < len(item) and doc[p + n] == item[q + n]:
            n += 1
        ends[p - q] = p + n - least + 1
        stretches.append((-n, p, q))
    heapq.heapify(stretches)
    used_doc, used_item, out = set(), np.zeros(len(item), bool), []
    while stretches:
        n, p, q = heapq.heappop(stretches)
        free = [used_item[q + i] or p + i in used_doc for i in range(-n)]
        if not any(free):
            out.append((p, q, -n))
            used_item[q:q - n] = True
            used_doc.update(range(p, p - n))
            continue
        start = 0
        for i in [i for i, taken in enumerate(free) if taken] + [-n]:
            if i - start >= least:
                heapq.heappush(stretches, (start - i, p + start, q + start))
            start = i + 1
    return out


class _Block:
    """A part of the benchmark with its seeds in hash order."""

    def __init__(self, ids: pa.Array, words: pa.ListArray, least: int):
        self.ids, self.least = ids, least
        flat, ends = words.values.to_numpy().view(np.uint64), words.offsets.to_numpy()
        self.items = [flat[a:b] for a, b in zip(ends, ends[1:])]
        hashes = [rolling_hash(item, least) for item in self.items]
        of = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
        at = np.concatenate([np.arange(len(h)) for h in hashes] or [of])
        seeds = np.concatenate(hashes or [np.zeros(0, np.uint64)])
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.of, self.at = seeds[order], of[order], at[order]

    def filter(self) -> np.ndarray:
        known = np.zeros(1 << _FILTER_BITS, bool)
        known[self.seeds >> np.uint64(64 - _FILTER_BITS)] = True
        return known

    def seeds_in(self, runs: np.ndarray, known: np.ndarray) -> dict[int, list[tuple[int, int]]]:
        """Places of shared seeds by item."""
        found: dict[int, list[tuple[int, int]]] = {}
        for p in np.flatnonzero(known[runs >> np.uint64(64 - _FILTER_BITS)]):
            for k in range(np.searchsorted(self.seeds, runs[p]), np.searchsorted(self.seeds, runs[p], "right")):
                found.setdefault(int(self.of[k]), []).append((int(p), int(self.at[k])))
        return found


def _scan(block: _Block, coverage: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = block.filter()
        for batch in batches:
            words = batch.column("words")
            flat, ends = words.values.to_numpy().view(np.uint64), words.offsets.to_numpy()
            rows = []
            for row, (a, b) in enumerate(zip(ends, ends[1:])):
                doc = flat[a:b]
                for i, seeds in block.seeds_in(rolling_hash(doc, block.least), known).items():
                    item = block.items[i]
                    if len({q + k for _, q in seeds for k in range(block.least)}) < coverage * len(item):
                        continue
                    found = tiles(doc, item, seeds, block.least)
                    covered = sum(n for _, _, n in found)
                    if covered >= coverage * len(item):
                        rows.append((row, i, len(item), covered, len(found), min(p for p, _, _ in found)))
            row, item, size, covered, count, first = (pa.array(x, pa.int64()) for x in (zip(*rows) if rows else [[]] * 6))
            yield pa.record_batch(
                [batch.column("id").take(row), block.ids.take(item), size, covered, count, first],
                names=["id", "item_id", "item_words", "covered_words", "tiles", "first_word"],
            )

    return run


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, coverage: float = 0.6, least: int = 5,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Documents that hold at least ``coverage`` of a benchmark item's words.

    A tile has at least ``least`` words.  Returns one row per document and item: both
    ids, ``item_words``, ``covered_words``, ``tiles``, ``first_word`` (where the first
    tile starts in the document) and ``coverage``.

    NULL and empty texts overlap with nothing, and neither do items shorter than
    ``least`` words, which occur by chance.  Repeated rows are reported one by one.
    """
    items = store(
        benchmark.select(F.col(item_col).alias("item_id"), _words(F.col(item_text_col)).alias("words")).where(F.size("words") >= least),
        "benchmark-words",
    )
    blocks = -(-(items.agg(F.sum(F.size("words"))).first()[0] or 0) // BLOCK_WORDS)
    texts = docs.select(F.col(id_col).alias("id"), _words(F.col(text_col)).alias("words"))
    id_type, item_type = texts.schema["id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    schema = f"id {id_type}, item_id {item_type}, item_words long, covered_words long, tiles long, first_word long"
    found = [docs.sparkSession.createDataFrame([], schema)]
    for number in range(blocks):
        part = items.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == number).toArrow().combine_chunks().to_batches()
        for batch in part:
            found.append(texts.mapInArrow(_scan(_Block(batch.column("item_id"), batch.column("words"), least), coverage), schema))
    return reduce(DataFrame.unionByName, found).select(
        F.col("id").alias(id_col), F.col("item_id").alias(item_col), "item_words", "covered_words", "tiles", "first_word",
        (F.col("covered_words") / F.col("item_words")).alias("coverage"),
    )
