"""Ranked lexical search: the documents that match a query's words best, exactly.

A document's impact on a query grows with how often it holds a word and shrinks with its
length.  Each document is folded into a sketch, one row of a table with a column per word
hash, which keeps the largest impact that falls into a column.  Adding up the columns of a
query's words bounds its score from above, for a batch of documents and all queries of a
block in one product.  Documents are then scored exactly in the order of their bounds,
until a bound falls below the score that the query's last place already has.

Texts are cut into terms as bytes, many documents in one step: once to count the documents
that hold a term, and once more to score them, which is cheaper than keeping the terms.

Queries are kept as files of bounded size in the shared folder, which the tasks read, so
neither they nor any document passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakekit.llm import arrays
from lakekit.llm.sieve import likely_in
from lakekit.session import fresh_work_dir, store

# A term is a run of ASCII letters, digits and characters beyond ASCII, whose bytes in UTF-8
# all have the high bit.  The table has the lower-case form of these bytes, and 0 for others.
TERM_BYTES = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 0 for b in range(256)], np.uint8)
# Keeps the first 0 to 8 bytes of a word.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# Terms of more bytes are hashed one by one.
SHORT = 64
# Columns of a sketch, documents and about how many bytes of text are looked at together.
WIDTH, DOCUMENTS, BYTES = 2048, 1024, 6_000_000
# Queries in a file, and documents scored exactly between two looks at the last place.
BLOCK, STEP = 512, 64
# Groups that share the work of picking the best of a query.
SPREAD = 64
# Stands for the document itself among its terms, to count documents and all their terms.
_DOCUMENT = 0


def _ends(texts: pa.Array) -> np.ndarray:
    """Where each text of a large binary array begins in its data, and where the last one ends."""
    return np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]


def hashed_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of all texts in order, repeats included, and how many lie before each text and in all.

    ``texts`` is a large binary array without NULLs.
    """
    ends = _ends(texts)
    size = int(ends[-1] - ends[0])
    data = np.zeros(size + 8, np.uint8)  # the last word may reach beyond the texts
    if size:
        np.take(TERM_BYTES, np.frombuffer(texts.buffers()[2], np.uint8, size, int(ends[0])), out=data[:size])
    ends, inside = ends - ends[0], data[:size] != 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    # Terms of neighbouring texts do not run into each other.
    begins, stops = ends[ends < size], ends[ends > 0] - 1
    first[begins], last[stops] = inside[begins], inside[stops]
    starts = np.flatnonzero(first)
    sizes = np.flatnonzero(last) + 1 - starts

    words = np.ndarray(size + 1, "<u8", data, strides=(1,))
    hashes = np.zeros(len(starts), np.uint64)
    for at in range(0, SHORT, 8):
        longer = np.flatnonzero(sizes > at) if at else slice(None)
        mixed = hashes[longer] ^ (words[starts[longer] + at] & FIRST_BYTES[np.minimum(sizes[longer] - at, 8)])
        mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        hashes[longer] = mixed ^ (mixed >> np.uint64(31))
    for i in np.flatnonzero(sizes > SHORT):
        hashes[i] = int.from_bytes(blake2b(data[starts[i]:starts[i] + sizes[i]], digest_size=8).digest(), "little")
    return hashes.view(np.int64), np.searchsorted(starts, ends)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids (the first column) of some rows at a time, with the terms of their texts (the second)."""
    for batch in batches:
        texts, start = batch.column(1).cast(pa.large_binary()), 0
        ends = _ends(texts)
        while start < len(batch):
            stop = int(np.searchsorted(ends, ends[start] + BYTES, "right")) - 1
            stop = min(max(stop, start + 1), start + DOCUMENTS, len(batch))
            yield batch.column(0).slice(start, stop - start), *hashed_terms(texts.slice(start, stop - start))
            start = stop


def _distinct(terms: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The vocabulary, and the distinct terms of every text with their counts.

    A text's number times the size of the vocabulary plus a term's place in it is one sorted key.
    """
    lengths = np.diff(ends)
    vocabulary, codes = np.unique(terms, return_inverse=True)
    return vocabulary, *np.unique(np.repeat(np.arange(len(lengths)), lengths) * max(1, len(vocabulary)) + codes, return_counts=True)


def _asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The terms of every query."""
    for keys, terms, ends in _pieces(batches):
        yield pa.record_batch([keys.take(pa.array(np.repeat(np.arange(len(keys)), np.diff(ends)))), pa.array(terms)], names=["key", "term"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents each term is; for ``_DOCUMENT`` all with terms, and the terms they have."""
    for _, terms, ends in _pieces(batches):
        if len(terms):
            vocabulary, pairs, _ = _distinct(terms, ends)
            documents = np.append(np.bincount(pairs % len(vocabulary)), np.count_nonzero(np.diff(ends)))
            length = np.append(np.zeros(len(vocabulary), np.int64), len(terms))
            yield pa.record_batch([pa.array(np.append(vocabulary, _DOCUMENT)), pa.array(documents), pa.array(length)], names=["term", "documents", "length"])


class Queries:
    """A block of queries: their keys, terms and the terms' weights, from the shared folder."""

    def __init__(self, folder: str, block: int) -> None:
        self.keys, self.of, self.terms, self.weights = (arrays.load(folder, f"{name}-{block}", np.int64) for name in ("keys", "of", "terms", "weights"))
        self.starts = np.searchsorted(self.of, np.arange(len(self.keys) + 1))

    def bounds(self, sketches: np.ndarray) -> np.ndarray:
        """The most that each document (row) can score for each query (column)."""
        lookup = np.zeros((WIDTH, len(self.keys)))
        np.add.at(lookup, (self.terms % WIDTH, self.of), self.weights)
        return sketches @ lookup


def _save_queries(folder: str):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["key", "term"])
        keys, of = np.unique(group["key"].to_numpy(), return_inverse=True)
        block = int(group["block"].iloc[0])
        for name, values in (("keys", keys), ("of", of), ("terms", group["term"].to_numpy()), ("weights", group["weight"].to_numpy())):
            arrays.save(folder, f"{name}-{block}", values.astype(np.int64))
        return pd.DataFrame({"block": [block]})

    return run


class Documents:
    """A batch of documents: the distinct terms of each with their impacts, and the sketches."""

    def __init__(self, terms: np.ndarray, ends: np.ndarray, mean_length: tuple[int, int]) -> None:
        lengths = np.diff(ends)
        self.vocabulary, self.pairs, counts = _distinct(terms, ends)
        self.size = max(1, len(self.vocabulary))
        of, code = self.pairs // self.size, self.pairs % self.size
        documents, total = mean_length
        length = 50 + 50 * lengths.astype(np.int64) * documents // total
        self.impacts = 1_000_000_000 * counts // (1000 * counts + 20 * length[of])
        self.sketches = np.zeros((len(lengths), WIDTH))
        np.maximum.at(self.sketches, (of, self.vocabulary[code] % WIDTH if len(code) else code), self.impacts)

    def scores(self, documents: np.ndarray, asked: np.ndarray, queries: Queries) -> np.ndarray:
        """Exact score of each document for the query beside it."""
        sizes = queries.starts[asked + 1] - queries.starts[asked]
        begins = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) - np.repeat(begins - queries.starts[asked], sizes)
        code = np.searchsorted(self.vocabulary, queries.terms[at])
        code[code == self.size] = 0
        pair = np.repeat(documents, sizes) * self.size + code
        place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        there = (self.vocabulary[code] == queries.terms[at]) & (self.pairs[place] == pair)
        return np.add.reduceat(np.where(there, queries.weights[at] * self.impacts[place], 0), begins)


def _best(rows: pa.Table, places: int) -> pa.Table:
    """The first ``places`` rows of every query: highest score, then smallest id."""
    rows = rows.sort_by([("key", "ascending"), ("score", "descending"), ("id", "ascending")])
    keys = rows["key"].to_numpy()
    return rows.filter(pa.array(np.arange(len(keys)) - np.searchsorted(keys, keys) < places))


class Places:
    """The best documents that a task has seen for each query of a block."""

    def __init__(self, queries: Queries, schema: pa.Schema, places: int) -> None:
        self.queries, self.places = queries, places
        self.best = schema.empty_table()
        self.least = np.ones(len(queries.keys), np.int64)  # the score a document needs

    def look_at(self, documents: Documents, ids: pa.Array) -> None:
        bounds = self.queries.bounds(documents.sketches)
        order = np.argsort(-bounds, axis=0, kind="stable")
        for start in range(0, len(ids), STEP):
            document = order[start:start + STEP]
            query = np.broadcast_to(np.arange(len(self.queries.keys)), document.shape)
            open_ = bounds[document, query] >= self.least
            if not open_.any():
                break
            document, query = document[open_], query[open_]
            scores = documents.scores(document, query, self.queries)
            good = scores >= self.least[query]
            found = pa.table([pa.array(self.queries.keys[query[good]]), ids.take(pa.array(document[good])), pa.array(scores[good])], schema=self.best.schema)
            self.best = _best(pa.concat_tables([self.best, found]), self.places)
            keys, scores = self.best["key"].to_numpy(), self.best["score"].to_numpy()
            last = np.searchsorted(keys, self.queries.keys) + self.places - 1
            full = np.flatnonzero(last < np.searchsorted(keys, self.queries.keys, "right"))
            self.least[full] = scores[last[full]]


def search(docs: DataFrame, queries: DataFrame, places: int = 50, id_col: str = "doc_id", text_col: str = "text", query_col: str = "item_id") -> DataFrame:
    """The ``places`` best documents for every query, best first: ``query_col``, ``rank``, ``id_col`` and ``score``.

    ``queries`` has ``query_col`` and ``text_col``; rows with the same query id, which may
    be NULL, are one query with the terms of all.  Ids of documents need an order; equal scores
    go by id, NULL ids last, and repeated rows take a place each.  Texts without terms, among them NULL and
    empty ones, match nothing, and a query without a match has no rows.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")
    asked = store(queries.select(F.xxhash64(query_col).alias("key"), text).mapInArrow(_asked, "key long, term long").distinct(), "query-terms")
    texts = docs.select(F.col(id_col).alias("id"), text)
    wanted = asked.select("term").distinct().unionByName(spark.range(_DOCUMENT, _DOCUMENT + 1).toDF("term"))
    held = likely_in(texts.mapInArrow(_count, "term long, documents long, length long"), "term", wanted)
    counts = store(held.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("length").alias("length")), "term-counts")
    total = counts.where(F.col("term") == _DOCUMENT).first()
    schema = docs.select(F.lit(0).cast("long").alias("key"), F.col(id_col).alias("id"), F.lit(0).cast("long").alias("score")).schema
    if total is None:
        return spark.createDataFrame([], schema).select(F.col("key").alias(query_col), F.lit(0).alias("rank"), F.col("id").alias(id_col), "score")
    documents = total["documents"]
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2.0 * F.col("documents") + 1)))
    folder, blocks = fresh_work_dir(spark, "queries"), 1 + asked.select("key").distinct().count() // BLOCK
    weighed = asked.join(counts, "term").select("key", "term", weight.alias("weight"), F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block"))
    saved = store(weighed.groupBy("block").applyInPandas(_save_queries(folder), "block long"), "query-blocks")
    numbers = [row["block"] for row in saved.collect()]  # one number per block

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, Places] = {}
        for ids, terms, ends in _pieces(batches):
            piece = Documents(terms, ends, (documents, total["length"]))
            for block in numbers:
                if block not in best:
                    best[block] = Places(Queries(folder, block), pa.schema([("key", pa.int64()), ("id", ids.type), ("score", pa.int64())]), places)
                best[block].look_at(piece, ids)
        for found in best.values():
            yield from found.best.to_batches()

    found = texts.mapInArrow(run, schema)
    best_first = [F.col("score").desc(), F.col("id").asc_nulls_last()]
    some = Window.partitionBy("key", F.pmod(F.xxhash64("id"), F.lit(SPREAD))).orderBy(*best_first)
    ranked = found.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= places)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("key").orderBy(*best_first))).where(F.col("rank") <= places)
    names = queries.select(F.col(query_col), F.xxhash64(query_col).alias("key")).distinct()
    return ranked.join(names, "key").select(query_col, "rank", F.col("id").alias(id_col), "score")
