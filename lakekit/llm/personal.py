"""Personal data in texts: exact patterns, and a skip-chain random field for the rest.

Emails, IP addresses, card and phone numbers in their usual form are found by pattern.
The same number often appears again in the same document without the sign that gave it
away: a phone number without its plus, an address spelled with "(at)".  Every pattern
match and every string that only looks like one is a node of a random field.  Neighbours
in the text are linked, and so are distant nodes with the same digits or letters: each
with the one before it and with a pattern match.  Messages pass along the links until
the labels of a document agree, and strings that end up as personal data with high
probability are reported too.

The weights come from the pattern matches themselves, seen without the characters that
gave them away (pseudo-likelihood), so no labelled data is needed.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.llm.text import unit_hash
from lakekit.session import store

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Strings that may be personal data without the usual form.
NUMBER = re.compile(r"\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,18}(?![0-9])")
SPELLED = re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]+(?:\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]+)+", re.A)

# Digits that two numbers must share at their end to be linked.
SHARED_DIGITS = 7
# Characters between neighbours in the text that are still linked.
NEAR = 200
CONTEXTS = 32
FEATURES = 11 + CONTEXTS + 2 * (NONE + 1)
# Messages have settled when none changes by more than this.
SETTLED, DAMPING = 1e-4, 0.3

Span = tuple[int, int, int]  # kind, start, end


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def pattern_spans(text: str) -> list[Span]:
    """Matches of the usual forms by kind and place; those of one kind never overlap."""
    out, end = [], 0
    at = text.find("@")
    while at >= 0:
        start, domain = at, DOMAIN.match(text, at + 1)
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if domain and start < at:
            end = domain.end()
            out.append((0, start, end))
        at = text.find("@", max(at + 1, end))
    if re.search("[0-9]", text):
        out += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-4:]) <= 255 for p in m[0].split("."))]
        out += [(2, *m.span()) for m in CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
        out += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return out


def _candidates(text: str, known: list[Span]) -> list[Span]:
    """Strings that look like personal data and touch no known span."""
    found = [m.span() for m in NUMBER.finditer(text)] if re.search("[0-9]", text) else []
    if "at)" in text or "at]" in text:
        found += [m.span() for m in SPELLED.finditer(text)]
    taken, out, last = sorted((s, e) for _, s, e in known), [], 0
    at = 0
    for start, end in sorted(found):
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if start >= last and not any(s < end and start < e for s, e in taken[at:at + len(KINDS)]):
            out.append((NONE, start, end))
            last = end
    return out


class Graph:
    """Nodes of a document in text order, with their features and links."""

    def __init__(self, text: str, known: list[Span]):
        self.nodes = sorted(known + _candidates(text, known), key=lambda n: n[1:])
        self.features = np.array([self._features(text, *n) for n in self.nodes])
        same, chain, skip = {}, [], []
        for i, (_, start, end) in enumerate(self.nodes):
            if i and start - self.nodes[i - 1][2] <= NEAR:
                chain.append((i - 1, i))
            same.setdefault(self._key(text[start:end]), []).append(i)
        for repeats in same.values():
            pairs, known_of = set(zip(repeats, repeats[1:])), {}
            for i in repeats:
                if self.nodes[i][0] != NONE:
                    known_of.setdefault(self.nodes[i][0], i)
            pairs |= {(min(i, k), max(i, k)) for i in repeats if self.nodes[i][0] == NONE for k in known_of.values()}
            skip += sorted(pairs)
        self.links = [np.array(x, int).reshape(-1, 2) for x in (chain, skip)]

    @staticmethod
    def _key(string: str) -> str:
        if re.search(r"@|[\[(]at[\])]", string):
            return re.sub(r"[^a-z0-9]", "", re.sub(r"[\[(](at|dot)[\])]", "", string.lower()))
        return _digits(string)[-SHARED_DIGITS:]

    @staticmethod
    def _features(text: str, _: int, start: int, end: int) -> list[float]:
        string = text[start:end].lstrip("+(")
        digits, mail = len(_digits(string)), bool(re.search(r"@|[\[(]at[\])]", string))
        shape = [mail, *(not mail and low <= digits <= high for low, high in ((4, 8), (9, 10), (11, 12), (13, 15), (16, 19)))]
        shape += [not mail and sign for sign in (string.count(".") == 3, ")" in string, "-" in string, " " in string)] + [1.0]
        before = text[max(0, start - 24):start].lower().split()
        context = [0.0] * CONTEXTS
        if before:
            context[int(hashlib.md5(before[-1].encode("utf-8", "replace")).hexdigest()[:8], 16) % CONTEXTS] = 1.0
        return [*map(float, shape), *context]

    def training_rows(self) -> Iterator[tuple[int, np.ndarray]]:
        """Labels and features of nodes, with the labels around them.

        A string linked to a known span is left out: its label is what is asked later.
        """
        labels = np.array([n[0] for n in self.nodes])
        around = np.zeros((len(labels), 2, NONE + 1))
        linked = np.zeros(len(labels), bool)
        for kind, links in enumerate(self.links):
            for a, b in links:
                around[a, kind, labels[b]] = around[b, kind, labels[a]] = 1
                if kind and labels[a] != labels[b]:
                    linked[a] |= labels[a] == NONE
                    linked[b] |= labels[b] == NONE
        for i in np.flatnonzero(~linked):
            yield int(labels[i]), np.concatenate([self.features[i], around[i].ravel()])

    def marginals(self, weights: np.ndarray) -> np.ndarray:
        """Label probabilities of each node after loopy message passing; known labels are fixed."""
        own = self.features @ weights[:, :self.features.shape[1]].T
        for i, (kind, _, _) in enumerate(self.nodes):
            if kind != NONE:
                own[i] = np.where(np.arange(NONE + 1) == kind, 0.0, -1e3)
        pairs = weights[:, self.features.shape[1]:].reshape(NONE + 1, 2, NONE + 1)
        source, target, between = [], [], []
        for kind, links in enumerate(self.links):
            potential = (pairs[:, kind] + pairs[:, kind].T) / 2
            for a, b in links:
                source += [a, b]
                target += [b, a]
                between += [potential, potential]
        if not source:
            return _softmax(own)
        source, target, between = np.array(source), np.array(target), np.array(between)
        back = np.arange(len(source)) ^ 1
        messages = np.zeros((len(source), NONE + 1))
        # A label crosses the document in as many rounds as it has nodes.
        for _ in range(len(self.nodes) + 100):
            belief = own.copy()
            np.add.at(belief, target, messages)
            out = (belief[source] - messages[back])[:, :, None] + between
            top = out.max(axis=1, keepdims=True)
            out = np.log(np.exp(out - top).sum(axis=1)) + top[:, 0]
            out -= out.max(axis=1, keepdims=True)
            change = np.abs(out - messages).max()
            messages = DAMPING * messages + (1 - DAMPING) * out
            if change < SETTLED:
                break
        belief = own.copy()
        np.add.at(belief, target, messages)
        return _softmax(belief)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for text in batch.column("text"):
            text = text.as_py()
            graph = Graph(text, pattern_spans(text))
            if graph.nodes:
                found += graph.training_rows()
        yield pa.record_batch(
            [pa.array([float(label) for label, _ in found], pa.float64()), pa.array([f.tolist() for _, f in found], pa.list_(pa.float64()))],
            names=["label", "features"],
        )


def fit_field(docs: DataFrame, text_col: str = "text", max_docs: int = 20_000) -> np.ndarray | None:
    """Weights of the random field, from at most about ``max_docs`` texts with digits or an @.

    The texts are chosen by hash.  None when they hold no personal data or nothing else.
    """
    texts = docs.select(F.col(text_col).alias("text")).where(F.col("text").rlike("[0-9@]"))
    count = docs.count()
    chosen = texts.where(unit_hash(F.col("text")) < max_docs / max(count, 1))
    rows = store(chosen.mapInArrow(_rows, "label double, features array<double>"), "personal-rows")
    labels = {r[0] for r in rows.select("label").distinct().collect()}
    if len(labels) < 2 or NONE not in labels:
        return None
    model = LogisticRegression(family="multinomial", regParam=0.001, maxIter=60, standardization=False).fit(
        rows.select("label", array_to_vector("features").alias("features"))
    )
    weights = np.zeros((NONE + 1, FEATURES))
    found, bias = model.coefficientMatrix.toArray(), np.clip(model.interceptVector.toArray(), -20, 20)
    weights[:len(found)] = found
    weights[:len(found), 10] += bias
    for missing in set(range(NONE + 1)) - {int(x) for x in labels}:
        weights[missing], weights[missing, 10] = 0, -20
    return weights


def _find(weights: np.ndarray | None, certain: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[], [], [], []]
            for text in batch.column("text"):
                text = text.as_py() or ""
                spans = [(*s, True) for s in pattern_spans(text)]
                if weights is not None:
                    graph = Graph(text, [s[:3] for s in spans])
                    if any(n[0] == NONE for n in graph.nodes):
                        for (kind, start, end), p in zip(graph.nodes, graph.marginals(weights)):
                            if kind == NONE and p[:NONE].max() >= certain:
                                spans.append((int(p[:NONE].argmax()), start, end, False))
                spans.sort()
                for column, value in zip(columns, zip(*spans) if spans else [[]] * 4):
                    column.append(list(value))
            kinds, starts, ends, usual = columns
            yield pa.record_batch(
                [batch.column("id"), pa.array([[KINDS[k] for k in x] for x in kinds], pa.list_(pa.string())),
                 pa.array(starts, pa.list_(pa.int64())), pa.array(ends, pa.list_(pa.int64())), pa.array(usual, pa.list_(pa.bool_()))],
                names=["id", "kinds", "starts", "ends", "usual"],
            )

    return run


def find_personal_data(
    docs: DataFrame, weights: np.ndarray | None, certain: float = 0.9, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Spans of personal data in each whole text: the id column and ``spans``.

    ``spans`` is an array of ``kind``, ``start``, ``end`` (code points, end exclusive)
    and ``usual``, true for pattern matches and false for what the random field adds
    with at least the probability ``certain``; it is ordered by kind as in ``KINDS``, then
    start.  It is empty for NULL and empty texts.  Repeated rows give equal results.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, kinds array<string>, starts array<long>, ends array<long>, usual array<boolean>"
    spans = F.arrays_zip(F.col("kinds").alias("kind"), F.col("starts").alias("start"), F.col("ends").alias("end"), F.col("usual"))
    return rows.mapInArrow(_find(weights, certain), schema).select(
        F.col("id").alias(id_col),
        spans.cast("array<struct<kind:string,start:bigint,end:bigint,usual:boolean>>").alias("spans"),
    )
