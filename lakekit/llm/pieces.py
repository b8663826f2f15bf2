"""SentencePiece encoding and decoding with vocabularies of the merge type.

A text starts as single characters.  An agenda holds every pair of neighbours whose
join is a piece of the vocabulary; the best-scored pair, the leftmost of equals, merges
first, and the new piece proposes pairs with its neighbours.  Characters that end up in
no piece are written as bytes.

A text is cut into stretches that no piece can cross, mostly words and punctuation, and
a worker merges each distinct stretch once.  It compares that result with the
sentencepiece library, which also normalizes the texts; a difference ends the job,
because it means that the model has rules that are not followed here.

Encoded texts hold four bytes an id, lowest first: ``numpy.frombuffer(tokens, "<u4")``.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructType
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
# Stretches whose ids a worker remembers, and the longest one it does.
REMEMBERED, LONGEST = 1 << 19, 256
# Stretches compared with the library at once.
CHECKED = 4096


def _each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("mark-each-byte", _each_byte)


def _cutter(joined: set[str]) -> Callable[[str], list[str]]:
    """Cuts a normalized text into stretches that no piece can cross, by the neighbours within pieces.

    Blanks stay with what follows them.  Characters that no chain of pieces connects with
    letters, such as most punctuation, are cut off from words.
    """
    if any(b == SPACE != a for a, b in joined):
        return lambda text: [text] if text else []
    near: dict[str, set[str]] = {}
    for a, b in joined:
        if a != SPACE:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    lettered, edge = set(), set(ascii_letters)
    while edge:
        lettered |= edge
        edge = set().union(*(near.get(c, ()) for c in edge)) - lettered
    apart = re.escape("".join(sorted({*near, *map(chr, range(128))} - lettered)))
    return re.compile(f"{SPACE}*(?:[{apart}]+|[^{apart}{SPACE}]+)|{SPACE}+").findall


class PieceModel(dict):
    """A vocabulary in a worker: packed ids by stretch of text, found when first asked for."""

    def __init__(self, model: bytes) -> None:
        super().__init__()
        self.library = library = SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        if any(map(library.is_unused, ids)) or library.normalize("a  b") != library.normalize("a") + 2 * SPACE + "b":
            raise ValueError("models with unused pieces or that drop blanks are not supported")
        plain = [i for i in ids if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        self.ids = {library.id_to_piece(i): i for i in plain}
        places = {score: place for place, score in enumerate(sorted({library.get_score(i) for i in plain}, reverse=True))}
        self.rank = {piece: places[library.get_score(i)] for piece, i in self.ids.items()}
        self.unchecked: list[tuple[str, list[int]]] = []
        self.bytes = {int(library.id_to_piece(i)[1:-1], 16): i for i in ids if library.is_byte(i)}
        self.begin, self.end = (array("I", [i]).tobytes() if i >= 0 else b"" for i in (library.bos_id(), library.eos_id()))
        self.prefixed = library.normalize("a") != "a"
        self.stretches = _cutter({piece[i:i + 2] for piece in self.ids for i in range(len(piece) - 1)})
        self.surfaces = [b""] * len(ids)
        for piece, i in self.ids.items():
            self.surfaces[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.bytes.items():
            self.surfaces[i] = bytes([byte])
        if library.unk_id() >= 0:
            self.surfaces[library.unk_id()] = " ⁇ ".encode()
        self.silent = {i for i in ids if library.is_control(i)}
        self.opening = {i for i in plain if library.id_to_piece(i).startswith(SPACE)} if self.prefixed else set()

    def merged(self, text: str) -> list[str]:
        """The pieces of a stretch of normalized text."""
        rank, symbols, size = self.rank, list(text), len(text)
        following, previous = list(range(1, size + 1)), list(range(-1, size - 1))
        # A pair is one number: the rank of its join, then its place.
        agenda = [rank[pair] << 32 | left for left, pair in enumerate(map(str.__add__, text, text[1:])) if pair in rank]
        heapify(agenda)
        while agenda:
            pair = heappop(agenda)
            left = pair & 0xFFFFFFFF
            right = following[left]
            if right == size or not symbols[left]:
                continue
            piece = symbols[left] + symbols[right]
            if rank.get(piece) != pair >> 32:
                continue  # one of the two has merged with another neighbour meanwhile
            symbols[left], symbols[right] = piece, ""
            following[left] = after = following[right]
            before = previous[left]
            if after < size:
                previous[after] = left
                if (wider := piece + symbols[after]) in rank:
                    heappush(agenda, rank[wider] << 32 | left)
            if before >= 0 and (wider := symbols[before] + piece) in rank:
                heappush(agenda, rank[wider] << 32 | before)
        return [piece for piece in symbols if piece]

    def _with_bytes(self, pieces: list[str]) -> Iterator[int]:
        unknown = False
        for piece in pieces:
            known = piece in self.ids
            if known:
                yield self.ids[piece]
            elif self.bytes:
                yield from map(self.bytes.__getitem__, piece.encode())
            elif not unknown:  # neighbouring unknown characters share one id
                yield self.library.unk_id()
            unknown = not known

    def __missing__(self, stretch: str) -> bytes:
        pieces = self.merged(stretch)
        try:
            found = [self.ids[piece] for piece in pieces]
        except KeyError:
            found = list(self._with_bytes(pieces))
        if not self.prefixed or stretch[0] == SPACE != stretch:
            self.unchecked.append((stretch[self.prefixed:].replace(SPACE, " "), found))
            if len(self.unchecked) >= CHECKED:
                self.check()
        packed = array("I", found).tobytes()
        if len(stretch) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[stretch] = packed
        return packed

    def check(self) -> None:
        """Compare the stretches merged since the last check with the library."""
        texts, found = zip(*self.unchecked) if self.unchecked else ((), ())
        self.unchecked = []
        for text, ids, expected in zip(texts, found, self.library.encode(list(texts), num_threads=1)):
            if ids != expected:
                raise ValueError(f"the sentencepiece library splits {text[:100]!r} in another way")

    def encode(self, text: str) -> bytes:
        """Packed ids of a text between the begin and end ids."""
        return self.begin + b"".join(map(self.__getitem__, self.stretches(self.library.normalize(text)))) + self.end

    def decode(self, tokens: bytes) -> str:
        """The text of packed ids."""
        ids = np.frombuffer(tokens, "<u4").tolist()
        text = b"".join(map(self.surfaces.__getitem__, ids)).decode(errors="mark-each-byte")
        first = next((i for i in ids if i not in self.silent), None)
        return text[1:] if first in self.opening else text


_models: dict[bytes, PieceModel] = {}


def _by_text(df: DataFrame, model_file: str, source: str, target: str, kind: StringType | BinaryType,
             convert: Callable[[PieceModel], Callable]) -> DataFrame:
    """``df`` with the column ``target`` converted from ``source``, in Arrow batches."""
    with open(model_file, "rb") as file:
        model = file.read()  # a vocabulary: well under 10 MB
    schema = StructType([f for f in df.schema if f.name != target]).add(target, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model not in _models:
            _models[model] = PieceModel(model)
        one = convert(_models[model])
        arrow = pa.string() if isinstance(kind, StringType) else pa.binary()
        for batch in batches:
            converted = pa.array((one(value.as_py() or source_empty) for value in batch.column(source)), arrow)
            kept = [c for c in batch.schema.names if c != target]
            _models[model].check()
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), converted], [*kept, target])

    source_empty = b"" if isinstance(df.schema[source].dataType, BinaryType) else ""
    return df.mapInArrow(run, schema)


def encode(df: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """``df`` with ``tokens``, the packed ids of each whole text, and ``n_tokens``, their number.

    The begin and end ids of the model are included, so a NULL or empty text has just
    those.  Columns of these names are replaced; repeated rows stay.
    """
    encoded = _by_text(df, model_file, text_col, "tokens", BinaryType(), lambda model: model.encode)
    return encoded.withColumn("n_tokens", (F.octet_length("tokens") / 4).cast(LongType()))


def decode(df: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """``df`` with ``text_col``, the text of its packed ``tokens``; NULL tokens give an empty text."""
    return _by_text(df, model_file, "tokens", text_col, StringType(), lambda model: model.decode)
