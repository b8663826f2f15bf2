import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from lakekit.llm.pieces import decode, encode

SCHEMA = "doc_id long, text string, tokens int"
# Made-up texts: joined from bits that merge, stay single or fall back to bytes.
BITS = ["a", "the", "ing", " ", "  ", "▁", "\n", "\t", "\x00", "é", "ﬁ", "🦙", "1", "0", "ther", "\xa0", "你好", "...", "<s>", "<0x41>"]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def compare(table, model_file, texts):
    rows = [(i, text, i) for i, text in enumerate(texts)]
    got = {r.doc_id: r for r in decode(encode(table(rows, SCHEMA), model_file).withColumnRenamed("text", "original"), model_file).collect()}
    library = SentencePieceProcessor(model_file=model_file)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(got[i].tokens, "<u4").tolist() == ids, text
        assert got[i].n_tokens == len(ids)
        assert got[i].text == library.decode(ids), text


def test_same_as_the_library(table, model_file):
    rng = random.Random(7)
    compare(table, model_file, ["".join(rng.choices(BITS, k=rng.randrange(15))) for _ in range(3000)])


def test_odd_texts(table, model_file):
    compare(table, model_file, [None, "", " ", "\n", "same", "same", "x" * 30_000, " " * 5_000, "word " * 20_000, "ab" * 400 + "\n"])


def test_empty_table(table, model_file):
    assert decode(encode(table([], SCHEMA), model_file), model_file).count() == 0


def test_ids_of_no_text_decode_as_in_the_library(table, model_file):
    rng = random.Random(8)
    library = SentencePieceProcessor(model_file=model_file)
    lists = [[i for i in rng.choices(range(300), k=rng.randrange(8)) if i > 2] + [2] for _ in range(2000)] + [[0, 264], [1, 0, 0, 264], [259, 264]]
    rows = [(i, bytearray(np.array(ids, "<u4").tobytes())) for i, ids in enumerate(lists)]
    for r in decode(table(rows, "doc_id long, tokens binary"), model_file).collect():
        assert r.text == library.decode(lists[r.doc_id]), lists[r.doc_id]
