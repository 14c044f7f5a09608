"""Merged pieces against the sentencepiece library. All texts are made up for these tests."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tableprep.llm import piece_merging
from tableprep.llm.piece_merging import PieceMerger, decode_pieces, encode_pieces

MODEL = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
ALPHABET = ["the", "ing", " ", "  ", "\n", "\t", "a", "é", "ñ", "▁", "1", "23", ",", ".", "</s>", "<0x0A>", "漢", "字", "́", "😀", "\x00", "न", "Z", "er", '"', "'s"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=MODEL)


def made_up_texts():
    rng = random.Random(13)
    texts = [None, "", " ", "\n", "    ", "a ", " a", "▁", "word " * 3000, "a" * 5000, "漢" * 3000]
    return texts + ["".join(rng.choices(ALPHABET, k=rng.randrange(40))) for _ in range(4000)]


def test_ids_and_texts_equal_the_library(library, monkeypatch):
    monkeypatch.setattr(piece_merging, "MOST_PARTS", 3000)
    merger, texts = PieceMerger(MODEL), made_up_texts()
    for at in range(0, len(texts), 500):
        some = texts[at : at + 500]
        want = library.encode([t or "" for t in some], add_eos=True)
        got = [np.frombuffer(ids, np.int32).tolist() for ids in merger.encode(some)]
        assert got == want
        assert [merger.decode(ids) for ids in got] == [library.decode(ids) for ids in want]


def test_any_ids_decode_as_in_the_library(library):
    rng, merger = random.Random(3), PieceMerger(MODEL)
    for _ in range(3000):
        ids = [rng.choice([rng.randrange(259), rng.randrange(32000)]) for _ in range(rng.randrange(12))]
        assert merger.decode(ids) == library.decode(ids), ids


def test_tables_of_texts(spark, library):
    texts = made_up_texts()[:400]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "x", None), (3, "\n", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = decode_pieces(encode_pieces(docs, MODEL), MODEL).collect()
    want = {i: library.encode(t or "", add_eos=True) for i, t in enumerate([*texts, "x"])}
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], r["ids"], r["decoded"]) for r in got) == sorted(
        (i, ids, library.decode(ids)) for i, ids in [*list(want.items())[:-1], (-1, want[len(texts)]), (3, want[3])]
    )
    assert decode_pieces(encode_pieces(docs.where("false"), MODEL), MODEL).count() == 0
