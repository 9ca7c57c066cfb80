"""Encoding, decoding and packing against the tokenizers library."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from epiwatch.llm import bpe, packing
from epiwatch.llm.tokens import Encoder, Lexicon, tokenizer_path

PARTS = [
    "'s", "'re", "'", "''", "don't", "'ll", "'LL", "\n", " ", "  ", "\t", " ", "　", "é", "É", "Σ", "ß", "12", "½", "#!",
    "<|endoftext|>", "<|startoftext|>", "日本", "é", "😀", "the", "THE", "aaaaaa", "...", "\x85", "\x1c", "\x00", "​", "<|",
]


def _texts(n: int) -> list[str]:
    pick = random.Random(1)
    return ["", " ", "'s", "x " * 5000, "y" * 20000, *("".join(pick.choice(PARTS) for _ in range(pick.randrange(25))) for _ in range(n))]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_library(name):
    path, texts = tokenizer_path(name), _texts(3000)
    ids, bounds = Encoder.load(path).encode(pa.array(texts))
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:], strict=False)] == [e.ids for e in expected]


def test_lexicon_finds_its_words_only():
    pick = random.Random(2)
    words = sorted({"".join(pick.choice("abc") for _ in range(pick.randrange(1, 8))).encode() for _ in range(500)})
    lexicon = Lexicon.mapped(Lexicon.build(words, np.arange(len(words)), np.arange(len(words) + 1)).packed())
    asked = words + [w + b"a" for w in words] + [b"d", b"aaaaaaaaaaaa"]
    ends = np.cumsum([len(w) for w in asked])
    found = lexicon.find(np.frombuffer(b"".join(asked), np.uint8), np.append(0, ends[:-1]), ends)
    assert found.tolist() == [words.index(w) if w in words else -1 for w in asked]
    assert len(lexicon.final) < sum(map(len, words)) / 3  # shared prefixes and suffixes


def test_tokens_round_trip(spark):
    path, texts = tokenizer_path("byte_bpe_50k.json"), [*_texts(300), None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    rows = bpe.decode_tokens(bpe.encode_texts(docs, path, lexicon_size=50), path).collect()
    library = Tokenizer.from_file(path)
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert r.text == text and r.n_tokens == len(r.ids) // 4
    assert bpe.encode_texts(docs.limit(0), path).count() == 0


def test_packing_places_every_token_once(spark, sf001):
    path = tokenizer_path("word_bpe_49k.json")
    texts = [None, *_texts(200), *(r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect())]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, offset int").repartition(3)
    library, by_doc, by_sequence = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, path).collect():
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        pieces = sorted(by_doc[i], key=lambda r: r.start)
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == ids
        assert [r.start for r in pieces] == [0, *np.cumsum([r.length for r in pieces])[:-1]]
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        ends = np.cumsum([r.length for r in pieces])
        assert [r.offset for r in pieces] == [0, *ends[:-1]]
        assert ends[-1] <= 2048 and ends[-1].bit_count() == 1
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_costs_are_balanced():
    pick = random.Random(3)
    pieces = [packing.Piece(i, 0, pick.randrange(1, 700)) for i in range(2000)]
    sequences, left = packing.pack(pieces)
    costs = [sum(packing.cost(p.length) for p in s) for s in sequences]
    assert {sum(p.length for p in s) for s in sequences} == {2048} and sum(p.length for p in left) < 2048
    assert np.std(costs) / np.mean(costs) < 0.05
