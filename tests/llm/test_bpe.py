"""Byte-pair encoding against the tokenizers library, and its automaton against a plain list."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from channelmix.llm.bpe import BpeRules, Encoder, Lexicon, encode_documents

TEXTS = [
    None, "", "   \n\t", "The thing's thing, isn't it? WE'LL see: I'd've 'said' ''s 42 times",
    "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|> <|endoftext|", "ΑΣ ΣΑΣ İstanbul ß ẞ É é", "aaaaaa aaa " + "a" * 999,
    "한국어 日本語テキスト ١٢٣ ½ ² 🎉🎉 x y\u0085z", "!!! ???... --", "word " * 40_000, "word " * 7, "word " * 7,
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def expected(path, texts):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    for text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield ids, tokenizer.decode(ids, skip_special_tokens=False)


def test_documents_encode_and_decode_as_the_library(spark, path):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens int").repartition(3)
    rows = {r.doc_id: r for r in encode_documents(docs, path, lexicon_words=5).collect()}
    assert len(rows) == len(TEXTS)
    for i, (ids, text) in enumerate(expected(path, TEXTS)):
        assert rows[i].ids == ids
        assert rows[i].n_tokens == len(ids)
        assert rows[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_empty_table(spark, path):
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), path).collect() == []


def test_lexicon_finds_exactly_its_words(path):
    rng = random.Random(3)
    words = sorted({bytes(rng.choices(b"abc\xc3", k=rng.randrange(1, 7))) for _ in range(600)})
    rules = BpeRules(path)
    lexicon = Lexicon.build(words[::2], rules)
    sizes = np.array([len(w) for w in words])
    found = lexicon.find(np.frombuffer(b"".join(words), np.uint8), sizes)
    assert found.tolist() == [i // 2 if i % 2 == 0 else -1 for i in range(len(words))]


def test_lexicon_does_not_change_ids(path):
    rules = BpeRules(path)
    texts = ["some words and more words, some unseen"]
    plain, _ = Encoder(rules).encode(texts)
    known, _ = Encoder(rules, Lexicon.build([b"some", b"words", b","], rules)).encode(texts)
    assert plain.tolist() == known.tolist()
