"""Language identification on made-up languages with held-out texts and mixed spans."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from channelmix.llm import language_id
from channelmix.llm.language_id import BUCKETS, LanguageModel, identify, train, with_main_language, split

#: Invented syllables; each made-up language has its own.
SYLLABLES = {"aa": ["tha", "ing", "ond", "wer"], "bb": ["ció", "ndo", "que", "lla"], "cc": ["при", "вет", "мир", "ова"]}


def sentence(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(words))


def test_held_out_texts_spans_and_odd_rows(spark):
    rng = random.Random(1)
    learn = [(i, sentence(rng, lang, 40), lang) for i, lang in enumerate([*SYLLABLES] * 30)]
    learn += [(1000, None, "aa"), (1001, "thaing", None)]
    model = train(spark.createDataFrame(learn, "doc_id long, text string, lang string"))
    assert model.languages == ["aa", "bb", "cc"]

    plain = [(i, sentence(rng, lang, rng.randrange(1, 30)), lang) for i, lang in enumerate([*SYLLABLES] * 30)]
    first, second = sentence(rng, "aa", 30), sentence(rng, "bb", 20)
    odd = [(900, None, "und"), (901, "", "und"), (902, " 123 !?\n", "und"), (907, "\u2764\ufe0f 123 \u0301", "und"), (908, "thaing \u2764\ufe0f", None), (903, f"{first} 12. {second}", "aa"), (904, "мир", "cc"),
           (905, sentence(rng, "bb", 30_000), "bb"), (905, "queció", "bb"), (906, "中文", None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in plain + odd], "doc_id long, text string, score string")
    rows = identify(docs, model).collect()
    assert len(rows) == len(plain + odd)
    right = [r.lang_pred == want for r, (_, _, want) in zip(rows, plain, strict=False)]
    assert sum(right) >= 0.97 * len(right)
    for r, (i, text, want) in zip(rows[len(plain):], odd, strict=True):
        assert r.doc_id == i and 0 <= r.score <= 1
        assert r.lang_pred == want or want is None and r.lang_pred in model.languages
    kept = with_main_language(docs, model, 0.9)
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.collect()] == [r.doc_id for r in rows if r.lang_pred != "und" and r.score >= 0.9]
    mixed = rows[len(plain) + 5]
    assert [(s.start, s.end, s.lang) for s in mixed.spans] == [(0, len(first), "aa"), (len(first) + 5, len(first) + 5 + len(second), "bb")]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = train(none)
    assert identify(none, model).collect() == []
    assert identify(spark.createDataFrame([(1, "abc")], "doc_id long, text string"), model).first().lang_pred == "und"


def test_more_languages_than_a_byte_holds():
    names = [f"l{i}" for i in range(200)]
    words = split(["b", "a b"])
    scores = np.full((BUCKETS, 200), -20, np.float32)
    scores[words.trigrams[0], 199] = scores[words.trigrams[1], 150] = 20
    model = LanguageModel(names, scores, np.ones((99, 200), bool))
    assert model.label(words).tolist() == [199, 150, 199]


def test_labelling_a_batch_takes_little_memory():
    # 9 MB of a made-up language.
    text = sentence(random.Random(6), "aa", 400)
    batch = pa.RecordBatch.from_arrays([pa.array([text] * (9_000_000 // len(text)))], names=["text"])
    model = LanguageModel(["aa"], np.zeros((BUCKETS, 1), np.float32), np.ones((len(language_id._NAMES), 1), bool))
    language_id._letters()
    tracemalloc.start()
    try:
        labelled = sum(len(language_id._shares(model, texts)[2]) for _, texts in language_id._blocks(batch, 0))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert labelled == batch.num_rows
    assert most < 120e6
