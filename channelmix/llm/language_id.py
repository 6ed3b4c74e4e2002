"""Language identification with labelled spans of mixed-language text.

A word's script leaves some candidate languages; character trigrams score the word for
each of them. A Viterbi pass over the words of a text, with a penalty for every change of
language, finds the best sequence of languages. Its runs are the labelled spans, and the
language with the most letters is the text's own.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Trigrams are hashed into so many buckets.
BUCKETS = 1 << 16
#: Documents of each language that the model learns from, about.
TRAIN_DOCS = 3000
#: Log-likelihood that a change of language has to gain.
SWITCH_PENALTY = 12.0
#: Characters worked on at once; a longer text is worked on alone. They take some 35 bytes each.
BLOCK_CHARS = 1 << 21

#: First code points of script ranges. 0 is any script not listed.
SCRIPTS = {
    0x0041: "Latin", 0x0250: "", 0x0370: "Greek", 0x0400: "Cyrillic", 0x0530: "Armenian", 0x0590: "Hebrew",
    0x0600: "Arabic", 0x0700: "", 0x0900: "Devanagari", 0x0980: "Bengali", 0x0A00: "", 0x0E00: "Thai",
    0x0E80: "", 0x10A0: "Georgian", 0x1100: "Hangul", 0x1200: "", 0x1E00: "Latin", 0x1F00: "Greek",
    0x2000: "", 0x3040: "Kana", 0x3100: "", 0x4E00: "Han", 0xA000: "", 0xAC00: "Hangul", 0xD7B0: "",
}
_NAMES = sorted(set(SCRIPTS.values()))
#: Set for marks, which only belong to words with a letter.
_MARK = 128


@functools.cache
def _letters() -> np.ndarray:
    """For each code point below 0x34000 its script's number plus one, with _MARK added for marks; 0 for all but letters and marks."""
    starts = np.array(list(SCRIPTS))
    numbers = np.array([0, *(_NAMES.index(s) for s in SCRIPTS.values())])
    out = (numbers[np.searchsorted(starts, np.arange(0x34000), side="right")] + 1).astype(np.uint8)
    kinds = np.array([unicodedata.category(chr(c))[0] for c in range(0x34000)])
    out[kinds == "M"] |= _MARK
    out[(kinds != "L") & (kinds != "M")] = 0
    return out


def _blocks(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, list[str]]]:
    """First row and lower-cased texts of runs of about BLOCK_CHARS characters."""
    first, size, texts = 0, 0, []
    for row, text in enumerate(batch.column(column)):
        texts.append((text.as_py() or "").lower())
        size += len(texts[-1])
        if size >= BLOCK_CHARS:
            yield first, texts
            first, size, texts = row + 1, 0, []
    if texts:
        yield first, texts


@dataclass
class Words:
    """The words of a block of texts, as runs of letters."""

    start: np.ndarray  #: place of each word's first letter in the block
    size: np.ndarray
    script: np.ndarray
    first: np.ndarray  #: number of each text's first word, and one more at the end
    trigrams: np.ndarray  #: a bucket for each letter with its neighbours in the word
    at: np.ndarray  #: number of each word's first trigram
    text_start: np.ndarray


def split(texts: list[str]) -> Words:
    points = np.frombuffer("\n".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = np.zeros(len(points) + 2, np.uint8)
    kind[1:-1] = np.where(points < 0x34000, _letters()[np.minimum(points, 0x33FFF)], 0)
    inside = kind > 0
    start = np.flatnonzero(inside[1:-1] & ~inside[:-2])
    end = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
    if len(start) and kind.max() >= _MARK:
        lettered = np.maximum.reduceat((kind[1:] > 0) & (kind[1:] < _MARK), np.stack([start, end], axis=1).ravel())[::2]
        for a, b in zip(start[~lettered].tolist(), end[~lettered].tolist(), strict=True):
            inside[a + 1:b + 1] = False
        start, end = start[lettered], end[lettered]
        kind &= _MARK - 1
    letters = np.zeros(len(points) + 2, np.uint32)
    letters[1:-1] = np.where(inside[1:-1], points, 0)
    here = np.flatnonzero(inside[1:-1]) + 1
    mixed = letters[here - 1] * np.uint32(0x9E3779B1) ^ letters[here] * np.uint32(0x85EBCA77) ^ letters[here + 1] * np.uint32(0xC2B2AE3D)
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x27D4EB2F)
    text_start = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    size = end - start
    return Words(start, size, kind[start + 1] - 1, np.searchsorted(start, text_start), mixed >> np.uint32(16), np.cumsum(size) - size, text_start)


@dataclass
class LanguageModel:
    """Log-likelihoods of trigrams, and which languages use a script."""

    languages: list[str]
    trigrams: np.ndarray  #: BUCKETS x languages
    scripts: np.ndarray  #: scripts x languages, whether the language uses the script

    def label(self, words: Words) -> np.ndarray:
        """The language number of every word, by the best path through each text."""
        count = len(self.languages)
        scores = np.zeros((len(words.start), count), np.float32)
        if not len(scores):
            return np.zeros(0, np.int64)
        for k in range(count):
            scores[:, k] = np.add.reduceat(self.trigrams[:, k][words.trigrams], words.at)
        # A language without the word's script is no candidate, unless no language has it.
        candidates = self.scripts[words.script]
        scores[~candidates & candidates.any(axis=1, keepdims=True)] = -1e4
        scores[~candidates.any(axis=1)] = 0
        sizes = np.diff(words.first)
        order = np.argsort(-sizes, kind="stable")
        first = words.first[:-1][order]
        active = np.searchsorted(-sizes[order], -np.arange(1, sizes.max() + 1), side="right").tolist()
        total = np.zeros((len(order), count), np.float32)
        source = np.zeros(scores.shape, np.int16)
        own = np.arange(count, dtype=np.int16)
        for step, n in enumerate(active):
            at, now = first[:n] + step, total[:n]
            best = now.argmax(axis=1)
            top = now[np.arange(n), best][:, None] - SWITCH_PENALTY * (step > 0)
            stay = now >= top
            source[at] = np.where(stay, own, best[:, None])
            total[:n] = np.where(stay, now, top) + scores[at]
            if step % 512 == 511:  # keep the sums small, so that they stay exact enough
                total[:n] -= total[:n].max(axis=1, keepdims=True)
        out = np.zeros(len(scores), np.int64)
        state = total.argmax(axis=1)
        for step in range(len(active) - 1, -1, -1):
            n = active[step]
            at = first[:n] + step
            out[at] = state[:n]
            state[:n] = source[at, state[:n]]
        return out


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", train_docs: int = TRAIN_DOCS) -> LanguageModel:
    """Learn from labelled documents; rows without a text or language are left out.

    Of each language about train_docs documents are read, chosen by a hash of their id.
    """
    known = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    languages = sorted(counts)
    chance = F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) / float(1 << 20)
    share = F.coalesce(*(F.when(F.col(lang_col) == lang, train_docs / n) for lang, n in counts.items())) if counts else F.lit(0.0)
    number = {lang: k for k, lang in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, scripts = np.zeros((len(languages), BUCKETS), np.int64), np.zeros((len(languages), len(_NAMES)), np.int64)
        for batch in batches:
            langs = np.array([number[x] for x in batch.column(1).to_pylist()], np.int64)
            for row, texts in _blocks(batch, 0):
                words = split(texts)
                by_word = np.repeat(langs[row:row + len(texts)], np.diff(words.first))
                by_letter = np.repeat(by_word, words.size)
                grams += np.bincount(by_letter * BUCKETS + words.trigrams, minlength=grams.size).reshape(grams.shape)
                scripts += np.bincount(by_word * len(_NAMES) + words.script, minlength=scripts.size).reshape(scripts.shape)
        yield pa.RecordBatch.from_arrays(
            [pa.array(languages, pa.string()), pa.array([g.tobytes() for g in grams], pa.binary()), pa.array([s.tobytes() for s in scripts], pa.binary())],
            names=["lang", "grams", "scripts"],
        )

    def add(group: pa.Table) -> pa.Table:
        sums = [sum(np.frombuffer(x.as_py(), np.int64) for x in group[c]).tobytes() for c in ("grams", "scripts")]
        return pa.table({"lang": group["lang"][:1], "grams": pa.array([sums[0]], pa.binary()), "scripts": pa.array([sums[1]], pa.binary())})

    schema = "lang string, grams binary, scripts binary"
    found = known.where(chance < share).select(text_col, lang_col).mapInArrow(count, schema).groupBy("lang").applyInArrow(add, schema)
    rows = {r.lang: r for r in found.collect()}
    grams = np.array([np.frombuffer(rows[x].grams, np.int64) for x in languages]).reshape(-1, BUCKETS) + 0.1
    scripts = np.array([np.frombuffer(rows[x].scripts, np.int64) for x in languages]).reshape(-1, len(_NAMES))
    logs = np.log(grams / grams.sum(axis=1, keepdims=True))
    logs -= logs.max(axis=0, keepdims=True) if len(languages) else 0
    used = scripts > 0.001 * scripts.sum(axis=1, keepdims=True)
    return LanguageModel(languages, np.asfortranarray(logs.T.astype(np.float32)), used.T)


def _shares(model: LanguageModel, texts: list[str]) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a block, each word's language, and each text's language number (one beyond the last for none) and share."""
    words = split(texts)
    none = len(model.languages)
    langs = model.label(words) if none else np.zeros(len(words.start), np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    letters = np.bincount(text * (none + 1) + langs, words.size, len(texts) * (none + 1)).reshape(-1, none + 1)
    total = letters.sum(axis=1)
    earliest = np.full(letters.shape, len(langs))
    np.minimum.at(earliest, (text, langs), np.arange(len(langs)))
    top = np.where(letters == letters.max(axis=1, keepdims=True), earliest, len(langs) + 1).argmin(axis=1)
    top[(total == 0) | (none == 0)] = none
    return words, langs, top, np.where(total > 0, letters[np.arange(len(texts)), top] / np.maximum(total, 1), 0.0)


def with_main_language(docs: DataFrame, model: LanguageModel, least_share: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of docs, with all columns, whose text has letters and at least this share of them in one language."""
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for row, texts in _blocks(batch, at):
                _, _, top, score = _shares(model, texts)
                yield batch.slice(row, len(texts)).filter(pa.array((top < len(model.languages)) & (score >= least_share)))

    return docs.mapInArrow(run, docs.schema)


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text", id_col: str = "doc_id", spans: bool = True) -> DataFrame:
    """Label every whole text.

    Returns one row per input row: id_col; lang_pred, the language with the most letters
    (the first in the text on a tie), `und` for a null text or one without letters; score,
    its share of the letters; and spans of code points (start, end, lang), if asked for.
    Other columns are ignored; repeated rows give repeated results. A model without
    languages labels everything `und`.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, lang_pred string, score double" + ", spans array<struct<start:int,end:int,lang:string>>" * spans
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, "und"], object)
        for batch in batches:
            for row, texts in _blocks(batch, 1):
                words, langs, top, score = _shares(model, texts)
                columns = [batch.column(0).slice(row, len(texts)), pa.array(names[top], pa.string()), pa.array(score)]
                if spans:
                    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
                    new = np.flatnonzero(np.concatenate([[True], (langs[1:] != langs[:-1]) | (text[1:] != text[:-1])])) if len(langs) else langs
                    last = np.append(new[1:], len(langs)) - 1 if len(langs) else langs
                    base = words.text_start[text[new]]
                    found: list[list] = [[] for _ in texts]
                    for t, a, b, k in zip(text[new].tolist(), (words.start[new] - base).tolist(), (words.start[last] + words.size[last] - base).tolist(), langs[new].tolist(), strict=True):
                        found[t].append({"start": a, "end": b, "lang": names[k]})
                    columns.append(pa.array(found, span_type))
                yield pa.RecordBatch.from_arrays(columns, names=[id_col, "lang_pred", "score", "spans"][:len(columns)])

    return docs.select(id_col, text_col).mapInArrow(run, schema)
