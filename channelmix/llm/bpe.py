"""Byte-pair encoding and decoding of whole text columns with a word lexicon automaton.

Frequent words of the corpus are compiled, with their token ids, into a minimal acyclic
automaton that shares prefixes and suffixes. Adding up a number on each transition gives
the word's place in the list of outputs. All tables lie in one file that Spark ships to
the executors, where Python workers map it into memory. Words outside the lexicon are
merged by the tokenizer's rules, so results don't depend on the lexicon.

Texts are worked on in blocks: every distinct word of a block is looked up or merged once,
all of them together in numpy arrays.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
import unicodedata
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from channelmix.llm.shingles import mix
from channelmix.sources.tables import shared_folder

#: Characters worked on at once; a longer text is worked on alone.
BLOCK_CHARS = 1 << 21
#: Words in the automaton.
LEXICON_WORDS = 1 << 16
#: A word is counted where it occurs so often in one block; the lexicon only needs frequent words.
LEAST_COUNT = 4

_SPACE, _LETTER, _NUMBER, _OTHER, _SPECIAL = range(5)
_NEVER = np.iinfo(np.int64).max


class StaticMap:
    """A map from non-negative integers to integers in two flat arrays, read for many keys at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self.values = keys, values

    @classmethod
    def build(cls, keys: np.ndarray, values: np.ndarray) -> StaticMap:
        size = 1 << (4 * len(keys) + 16).bit_length()
        out = cls(np.full(size, -1, np.int64), np.full(size, -1, np.int64))
        left = np.arange(len(keys))
        at = out._start(keys)
        while len(left):
            free = out.keys[at] < 0
            out.keys[at[free]] = keys[left[free]]
            placed = out.keys[at] == keys[left]
            out.values[at[placed]] = values[left[placed]]
            left, at = left[~placed], (at[~placed] + 1) % size
        return out

    def _start(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys.astype(np.uint64)) & np.uint64(len(self.keys) - 1)).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Each key's value, -1 where there is none."""
        at = self._start(keys)
        found = self.keys[at]
        out = np.where(found == keys, self.values[at], -1)
        left = np.flatnonzero((found != keys) & (found >= 0))
        while len(left):
            at[left] = (at[left] + 1) % len(self.keys)
            found = self.keys[at[left]]
            hit = found == keys[left]
            out[left[hit]] = self.values[at[left[hit]]]
            left = left[~hit & (found >= 0)]
        return out


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start .. start + size of every run, one after another."""
    total = np.cumsum(sizes)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(starts - total + sizes, sizes)


@functools.cache
def _char_classes() -> np.ndarray:
    """The class of every code point, as the tokenizers library's own patterns see it."""
    out = np.full(0x110000, _OTHER, np.uint8)
    points = np.array([*range(0xD800), *range(0xE000, 0x34000)])  # no letters are assigned beyond
    text = points.astype(np.uint32).tobytes().decode("utf-32-le")
    for kind, pattern in ((_SPACE, r"\s+"), (_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
        for _, (start, end) in Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(text):
            out[points[start:end]] = kind
    out[0xD800:0xE000] = _SPECIAL
    return out


def split_words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of a text, and start and end of its words.

    A word is a run of letters, a single number character, a run of other visible
    characters, or an English contraction ending such as 's at the start of such a run.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = np.full(len(points) + 4, _SPACE, np.uint8)
    kind[:-4] = _char_classes()[points]
    start = np.empty(len(points) + 1, bool)
    start[0] = True
    start[1:] = kind[1:-3] != kind[:-4]
    start[:-1] |= (kind[:-4] == _NUMBER) | (kind[:-4] == _SPECIAL)
    quotes = np.flatnonzero(points == ord("'"))
    quotes = quotes[start[quotes]]
    if len(quotes):
        after = np.zeros(len(points) + 4, np.uint32)
        after[:-4] = points
        a, b = after[quotes + 1], after[quotes + 2]
        one, two = np.isin(a, [ord(c) for c in "stmd"]), np.zeros(len(quotes), bool)
        for x, y in ("re", "ve", "ll"):
            two |= (a == ord(x)) & (b == ord(y))
        for mask, size in ((one, 1), (two, 2)):
            at = quotes[mask]
            start[at + 1] = False
            start[at + 1 + size] = True
    start[:-1] &= kind[:-4] != _SPACE
    start[-1] = False
    first = np.flatnonzero(start)
    ends = start | (kind[:-3] == _SPACE)
    stops = np.flatnonzero(ends)
    return points, first, stops[np.searchsorted(stops, first + 1)] if len(first) else first


class BpeRules:
    """The vocabulary and merge rules of a tokenizer file with byte-level words that end in a suffix."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = [b for b in range(256) if b not in printable]
        char = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(other)}
        self.byte_ids = np.array([vocab[char[b]] for b in range(256)])
        self.last_byte_ids = np.array([vocab[char[b] + suffix] for b in range(256)])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = {i: t for t, i in (vocab | self.special).items()}
        self.tokens = [names.get(i, "").encode() for i in range(max(names) + 1)]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        made = np.array([[vocab[a], vocab[b], vocab[a + b]] for a, b in merges])
        rank = np.full(len(self.tokens), -1)
        if len(np.unique(made[:, 2])) < len(made):
            raise ValueError("a token is the result of two merges")
        rank[made[:, 2]] = np.arange(len(made))
        if (rank[made[:, :2]].max(axis=1) >= np.arange(len(made))).any():
            raise ValueError("a merge uses a token that a later merge makes")
        self.made = made[:, 2].copy()
        self.pairs = StaticMap.build(made[:, 0] << 32 | made[:, 1], np.arange(len(made)))

    def merge(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, given their bytes in a row and their sizes, and the ids' count by word."""
        last = np.cumsum(sizes) - 1
        ids = self.byte_ids[data]
        ids[last] = self.last_byte_ids[data[last]]
        word = np.repeat(np.arange(len(sizes)), sizes)
        done_ids, done_word = [], []

        def ranks(at: np.ndarray) -> np.ndarray:
            """The rank of the merge of each token with its successor."""
            found = self.pairs.get(ids[at] << 32 | ids[at + 1])
            return np.where((found >= 0) & (word[at] == word[at + 1]), found, _NEVER)

        rank = np.append(ranks(np.arange(len(ids) - 1)), _NEVER) if len(ids) else ids
        while len(ids):
            start = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            best = np.minimum.reduceat(rank, start)
            count = np.diff(np.append(start, len(ids)))
            over = np.repeat(best == _NEVER, count)
            if over.any():
                done_ids.append(ids[over])
                done_word.append(word[over])
                ids, word, rank = ids[~over], word[~over], rank[~over]
                best, count = best[best != _NEVER], count[best != _NEVER]
                if not len(ids):
                    break
            at = np.flatnonzero(rank == np.repeat(best, count))
            # Of overlapping equal pairs, as in "aaa", take every other one from the left.
            run = np.flatnonzero(np.concatenate([[True], np.diff(at) > 1]))
            place = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
            at = at[place % 2 == 0]
            ids[at] = self.made[rank[at]]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            at = np.cumsum(keep)[at] - 1
            ids, word, rank = ids[keep], word[keep], rank[keep]
            near = np.zeros(len(ids), bool)
            near[at] = True
            near[at[at > 0] - 1] = True
            changed = np.flatnonzero(near)
            inner = changed[changed < len(ids) - 1]
            rank[changed] = _NEVER
            rank[inner] = ranks(inner)
        if not done_ids:
            return np.zeros(0, np.int64), np.zeros(len(sizes), np.int64)
        words = np.concatenate(done_word)
        return np.concatenate(done_ids)[np.argsort(words, kind="stable")], np.bincount(words, minlength=len(sizes))


def build_automaton(words: list[bytes]) -> dict[str, np.ndarray]:
    """The minimal acyclic automaton of sorted distinct words.

    Returns its transitions, the number that each adds to a word's place in the sorted
    list, and which states end a word.
    """
    register: dict[tuple, int] = {}
    counts: list[int] = []
    path: list[tuple[dict[int, int], bool]] = [({}, False)]

    def freeze(keep: int, previous: bytes) -> None:
        """Turn the states of the previous word beyond keep letters into shared ones."""
        while len(path) > keep + 1:
            edges, final = path.pop()
            path[-1][0][previous[len(path) - 1]] = number(edges, final)

    def number(edges: dict[int, int], final: bool) -> int:
        key = (final, *edges.items())
        if key not in register:
            register[key] = len(register)
            counts.append(final + sum(counts[s] for s in edges.values()))
        return register[key]

    before = b""
    for word in words:
        common = len(os.path.commonprefix([before, word]))
        freeze(common, before)
        path += [({}, False) for _ in word[common:]]
        path[-1] = (path[-1][0], True)
        before = word
    freeze(0, before)
    root = number(*path[0])
    edges, targets, adds = [], [], []
    final = np.zeros(len(register), np.int64)
    for (ends, *moves), state in register.items():
        final[state] = ends
        add = int(ends)
        for letter, target in moves:
            edges.append(state << 8 | letter)
            targets.append(target)
            adds.append(add)
            add += counts[target]
    table = StaticMap.build(np.array(edges, np.int64), np.arange(len(edges)))
    return {
        "root": np.array([root]), "final": final, "edge_keys": table.keys, "edge_values": table.values,
        "targets": np.array(targets, np.int64), "adds": np.array(adds, np.int64),
    }


class Lexicon:
    """The automaton of frequent words with their token ids, over arrays that may be mapped from a file."""

    _ARRAYS = ("root", "final", "edge_keys", "edge_values", "targets", "adds", "ids", "id_starts")

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.arrays = arrays
        self.edges = StaticMap(arrays["edge_keys"], arrays["edge_values"])

    @classmethod
    def build(cls, words: list[bytes], rules: BpeRules) -> Lexicon:
        words = sorted(set(words))
        ids, counts = rules.merge(np.frombuffer(b"".join(words), np.uint8), np.array([len(w) for w in words], np.int64))
        return cls(build_automaton(words) | {"ids": ids, "id_starts": np.concatenate([[0], np.cumsum(counts)])})

    def to_bytes(self) -> bytes:
        arrays = [self.arrays[n].astype(np.int64) for n in self._ARRAYS]
        return b"".join(a.tobytes() for a in [np.array([len(a) for a in arrays]), *arrays])

    @classmethod
    def map_file(cls, path: str) -> Lexicon:
        data = np.memmap(path, np.int64, mode="r")
        cuts = np.cumsum([len(cls._ARRAYS), *data[:len(cls._ARRAYS)]])
        return cls({n: data[a:b] for n, a, b in zip(cls._ARRAYS, cuts[:-1], cuts[1:], strict=True)})

    def find(self, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Each word's place in the lexicon, -1 where it has none. All words take a step at a time."""
        starts = np.cumsum(sizes) - sizes
        state = np.full(len(sizes), self.arrays["root"][0])
        place = np.zeros(len(sizes), np.int64)
        active, step = np.arange(len(sizes)), 0
        while len(active):
            edge = self.edges.get(state[active] << 8 | data[starts[active] + step])
            state[active[edge < 0]] = -1
            active, edge = active[edge >= 0], edge[edge >= 0]
            state[active] = self.arrays["targets"][edge]
            place[active] += self.arrays["adds"][edge]
            step += 1
            active = active[sizes[active] > step]
        known = (state >= 0) & (self.arrays["final"][state] > 0) if len(self.arrays["final"]) else state > state
        return np.where(known, place, -1)


class Encoder:
    """Encodes blocks of texts to token ids."""

    def __init__(self, rules: BpeRules, lexicon: Lexicon | None = None):
        self.rules, self.lexicon = rules, lexicon
        self.marks = {text: chr(0xD800 + i) for i, text in enumerate(rules.special)}
        self.special_ids = np.array([*rules.special.values(), 0])
        self.special = re.compile("|".join(map(re.escape, self.marks)) or r"(?!)")

    def _normal(self, text: str | None) -> str:
        text = text or ""
        if "<" in text:
            # A lone surrogate can't occur in a text, so it can stand for a special token.
            text = self.special.sub(lambda m: self.marks[m[0]], text)
        # Letter by letter, without the final form that lower() gives a last sigma.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def words(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct words of a block as bytes in a row, sizes, counts and special ids, each word's number, and the first word of each text."""
        texts = [self._normal(t) for t in texts]
        points, start, end = split_words("\n".join(texts))
        first = np.searchsorted(start, np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])]))
        power = np.cumprod(np.full(int((end - start).max(initial=0)) + 1, 0x9E3779B97F4A7C15, np.uint64))
        size = end - start
        order = np.argsort(-size, kind="stable")
        ordered = start[order]
        left = np.searchsorted(-size[order], -np.arange(1, len(power)), side="right")
        sums = np.zeros(len(start), np.uint64)
        for step, count in enumerate(left.tolist()):
            sums[:count] += (points[ordered[:count] + step].astype(np.uint64) + np.uint64(1)) * power[step]
        hashes = np.empty(len(start), np.uint64)
        hashes[order] = mix(sums)
        _, example, number, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
        letters = points[ragged(start[example], size[example])]
        special = np.where(_char_classes()[points[start[example]]] == _SPECIAL, points[start[example]].astype(np.int64) - 0xD800, -1)
        data = np.frombuffer(letters.tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass"), np.uint8)
        width = 1 + (letters >= 0x80).astype(np.int64) + (letters >= 0x800) + (letters >= 0x10000)
        sizes = np.add.reduceat(width, np.cumsum(size[example]) - size[example]) if len(example) else size
        return data, sizes, count, special, number, first

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids start (one more at the end)."""
        data, sizes, _, special, number, first = self.words(texts)
        starts = np.cumsum(sizes) - sizes
        counts = np.zeros(len(sizes), np.int64)
        place = self.lexicon.find(data, sizes) if self.lexicon else np.full(len(sizes), -1)
        known, rest = np.flatnonzero((place >= 0) & (special < 0)), np.flatnonzero((place < 0) & (special < 0))
        parts = []
        if len(known):
            begin = self.lexicon.arrays["id_starts"][place[known]]
            counts[known] = self.lexicon.arrays["id_starts"][place[known] + 1] - begin
            parts.append(self.lexicon.arrays["ids"][ragged(begin, counts[known])])
        if len(rest):
            ids, counts[rest] = self.rules.merge(data[ragged(starts[rest], sizes[rest])], sizes[rest])
            parts.append(ids)
        marked = np.flatnonzero(special >= 0)
        counts[marked] = 1
        parts.append(self.special_ids[special[marked]])
        order = np.concatenate([known, rest, marked])
        begin = np.empty(len(sizes), np.int64)
        begin[order] = np.cumsum(counts[order]) - counts[order]
        ids = np.concatenate(parts)[ragged(begin[number], counts[number])]
        return ids, np.concatenate([[0], np.cumsum(counts[number])])[first]

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> list[bytes]:
        """Each text's tokens joined by spaces, in UTF-8."""
        tokens = np.array(self.rules.tokens, object)[ids].tolist()
        return [b" ".join(tokens[a:b]) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)]


def blocks(texts: pa.Array) -> Iterator[list[str | None]]:
    """Cut a text column into lists of about BLOCK_CHARS characters."""
    out, size = [], 0
    for text in texts:
        out.append(text.as_py())
        size += len(out[-1] or "")
        if size >= BLOCK_CHARS:
            yield out
            out, size = [], 0
    if out:
        yield out


@functools.lru_cache(2)
def _encoder(rules_file: str, lexicon_file: str | None) -> Encoder:
    lexicon = Lexicon.map_file(SparkFiles.get(lexicon_file)) if lexicon_file else None
    return Encoder(BpeRules(SparkFiles.get(rules_file)), lexicon)


def _ship(spark: SparkSession, name: str, data: bytes) -> str:
    """Write a file to the shared folder and have every executor fetch it; returns its name there."""
    name = f"{uuid.uuid4().hex}-{name}"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{shared_folder(spark)}/_work/bpe/{name}")
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    for at in range(0, len(data), 1 << 22):
        out.write(bytearray(data[at:at + (1 << 22)]))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def frequent_words(texts: DataFrame, rules_file: str, limit: int) -> list[bytes]:
    """The most frequent words of a text column, counted over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = _encoder(rules_file, None), Counter()

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])

        for batch in batches:
            for block in blocks(batch.column(0)):
                data, sizes, counts, special, _, _ = encoder.words(block)
                ends = np.cumsum(sizes)
                data = data.tobytes()
                for i in np.flatnonzero((counts >= LEAST_COUNT) & (special < 0)).tolist():
                    seen[data[ends[i] - sizes[i]:ends[i]]] += int(counts[i])
                if len(seen) > 8 * LEXICON_WORDS:
                    yield out()
                    seen.clear()
        yield out()

    found = texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [bytes(r.word) for r in found.orderBy(F.desc("n"), "word").limit(limit).collect()]


def encode_documents(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
    lexicon_words: int = LEXICON_WORDS, ids: bool = True,
) -> DataFrame:
    """Encode every whole text and decode the ids again.

    tokenizer_path names a tokenizer file of the driver: byte-level byte-pair encoding of
    lower-cased words with an end-of-word suffix. A null text is encoded as an empty one.
    Returns one row per input row: id_col, ids (array, left out unless asked for),
    n_tokens, ids_sha256 over the ids as little-endian 32-bit integers, and decoded_sha256
    over the decoded text in UTF-8. Repeated rows give repeated results; other columns are
    ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as f:
        rules_file = _ship(spark, "tokenizer.json", f.read())
    words = frequent_words(docs.select(text_col), rules_file, lexicon_words)
    lexicon_file = _ship(spark, "lexicon", Lexicon.build(words, BpeRules(tokenizer_path)).to_bytes())
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, " + "ids array<int>, " * ids + "n_tokens long, ids_sha256 string, decoded_sha256 string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(rules_file, lexicon_file)
        for batch in batches:
            row = 0
            for block in blocks(batch.column(1)):
                found, starts = encoder.encode(block)
                found32 = found.astype("<u4")
                raw, cut = memoryview(found32).cast("B"), (4 * starts).tolist()
                columns = [batch.column(0).slice(row, len(block))]
                if ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(found32.view(np.int32))))
                columns += [
                    pa.array(np.diff(starts)),
                    pa.array([hashlib.sha256(raw[a:b]).hexdigest() for a, b in zip(cut[:-1], cut[1:], strict=True)], pa.string()),
                    pa.array([hashlib.sha256(t).hexdigest() for t in encoder.decode(found, starts)], pa.string()),
                ]
                row += len(block)
                yield pa.RecordBatch.from_arrays(columns, names=[c.split(" ")[0].strip("`") for c in schema.split(", ")])

    return docs.select(id_col, text_col).mapInArrow(run, schema)
