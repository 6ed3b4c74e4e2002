"""Quality classifier: hashed word n-grams, learned with follow-the-regularised-leader updates.

Features are single words and pairs of neighbouring word patterns. A pattern keeps what a
word looks like (case, digits, punctuation, whether it repeats the word before), so that
shouting, symbol noise, tables and stuck text are seen in words never met before.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmix.llm.shingles import mix, text_chunks, word_hashes, word_spans

#: Weights of the model; n-grams are hashed into so many buckets.
BUCKETS = 1 << 18
#: Labelled documents that the model learns from, about.
TRAIN_DOCS = 8000
EPOCHS = 3

_PATTERN = np.arange(256, dtype=np.uint8)
_PATTERN[ord("a"):ord("z") + 1] = _PATTERN[128:] = ord("a")
_PATTERN[ord("A"):ord("Z") + 1] = ord("A")
_PATTERN[ord("0"):ord("9") + 1] = ord("0")


def _patterns(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each word's sequence of character classes, every class once in a row, up to its first eight."""
    kind = _PATTERN[data].astype(np.uint64)
    changes = np.flatnonzero(np.concatenate([[True], kind[1:] != kind[:-1]])) if len(kind) else np.zeros(0, np.int64)
    run = np.searchsorted(changes, start, side="right")
    out = kind[start] + np.uint64(1)
    for _ in range(7):
        more = run < len(changes)
        more[more] = changes[run[more]] < end[more]
        out[more] = out[more] * np.uint64(0x9E3779B97F4A7C15) + kind[changes[run[more]]] + np.uint64(1)
        run += 1
    return out


def features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of first row, feature buckets and where each text's buckets start (one more at the end).

    A text of n words has 2n features.
    """
    for first, data, rows in text_chunks(texts):
        start, end, of_row = word_spans(data, rows)
        words = word_hashes(data, start, end)
        pattern = _patterns(data, start, end)
        before = np.roll(words, 1)
        heads = of_row[:-1][np.diff(of_row) > 0]
        before[heads] = 0
        pattern += (words == before).astype(np.uint64) << np.uint64(40)
        previous = np.roll(pattern, 1)
        previous[heads] = 0
        pairs = mix(previous * np.uint64(0x9E3779B97F4A7C15) + pattern)
        both = np.stack([words, pairs], axis=1).ravel() & np.uint64(BUCKETS - 1)
        yield first, both.astype(np.int32), 2 * of_row


@dataclass
class Ftrl:
    """Logistic regression under L1 and L2 penalties, one example at a time."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 1.0

    def fit(self, examples: list[tuple[np.ndarray, np.ndarray, int]], size: int, epochs: int) -> np.ndarray:
        """Weights from examples of (distinct features, values, label). The order of examples is kept."""
        z, n = np.zeros(size), np.zeros(size)

        def weights(at: np.ndarray | slice) -> np.ndarray:
            over = np.maximum(np.abs(z[at]) - self.l1, 0) * -np.sign(z[at])
            return over / ((self.beta + np.sqrt(n[at])) / self.alpha + self.l2)

        for _ in range(epochs):
            for at, values, label in examples:
                w = weights(at)
                gradient = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values
                sigma = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / self.alpha
                z[at] += gradient - sigma * w
                n[at] += gradient**2
        return weights(slice(None))


def _vector(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features with their share of the text's n-grams, scaled up, and a constant one."""
    at, counts = np.unique(buckets, return_counts=True)
    return np.append(at, BUCKETS), np.append(counts * (SCALE / max(1, len(buckets))), 1.0)


#: Feature values of a text add up to this.
SCALE = 20.0


def train(docs: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "quality", id_col: str = "doc_id", train_docs: int = TRAIN_DOCS) -> np.ndarray:
    """Learn from documents that labels marks 0 or 1, about train_docs of them, chosen by a hash of their id.

    Null labels are left out; a null text counts as empty. Returns the weights, the
    constant last; without labelled documents they are zero.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias("label"))
    share = train_docs / max(1, known.count())
    chosen = known.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < share * (1 << 20))
    # The chosen labels are few by train_docs, so they can go to every task.
    examples_of = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [buckets[a:b] for _, buckets, at in features(batch.column(2)) for a, b in zip(at[:-1], at[1:], strict=True)]
            pairs = [_vector(x) for x in found]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), batch.column(1),
                    pa.array([p[0].astype(np.int32).tobytes() for p in pairs], pa.binary()),
                    pa.array([p[1].astype(np.float32).tobytes() for p in pairs], pa.binary()),
                ],
                names=["turn", "label", "at", "share"],
            )

    rows = examples_of.select(F.xxhash64(id_col, F.lit("turn")).alias("turn"), "label", text_col).mapInArrow(run, "turn long, label int, at binary, share binary").collect()
    rows.sort(key=lambda r: (r.turn, r.label, r.at))
    examples = [(np.frombuffer(r.at, np.int32), np.frombuffer(r.share, np.float32), r.label) for r in rows]
    return Ftrl().fit(examples, BUCKETS + 1, EPOCHS).astype(np.float32)


def score(docs: DataFrame, weights: np.ndarray, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Score every whole text between 0 and 1, higher for better quality.

    Returns one row per input row: id_col and score. A null or empty text has no n-grams
    and gets the model's constant. Other columns are ignored; equal texts score equally.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in batches:
            out = np.full(batch.num_rows, float(weights[-1]))
            for first, buckets, at in features(batch.column(1)):
                sums = np.concatenate([[0.0], np.cumsum(weights[buckets], dtype=np.float64)])
                size = np.diff(at)
                out[first:first + len(size)] += (sums[at[1:]] - sums[at[:-1]]) * SCALE / np.maximum(1, size)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(out, -30, 30))))], names=[id_col, "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, score double")
