"""Toxicity by a classifier chain: each category's model also sees the earlier categories' probabilities.

Features are words and word beginnings, so that inflected forms count. Those that correlate
best with a category over all labelled texts are kept, by their full hash, so unseen words
never collide with them. A correlation doesn't grow with the number of texts, so small and
large tables keep features of the same strength. Only the weights are fitted on a sample.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmix.llm.shingles import PUNCTUATION, span_hasher, text_chunks, word_spans
from channelmix.sources.tables import TableStore, new_version_id

#: Labelled documents that the weights are fitted on, about: half of them with a category, as far as there are.
TRAIN_DOCS = 8_000
FOLDS = 5
#: Word beginnings of so many bytes are features beside whole words.
BEGINNINGS = (4, 5)
#: Least correlation of a feature with some category, and most features kept for each.
LEAST_CORRELATION = 0.1
MOST_FEATURES = 300


def features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of first row, feature hashes and the text that each belongs to, counted from that row."""
    for first, data, rows in text_chunks(texts):
        start, end, of_row = word_spans(data, rows, PUNCTUATION)
        text = np.repeat(np.arange(len(rows) - 1), np.diff(of_row))
        hashes = span_hasher(data)
        found = [hashes(start, end)]
        places = [text]
        for size in BEGINNINGS:
            longer = end - start > size
            found.append(hashes(start[longer], start[longer] + size) ^ np.uint64(size))
            places.append(text[longer])
        yield first, np.concatenate(found), np.concatenate(places)


def _places(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Each hash's place in the sorted array of known ones, -1 where it has none."""
    if not len(known):
        return np.full(len(hashes), -1)
    out = np.full(len(hashes), -1)
    # A small table of the hashes' upper bits rules out nearly all words at once.
    table = np.zeros(1 << 16, bool)
    table[known >> np.uint64(48)] = True
    maybe = np.flatnonzero(table[hashes >> np.uint64(48)])
    at = np.minimum(np.searchsorted(known, hashes[maybe]), len(known) - 1)
    hit = known[at] == hashes[maybe]
    out[maybe[hit]] = at[hit]
    return out


def _present(known: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which known features occur in which text, each pair once."""
    found = [np.zeros(0, np.int64)]
    for first, hashes, text in features(texts):
        at = _places(known, hashes)
        hit = at >= 0
        found.append(np.unique((text[hit] + first) * len(known) + at[hit]))
    pairs = np.concatenate(found)
    return pairs // max(1, len(known)), pairs % max(1, len(known))


@dataclass
class Linear:
    """Logistic regression on present features and the probabilities of earlier categories."""

    weights: np.ndarray
    earlier: np.ndarray
    constant: float

    def predict(self, text: np.ndarray, at: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        total = np.bincount(text, self.weights[at], len(earlier)) + earlier @ self.earlier + self.constant
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))

    @classmethod
    def fit(cls, text: np.ndarray, at: np.ndarray, size: int, earlier: np.ndarray, label: np.ndarray, use: np.ndarray, steps: int = 200) -> Linear:
        """Gradient steps sized by each weight's past gradients, over the rows to use, under an L2 penalty."""
        model = cls(np.zeros(size), np.zeros(earlier.shape[1]), 0.0)
        past = [np.full(size, 1e-8), np.full(earlier.shape[1], 1e-8), 1e-8]
        count = max(1, use.sum())
        for _ in range(steps):
            error = np.where(use, model.predict(text, at, earlier) - label, 0) / count
            slopes = [np.bincount(at, error[text], size) + 1e-5 * model.weights, error @ earlier + 1e-5 * model.earlier, error.sum()]
            past = [p + g * g for p, g in zip(past, slopes, strict=True)]
            model.weights -= 0.5 * slopes[0] / np.sqrt(past[0])
            model.earlier -= 0.5 * slopes[1] / np.sqrt(past[1])
            model.constant -= 0.5 * slopes[2] / np.sqrt(past[2])
        return model


@dataclass
class Chain:
    """The models of all categories, in order."""

    categories: list[str]
    known: np.ndarray
    models: list[Linear]
    thresholds: list[float]  #: from which probability a text belongs to the category

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Probabilities, texts by categories."""
        text, at = _present(self.known, texts)
        out = np.zeros((len(texts), 0))
        for model in self.models:
            out = np.column_stack([out, model.predict(text, at, out)])
        return out


def _select(texts: DataFrame, totals: Sequence[int], categories: Sequence[str], store: TableStore) -> np.ndarray:
    """Hashes of the features that correlate best with a category, of those in several texts.

    totals holds the number of texts, then for each category the number that belong to it.
    """
    count = len(categories)
    docs = float(totals[0])
    useful = [k for k in range(count) if 0 < (totals[k + 1] or 0) < docs]
    if not useful:
        return np.zeros(0, np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = np.column_stack([batch.column(1 + k).fill_null(0).to_numpy(zero_copy_only=False) for k in range(count)])
            for first, hashes, text in features(batch.column(0)):
                order = np.lexsort((text, hashes))
                hashes, text = hashes[order], text[order]
                new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])]) if len(text) else np.zeros(0, bool)
                hashes, text = hashes[new], text[new]
                start = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(text) else np.zeros(0, int)
                sums = [np.add.reduceat(labels[first + text, k], start) if len(start) else start for k in range(count)]
                size = np.diff(np.append(start, len(text)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[start].view(np.int64)), pa.array(size), *(pa.array(s.astype(np.int64)) for s in sums)],
                    names=["h", "n", *(f"c{k}" for k in range(count))],
                )

    found = texts.select("text", *categories).mapInArrow(run, "h long, n long" + "".join(f", c{k} long" for k in range(count)))
    found = found.groupBy("h").agg(F.sum("n").alias("n"), *(F.sum(f"c{k}").alias(f"c{k}") for k in range(count))).where("n > 1")
    strengths = []
    for k in useful:
        marked = float(totals[k + 1])
        excess = F.col(f"c{k}") * docs - F.col("n") * marked
        strengths.append((excess * excess / (F.col("n") * (docs - F.col("n") + 1) * marked * (docs - marked))).alias(f"x{k}"))
    least = LEAST_CORRELATION**2
    # Written once, so that texts are not read and counted again for each category.
    strong = store.replace("features", found.select("h", *strengths).where(F.greatest(F.lit(0.0), *(F.col(f"x{k}") for k in useful)) >= least))
    out = []
    for k in useful:
        out += [r.h for r in strong.where(F.col(f"x{k}") >= least).orderBy(F.desc(f"x{k}"), "h").limit(MOST_FEATURES).select("h").collect()]
    return np.unique(np.array(out, np.int64).view(np.uint64))


def _threshold(predicted: np.ndarray, label: np.ndarray) -> float:
    """The threshold with the fewest errors on unseen texts; of equally good ones the middle, on the logit scale."""
    order = np.argsort(-predicted, kind="stable")
    logits = np.log(predicted[order] / np.maximum(1 - predicted[order], 1e-15))
    errors = label.sum() + np.concatenate([[0], np.cumsum(1 - 2 * label[order])])
    edges = np.concatenate([[30.0], (logits[1:] + logits[:-1]) / 2, [-30.0]])
    apart = np.concatenate([[True], logits[1:] < logits[:-1], [True]]) if len(label) else np.array([True, True])
    if not 0 < label.sum() < len(label):
        return 0.5
    best = int(np.flatnonzero(apart & (errors == errors[apart].min()))[0])
    return float(1 / (1 + np.exp(-edges[best])))


def _labelled_texts(docs: DataFrame, examples: DataFrame, id_col: str) -> DataFrame:
    """The texts of the examples with their labels, each once.

    Texts are moved once, whatever the sizes: repeated rows meet where the join has put them.
    """
    return docs.join(examples.hint("shuffle_hash"), [id_col, "_text_key"]).dropDuplicates([id_col, "_text_key"])


def train(docs: DataFrame, labels: DataFrame, categories: Sequence[str], text_col: str = "text", id_col: str = "doc_id", train_docs: int = TRAIN_DOCS) -> Chain:
    """Learn one model for each category column of labels (0, 1 or null for unknown), in the given order.

    A later model is trained with predictions of the earlier ones that come from models
    which had not seen the text, so it learns how far they can be trusted. Features are
    chosen from all labelled texts; the weights are fitted on about train_docs of them, chosen
    by a hash of their id. Equal texts count once.
    """
    names = [f"label{k}" for k in range(len(categories))]
    values = [F.when(F.col(c).isin(0, 1), F.col(c)).cast("int").alias(n) for c, n in zip(categories, names, strict=True)]
    known = labels.select(id_col, F.xxhash64(id_col).alias("turn"), *values).dropna("all", subset=names)
    docs = docs.select(id_col, F.coalesce(text_col, F.lit("")).alias("text")).withColumn("_text_key", F.xxhash64("text"))
    store = TableStore.shared(docs.sparkSession, "_work", f"toxicity-{new_version_id()}")
    # Equal texts are found by their hash, so no text moves for it.
    first = docs.select(id_col, "_text_key").join(known, id_col).groupBy("_text_key").agg(F.min(F.struct(id_col, "turn", *names)).alias("first"))
    examples = store.replace("examples", first.select("_text_key", "first.*"))
    totals = examples.agg(F.count("*"), *(F.sum(n) for n in names)).first()
    features_known = _select(_labelled_texts(docs, examples, id_col), totals, names, store)
    marked = F.greatest(F.lit(0), *names) > 0
    counts = {r[0]: r[1] for r in examples.groupBy(marked).count().collect()}
    share = F.when(marked, train_docs / 2 / counts.get(True, 1)).otherwise(train_docs / 2 / counts.get(False, 1))
    chosen = examples.where(F.pmod("turn", F.lit(1 << 20)) / float(1 << 20) < share)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, at = _present(features_known, batch.column(0))
            cuts = np.searchsorted(text, np.arange(batch.num_rows + 1))
            lists = [at[a:b].astype(np.int32).tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(lists, pa.binary())], names=["_text_key", "turn", *names, "at"])

    sample = docs.join(F.broadcast(chosen), [id_col, "_text_key"]).select("text", "_text_key", "turn", *names)
    rows = sample.mapInArrow(run, "_text_key long, turn long" + "".join(f", {n} int" for n in names) + ", at binary").dropDuplicates(["_text_key"]).collect()
    rows.sort(key=lambda r: (r.turn, r.at))
    lists = [np.frombuffer(r["at"], np.int32) for r in rows]
    text = np.repeat(np.arange(len(rows)), [len(x) for x in lists])
    at = np.concatenate([np.zeros(0, np.int32), *lists])
    fold = np.array([r.turn % FOLDS for r in rows], np.int64)
    earlier, models, thresholds = np.zeros((len(rows), 0)), [], []
    for name in names:
        label = np.array([-1 if r[name] is None else r[name] for r in rows], np.int64)
        unseen = np.zeros(len(rows))
        for k in range(FOLDS):
            part = Linear.fit(text, at, len(features_known), earlier, label, (label >= 0) & (fold != k))
            unseen = np.where(fold == k, part.predict(text, at, earlier), unseen)
        models.append(Linear.fit(text, at, len(features_known), earlier, label, label >= 0))
        thresholds.append(_threshold(unseen[label >= 0], label[label >= 0]))
        earlier = np.column_stack([earlier, unseen])
    return Chain(list(categories), features_known, models, thresholds)


def without(docs: DataFrame, chain: Chain, category: str, text_col: str = "text") -> DataFrame:
    """The rows of docs, with all columns, whose text doesn't belong to the category."""
    shared, place = docs.sparkSession.sparkContext.broadcast(chain), chain.categories.index(category)
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain = shared.value
        for batch in batches:
            yield batch.filter(pa.array(chain.predict(batch.column(at))[:, place] < chain.thresholds[place]))

    return docs.mapInArrow(run, docs.schema)


def score(docs: DataFrame, chain: Chain, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The probability of every category for every whole text.

    Returns one row per input row: id_col and a column p_<category> for each category. A
    null or empty text has no features, so it gets each model's constant. Other columns
    are ignored; equal texts score equally.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    names = [f"p_{c}" for c in chain.categories]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.predict(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(found[:, k]) for k in range(len(names)))], names=[id_col, *names])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}" + "".join(f", `{n}` double" for n in names))
