"""Exact ranked search for query texts in all documents, with blocks of similar postings.

The documents are read once: each keeps the counts of the words that the queries use. The
rest works on groups of these small vectors. In a group every word's posting list is cut
into blocks of similar documents: some of its documents are centres, and each one joins the
centre with the highest inner product. A block is summed up by the highest impact of every
word in it, so the score of this summary bounds the scores of its documents. Only blocks
whose bound reaches the least score that a query needs are scored in full.

That least score is the k-th best among the documents with the query's rarest words, found
in a first visit. The second visit leaves out the posting lists of a query's lightest words
as long as all of them together can't reach it. Nothing that could be among the k best is
skipped, so results are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from channelmix.llm.shingles import PUNCTUATION, places_in, text_chunks, word_hashes, word_spans
from channelmix.sources.tables import TableStore, new_version_id

#: Queries, and bytes of query text, worked on together, about. More of them take one block after another.
BLOCK_QUERIES = 256
BLOCK_BYTES = 1 << 18
#: Documents of a posting list for each of its centres, about.
CENTRE_DOCS = 32
#: Documents with its rarest words that a query's least score comes from, for each wanted result.
SEED_DOCS = 50
#: Numbers in the table of a group's impacts.
CELLS = 1 << 24

#: The highest impact a word can have, whatever its count and the document's length.
_TOP_IMPACT = 1_000_000
_FOUND = "query int, doc_id long, score long"
_VECTORS = "docs long, words long, ids binary, sizes binary, counts binary"


@dataclass
class Queries:
    """The words of a block of queries, and what is known of them so far."""

    known: np.ndarray  #: hashes of all words, sorted
    words: list[np.ndarray]  #: for each query its distinct words, as places in known
    times: list[np.ndarray]  #: how often the query has each
    weights: np.ndarray  #: of every word
    docs: int  #: documents with any word
    length: int  #: words of all documents
    lists: list[np.ndarray]  #: for each query the words whose posting lists are visited
    least: np.ndarray  #: for each query the least score of use

    def impacts(self, count: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Saturated word counts, lower in documents that are longer than usual."""
        if 75 * self.docs * int(size.max(initial=0)) >= 1 << 63:
            size = size.astype(object)
        norm = 25 + (75 * size * self.docs // self.length).astype(np.int64)
        return 1_000_000_000 * count // (1000 * count + 8 * norm)


def _parse(texts: list[str | None]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """All words of the texts as sorted hashes; each text's distinct words as places in them, and their counts."""
    found = []
    for _, data, rows in text_chunks(pa.array(texts, pa.string())):
        start, end, of_row = word_spans(data, rows, PUNCTUATION)
        found += np.split(word_hashes(data, start, end), of_row[1:-1])
    known = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]))
    parts = [np.unique(np.searchsorted(known, words), return_counts=True) for words in found]
    return known, [p[0] for p in parts], [p[1] for p in parts]


def _vectors(known: np.ndarray):
    """One row for each run of texts: the counts of known words by document, with the documents' ids and sizes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, data, rows in text_chunks(batch.column(1)):
                start, end, of_row = word_spans(data, rows, PUNCTUATION)
                sizes = np.diff(of_row)
                place = places_in(known, word_hashes(data, start, end))
                doc = np.repeat(np.arange(len(sizes)), sizes)[place >= 0]
                pairs, count = np.unique(doc * len(known) + place[place >= 0], return_counts=True)
                counts = np.stack([pairs // max(1, len(known)), pairs % max(1, len(known)), count]).astype(np.int32)
                values = int((sizes > 0).sum()), int(sizes.sum()), ids[first:first + len(sizes)].tobytes(), sizes.astype(np.int64).tobytes(), counts.tobytes()
                yield pa.RecordBatch.from_pylist([dict(zip(("docs", "words", "ids", "sizes", "counts"), values, strict=True))])

    return run


def _count_docs(size: int):
    """For each word, the documents of a partition that have it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for counts in batch.column(0):
                total += np.bincount(np.frombuffer(counts.as_py(), np.int32).reshape(3, -1)[1], minlength=size)
        word = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(total[word])], names=["word", "docs"])

    return run


def _groups(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, sizes and counts of about limit documents at once."""
    ids, sizes, counts, total = [], [], [], 0
    for batch in batches:
        for row in zip(*(batch.column(name) for name in ("ids", "sizes", "counts")), strict=True):
            more_ids, more_sizes, more = (np.frombuffer(x.as_py(), kind) for x, kind in zip(row, (np.int64, np.int64, np.int32), strict=True))
            more = more.reshape(3, -1).astype(np.int64)
            for a in range(0, len(more_ids), limit):
                part = more[:, slice(*np.searchsorted(more[0], [a, a + limit]))]
                part = part + np.array([[total - a], [0], [0]])
                ids.append(more_ids[a:a + limit])
                sizes.append(more_sizes[a:a + limit])
                counts.append(part)
                total += len(ids[-1])
                if total >= limit:
                    yield np.concatenate(ids), np.concatenate(sizes), np.concatenate(counts, axis=1)
                    ids, sizes, counts, total = [], [], [], 0
    if ids:
        yield np.concatenate(ids), np.concatenate(sizes), np.concatenate(counts, axis=1)


def similar_blocks(vectors: np.ndarray, centre_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of the vectors in which each block is a run of similar ones, and where the blocks start."""
    centres = vectors[::centre_docs]
    block = np.argmax(vectors @ centres.T, axis=1) if len(centres) > 1 else np.zeros(len(vectors), np.int64)
    order = np.argsort(block, kind="stable")
    return order, np.flatnonzero(np.diff(block[order], prepend=-1))


def _visit(k: int, shared, group_docs: int):
    """The best documents of every group for each query, from the posting lists that it visits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q: Queries = shared.value
        users: dict[int, list[int]] = {}
        for query, words in enumerate(q.lists):
            for word in words.tolist():
                users.setdefault(word, []).append(query)
        totals = [q.weights[words] * times for words, times in zip(q.words, q.times, strict=True)]
        # Sums below 2**53 are exact in floating point, which is faster.
        exact = np.float64 if max((int(t.sum()) for t in totals), default=0) * _TOP_IMPACT < 1 << 53 else np.int64
        for ids, sizes, (doc, word, count) in _groups(batches, group_docs):
            table = np.zeros((len(ids), len(q.known)), np.float32)
            table[doc, word] = q.impacts(count, sizes[doc])
            order = np.argsort(word, kind="stable")
            cuts = np.searchsorted(word[order], np.arange(len(q.known) + 1))
            found = []
            for at, queries in users.items():
                postings = doc[order[cuts[at]:cuts[at + 1]]]
                if not len(postings):
                    continue
                words = np.unique(np.concatenate([q.words[j] for j in queries]))
                weights = np.zeros((len(words), len(queries)), exact)
                for column, j in enumerate(queries):
                    weights[np.searchsorted(words, q.words[j]), column] = totals[j]
                vectors = table[postings[:, None], words]
                turn, starts = similar_blocks(vectors, CENTRE_DOCS)
                bounds = np.maximum.reduceat(vectors[turn], starts, axis=0).astype(exact) @ weights
                least = np.maximum(q.least[queries], 1)
                use = np.repeat(bounds >= least, np.diff(np.append(starts, len(turn))), axis=0)
                some = use.any(axis=1)
                turn, use = turn[some], use[some]
                scores = vectors[turn].astype(exact) @ weights
                row, column = np.nonzero(use & (scores >= least))
                found.append(np.stack([np.array(queries)[column], postings[turn[row]], scores[row, column].astype(np.int64)]))
            if not found:
                continue
            query, doc, score = np.concatenate(found, axis=1)
            once = np.unique(query * len(ids) + doc, return_index=True)[1]  # a document may be in several lists
            best = once[np.lexsort((ids[doc[once]], -score[once], query[once]))]
            best = best[np.arange(len(best)) - np.searchsorted(query[best], query[best]) < k]
            query, doc, score = query[best], doc[best], score[best]
            yield pa.RecordBatch.from_arrays([pa.array(query.astype(np.int32)), pa.array(ids[doc]), pa.array(score)], names=["query", "doc_id", "score"])

    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    order = W.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_block(docs: DataFrame, texts: list[str | None], k: int, store: TableStore) -> DataFrame:
    """query (a place in texts), rank, doc_id and score of the k best documents for each text."""
    context = docs.sparkSession.sparkContext
    known, words, times = _parse(texts)
    group_docs = max(1, CELLS // max(1, len(known)))
    vectors = store.replace("vectors", docs.mapInArrow(_vectors(known), _VECTORS))
    total = vectors.agg(F.sum("docs").alias("docs"), F.sum("words").alias("words")).first()
    having = np.zeros(len(known), np.int64)
    for r in vectors.select("counts").mapInArrow(_count_docs(len(known)), "word long, docs long").groupBy("word").agg(F.sum("docs").alias("docs")).collect():
        having[r.word] = r.docs
    weights = np.array([math.floor(1000 * math.log((2 * (total.docs or 0) + 2) / (2 * n + 1))) for n in having.tolist()], np.int64)

    rarest = []
    for own in words:
        own = own[having[own] > 0]
        own = own[np.argsort(having[own], kind="stable")]
        enough = np.searchsorted(np.cumsum(having[own]), SEED_DOCS * k) + 1
        rarest.append(own[:enough])
    first = Queries(known, words, times, weights, total.docs or 0, max(1, total.words or 0), rarest, np.zeros(len(words), np.int64))
    seeds = _best(vectors.mapInArrow(_visit(k, context.broadcast(first), group_docs), _FOUND), k)
    least = first.least.copy()
    for r in seeds.where(F.col("rank") == k).collect():
        least[r["query"]] = r.score

    lists = []
    for own, often, need in zip(words, times, least.tolist(), strict=True):
        most = weights[own] * often * _TOP_IMPACT
        order = np.argsort(most, kind="stable")
        lists.append(own[order[np.cumsum(most[order]) >= max(1, need)]])
    second = replace(first, lists=lists, least=least)
    return _best(vectors.mapInArrow(_visit(k, context.broadcast(second), group_docs), _FOUND), k)


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    text_col: str = "text",
    id_col: str = "doc_id",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
    store: TableStore | None = None,
) -> DataFrame:
    """The k documents that match each query text best.

    Words are runs of ASCII letters and digits and of all other characters beyond ASCII,
    A-Z lower-cased. A word weighs more the fewer documents have it; its count in a document
    saturates, sooner in short documents. A query's repeated words count repeatedly.

    Returns query_id_col, rank from 1, doc_id and score, for scores above 0; equal scores
    are ranked by doc_id. Null and empty texts match nothing. Rows with a null id take no
    part; rows that repeat an id are documents of their own. Queries that repeat both id and
    text are one query. Other columns are ignored. Ids of documents must be integers.
    """
    spark = docs.sparkSession
    store = store or TableStore.shared(spark, "_work", f"search-{new_version_id()}")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col).where("doc_id is not null")
    queries = queries.select(F.col(query_id_col).alias("id"), F.col(query_text_col).alias("text")).distinct()
    size = queries.agg(F.count("*").alias("n"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    blocks = 1 + max(size.n // BLOCK_QUERIES, size.bytes // BLOCK_BYTES)
    paths = []
    for block in range(blocks):
        chosen = sorted(queries.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect(), key=str)
        found = _search_block(docs, [r.text for r in chosen], k, store.child(f"block-{block}"))
        names = spark.createDataFrame([(i, r.id) for i, r in enumerate(chosen)], f"query int, id {queries.schema['id'].dataType.simpleString()}")
        paths.append(store.write_version(f"found-{block}", found.join(names, "query").select(F.col("id").alias(query_id_col), "rank", "doc_id", "score")))
    return spark.read.parquet(*paths)
