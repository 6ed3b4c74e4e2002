"""Exact nearest neighbours by inner product, by distributed histogram selection.

Every candidate is scored against every query in blocks. A global histogram of each
query's scores shows which bin holds its k-th highest one; that bin is divided again until
the k-th value is known. A last pass keeps what reaches it and breaks ties by id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

#: Queries held in memory at once, about. More queries are worked on one block after another.
QUERY_BLOCK = 4096
#: Bins of a histogram, and queries whose histograms travel as one row.
BINS = 512
PACK = 64
#: Scores computed at once in a task.
SCORES = 1 << 22


def _vectors(column: pa.Array, ids: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and scaled integer vectors, for each length of vectors in a batch."""
    ids, sizes = ids.to_numpy(zero_copy_only=False), np.diff(column.offsets.to_numpy())
    for size in np.unique(sizes).tolist():
        at = np.flatnonzero(sizes == size)
        flat = column.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        yield ids[at], np.floor(256 * flat).reshape(len(at), size)


def _scores(batch: pa.RecordBatch, queries: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of (candidate ids, query places, scores); a query's own row scores minus infinity.

    Sums up to 2**53 are exact in floating point.
    """
    for ids, vectors in _vectors(batch.column(1), batch.column(0)):
        places, query_ids, matrix = queries.get(vectors.shape[1], (None, None, None))
        if places is None:
            continue
        step = max(1, SCORES // len(places))
        for a in range(0, len(ids), step):
            scores = vectors[a:a + step] @ matrix
            at = np.minimum(np.searchsorted(query_ids, ids[a:a + step]), len(query_ids) - 1)
            own = np.flatnonzero(query_ids[at] == ids[a:a + step])
            scores[own, at[own]] = -np.inf
            yield ids[a:a + step], places, scores


def _best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's k best entries, highest score first, then smallest id."""
    order = np.lexsort((ids, -score, query))
    query = query[order]
    start = np.searchsorted(query, query)
    return order[np.arange(len(query)) - start < k]


def _block(candidates: DataFrame, rows: list, k: int, longest: float) -> DataFrame:
    """The k nearest candidates of a block of queries."""
    spark = candidates.sparkSession
    rows = sorted(rows, key=lambda r: r.id)
    ids = np.array([r.id for r in rows])
    by_size: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
    for size in {len(r.vector) for r in rows}:
        places = np.array([i for i, r in enumerate(rows) if len(r.vector) == size])
        matrix = np.floor(256 * np.array([rows[i].vector for i in places], np.float64).reshape(len(places), size)).T
        by_size[size] = places, ids[places], matrix
    norms = np.array([np.linalg.norm(np.floor(256 * np.array(r.vector, np.float64))) for r in rows])
    low = np.floor(-norms * longest) - 1
    width = 1
    while (low + width * BINS < norms * longest + 2).any():
        width *= BINS
    missing = np.full(len(rows), k)  # how many of the k best lie in the range that is still searched
    queries = spark.sparkContext.broadcast(by_size)

    while True:
        state = spark.sparkContext.broadcast((low, width))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            low, width = state.value
            total = np.zeros((len(low), BINS), np.int64)
            for batch in batches:
                for _, places, scores in _scores(batch, queries.value):
                    bins = np.floor((scores - low[places]) / width)
                    inside = (bins >= 0) & (bins < BINS)
                    at = (bins + places * BINS)[inside].astype(np.int64)
                    total += np.bincount(at, minlength=total.size).reshape(total.shape)
            packs = range(0, len(low), PACK)
            yield pa.RecordBatch.from_arrays(
                [pa.array([p // PACK for p in packs], pa.int32()), pa.array([total[p:p + PACK].tobytes() for p in packs], pa.binary())], names=["pack", "counts"]
            )

        def locate(group: pa.Table) -> pa.Table:
            counts = sum(np.frombuffer(x.as_py(), np.int64) for x in group["counts"]).reshape(-1, BINS)
            query = group["pack"][0].as_py() * PACK + np.arange(len(counts))
            above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1]  # in this bin or a higher one
            found = above >= missing[query][:, None]
            at = np.where(found.any(axis=1), BINS - 1 - found[:, ::-1].argmax(axis=1), 0)
            higher = above[np.arange(len(at)), at] - counts[np.arange(len(at)), at]
            return pa.table({"query": query, "bin": at, "higher": higher})

        bins = candidates.mapInArrow(count, "pack int, counts binary").groupBy("pack").applyInArrow(locate, "query long, bin long, higher long").collect()
        for r in bins:
            low[r.query] += r.bin * width
            missing[r.query] -= r.higher
        if not bins or width == 1:
            break
        width //= BINS
    least = spark.sparkContext.broadcast(low)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least_of = least.value
        for batch in batches:
            for found, places, scores in _scores(batch, queries.value):
                row, column = np.nonzero(scores >= least_of[places])
                score = scores[row, column]
                best = _best(column, found[row], score, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[places[column[best]]]), pa.array(found[row[best]]), pa.array(score[best].astype(np.int64))], names=["query_id", "vec_id", "score"]
                )

    return candidates.mapInArrow(keep, "query_id long, vec_id long, score long")


def nearest(vectors: DataFrame, is_query: str, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k candidates with the highest inner product for each query, over all rows.

    Components x count as floor(256 * x), so scores are integers. is_query is a SQL
    condition on the columns of vectors; queries are candidates for one another, never for
    themselves. Returns query_id, rank from 1, vec_id and score; ties go to the smaller id,
    and a query has fewer rows if there are fewer candidates. Null vectors and vectors with
    a null or non-finite component take no part, nor do rows with a null id; vectors are
    only compared with others of their length. Rows that repeat an id are candidates of
    their own, but a query is one of them. Other columns are ignored.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    valid = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    columns = F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")
    candidates = valid.select(*columns)
    queries = valid.where(is_query).select(*columns)
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(F.floor(256 * x).cast("double"), 2))
    longest = candidates.agg(F.sqrt(F.max(squares))).first()[0] or 0.0
    blocks = 1 + queries.count() // QUERY_BLOCK
    out = None
    for block in range(blocks):
        chosen = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).groupBy("id").agg(F.min("vector").alias("vector")).collect()
        found = _block(candidates, chosen, k, longest) if chosen else None
        out = found if out is None else out if found is None else out.unionByName(found)
    if out is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return out.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
