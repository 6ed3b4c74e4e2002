"""Exact Jaccard self-join of documents on word shingles, by vertical partitioning.

All shingles share one global order, that of their hashes, which is cut into fragments.
Work is done fragment by fragment and only small counts are summed across fragments:

1. Over the first fragments, count the shingles of each document that no other document
   has. Two linked sets differ in a bounded share of their shingles, so a document beyond
   that bound is out. Most documents of a corpus leave here, on a part of their shingles.
2. Documents left are reduced to one for each distinct set. Every shingle gets its exact
   frequency. A linked pair must share one of the rarest shingles of either set, so only
   sets that meet in such a prefix are compared.
3. A pair's overlap is counted in every fragment on its own and summed.

Large groups of near copies are not expanded into all pairs. Every prefix shingle has one
of its sets as leader, so linked sets always have a leader in common. Each set is first
compared with its leaders. Only sets of one leader that lie in different components
afterwards are compared with one another. How many shingles a set shares with any other
bounds the sizes that its partners can have, so sets only meet in those classes of size, and
bitmaps of their shingles rule out most of the rest. No link between components is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W
from pyspark.sql import types as T

from channelmix.llm.components import components
from channelmix.llm.shingles import mix, shingle_sets
from channelmix.sources.tables import TableStore, new_version_id

#: Fragments of the global shingle order, and how many of them the first pass reads.
FRAGMENTS = 8
FIRST_FRAGMENTS = 3
#: Text bytes whose first-pass shingles meet in one task.
BYTES_PER_PART = 12_000_000

#: Counts of so many documents, as a power of two, travel as one row.
ROWS_BITS = 13
#: Rows up to which a table of ids is sent to every task; a larger one is joined by shuffling.
BROADCAST_ROWS = 1_000_000
#: Words of 64 bits in a set's bitmap, in which every shingle flips one bit.
BITMAP_WORDS = 16

_BLOBS = "part int, rows binary, hashes binary, ids binary"
_COUNTS = "block long, rows binary, facts binary, ids binary"
_FOUND = "doc_id long, n int, fp1 long, fp2 long, alone int"
_SHARED = np.iinfo(np.int64).min


def _fingerprints(hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit fingerprints of each set, from the hashes of all sets in a row."""
    ends = np.cumsum(sizes)
    out = []
    for values in (hashes, mix(hashes ^ np.uint64(0x5851F42D4C957F2D))):
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
        out.append((total[ends] - total[ends - sizes]).view(np.int64))
    return out[0], out[1]


def _scan(size: int, parts: int):
    """Cut the shingles of the first fragments into parts; add one block of facts on the documents."""
    limit = np.uint64((FIRST_FRAGMENTS << 32) // FRAGMENTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            if not batch.num_rows:
                continue
            sets = [s for _, s in shingle_sets(batch.column(1), size)]
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            hashes = np.concatenate(sets)
            rows = np.arange(row, row + len(sets), dtype=np.int64)
            row += len(sets)
            fp1, fp2 = _fingerprints(hashes, sizes)
            facts = np.stack([sizes, fp1, fp2])
            first = (hashes >> np.uint64(32)) < limit
            owner = np.repeat(rows, sizes)[first]
            hashes = hashes[first]
            part = (hashes >> np.uint64(32)) * np.uint64(parts) // limit
            key = (part << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF))
            order = np.argsort(key)
            key, owner = key[order], owner[order]
            # A shingle that several documents of this batch have travels once, without an owner.
            start = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, int)
            many = np.diff(np.append(start, len(key))) > 1
            key, owner = key[start], owner[start]
            owner[many] = _SHARED
            cuts = np.searchsorted(key, np.arange(parts + 1, dtype=np.uint64) << np.uint64(32))
            used = np.flatnonzero(np.diff(cuts))
            low = key.astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([*used.tolist(), -1 - int(rows[0]) % parts], pa.int32()),
                    pa.array([*(owner[cuts[p]:cuts[p + 1]].tobytes() for p in used), rows.tobytes()], pa.binary()),
                    pa.array([*(low[cuts[p]:cuts[p + 1]].tobytes() for p in used), facts.tobytes()], pa.binary()),
                    pa.array([*(b"" for _ in used), _ids(batch.column(0))], pa.binary()),
                ],
                names=["part", "rows", "hashes", "ids"],
            )

    return run


def _ids(column: pa.Array) -> bytes:
    """Document ids as 64-bit integers, the smallest one standing for null."""
    return column.cast(pa.int64()).fill_null(_SHARED).to_numpy(zero_copy_only=False).tobytes()


def _by_block(rows: np.ndarray, facts: np.ndarray, ids: np.ndarray) -> pa.Table:
    """One row for each block of document rows; rows are sorted, facts has a column for each."""
    blocks, start = np.unique(rows >> ROWS_BITS, return_index=True)
    cuts = [*start.tolist(), len(rows)]
    spans = list(zip(cuts[:-1], cuts[1:], strict=True))
    columns = ([part[..., a:b].tobytes() for a, b in spans] for part in (rows, facts, ids))
    return pa.table([pa.array(blocks), *(pa.array(c, pa.binary()) for c in columns)], names=["block", "rows", "facts", "ids"])


def _count_alone(part: pa.Table) -> pa.Table:
    """For one part of the shingle order, how many shingles each document has to itself."""
    rows = np.frombuffer(b"".join(part["rows"].to_pylist()), np.int64)
    if part["part"][0].as_py() < 0:
        facts = np.concatenate([np.frombuffer(x, np.int64).reshape(3, -1) for x in part["hashes"].to_pylist()], axis=1)
        ids = np.frombuffer(b"".join(part["ids"].to_pylist()), np.int64)
        order = np.argsort(rows)
        return _by_block(rows[order], facts[:, order], ids[order])
    hashes = np.frombuffer(b"".join(part["hashes"].to_pylist()), np.uint32)
    order = np.argsort(hashes)
    hashes, rows = hashes[order], rows[order]
    new = np.concatenate([[True], hashes[1:] != hashes[:-1], [True]])
    alone = rows[new[1:] & new[:-1]]
    owners, counts = np.unique(alone[alone != _SHARED], return_counts=True)
    return _by_block(owners, counts, owners[:0])


def _sum_alone(block: pa.Table) -> pa.Table:
    """The facts on the documents of one block, with the counts of all parts added up."""
    alone = np.zeros(1 << ROWS_BITS, np.int64)
    known = []
    for rows, facts, ids in zip(*(block[c].to_pylist() for c in ("rows", "facts", "ids")), strict=True):
        at = np.frombuffer(rows, np.int64) & ((1 << ROWS_BITS) - 1)
        if ids:
            known.append((at, np.frombuffer(facts, np.int64).reshape(3, -1), np.frombuffer(ids, np.int64)))
        else:
            alone[at] += np.frombuffer(facts, np.int64)
    at, (n, fp1, fp2), ids = (np.concatenate(x, axis=-1) for x in zip(*known, strict=True))
    columns = pa.array(ids, mask=ids == _SHARED), n.astype(np.int32), fp1, fp2, alone[at].astype(np.int32)
    return pa.table([pa.array(c) for c in columns], names=[c.split()[0] for c in _FOUND.split(", ")])


def _fragments(size: int):
    """The full shingle set of each document in its fragments, where the set is the expected one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = (np.arange(1, FRAGMENTS, dtype=np.uint64) << np.uint64(32)) // np.uint64(FRAGMENTS) << np.uint64(32)
        for batch in batches:
            ids, expected = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            out: list[tuple] = []
            for row, s in shingle_sets(batch.column(1), size):
                if int(s.sum(dtype=np.uint64).astype(np.int64)) == expected[row]:
                    flips = np.bincount((s & np.uint64(64 * BITMAP_WORDS - 1)).astype(np.int64), minlength=64 * BITMAP_WORDS) % 2
                    bitmap = np.packbits(flips.astype(bool)).view(np.int64)
                    for f, x in enumerate(np.split(s, np.searchsorted(s, edges))):
                        if len(x):
                            out.append((ids[row], len(s), f, x.view(np.int64), bitmap))
                            bitmap = None  # once for each set
            columns = list(zip(*out, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64())), strict=True)],
                names=["set_id", "n", "fragment", "hashes", "bitmap"],
            )

    return run


def _size_class(n: Column) -> Column:
    """Sets of one class differ in size by a twentieth at most."""
    return F.floor(F.log(n) / math.log(1.05)).cast("int")


def _small(table: DataFrame) -> DataFrame:
    """The written table, sent to every task when a count shows that it is small."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets whose Jaccard similarity reaches percent; overlaps are summed over fragments."""
    pairs = _small(pairs)
    left = sets.select(F.col("set_id").alias("a"), F.col("n").alias("na"), "fragment", F.col("hashes").alias("ha")).join(pairs, "a")
    right = sets.select(F.col("set_id").alias("b"), F.col("n").alias("nb"), "fragment", F.col("hashes").alias("hb")).join(pairs, "b")
    partial = left.join(right, ["a", "b", "fragment"])
    both = partial.groupBy("a", "b", "na", "nb").agg(F.sum(F.size(F.array_intersect("ha", "hb"))).alias("both"))
    return both.where(f"100 * both >= {percent} * (na + nb - both)").select("a", "b")


def jaccard_components(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = 5,
    percent: int = 75,
    store: TableStore | None = None,
) -> DataFrame:
    """Groups of documents linked by near-equal shingle sets.

    Words are runs without ASCII white space, A-Z lower-cased; a document's set holds its
    distinct shingles of size words, or its whole word sequence when it is shorter. Two
    documents link when 100 * intersection >= percent * union. Every link counts, however
    large a group is.

    Returns one row per input row: doc_id, n_shingles and component_id, the smallest id
    reachable over links. A null or blank text has no shingles and links with nothing. A
    row with a null id takes part like any other but never names a component. Rows that
    repeat an id are separate documents. Other columns of docs are ignored. Ids must be
    integers.
    """
    spark = docs.sparkSession
    store = store or TableStore.shared(spark, "_work", f"jaccard-{new_version_id()}")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    need = f"({percent} * n + 99) div 100"
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + text_bytes // BYTES_PER_PART

    counts = docs.mapInArrow(_scan(size, parts), _BLOBS).groupBy("part").applyInArrow(_count_alone, _COUNTS)
    found = store.replace("documents", counts.groupBy("block").applyInArrow(_sum_alone, _FOUND))
    near = found.where(f"n > 0 and alone <= n - {need}")
    chosen = near.groupBy("n", "fp1", "fp2").agg(F.min("doc_id").alias("set_id")).where("set_id is not null")
    chosen = store.replace("chosen", chosen)

    texts = docs.join(_small(chosen.select(F.col("set_id").alias("doc_id"), "fp1")), "doc_id")
    sets = store.replace(
        "sets", texts.mapInArrow(_fragments(size), "set_id long, n int, fragment int, hashes array<long>, bitmap array<long>").dropDuplicates(["set_id", "fragment"])
    )
    shared = (
        sets.select("set_id", "n", F.explode("hashes").alias("h"))
        .withColumn("df", F.count("*").over(W.partitionBy("h")))
        .where("df > 1")
        .withColumn("rank", F.row_number().over(W.partitionBy("set_id").orderBy("df", "h")))
        .withColumn("known", F.count("*").over(W.partitionBy("set_id")))
    )
    prefix = store.replace("prefix", shared.where(f"rank <= known - {need} + 1").select("h", "set_id", "n", "known"))

    # The set with the fewest shingles of its own is the likeliest centre of its group.
    leaders = prefix.groupBy("h").agg(F.min(F.struct(1 - F.col("known") / F.col("n"), "set_id", "n")).alias("l"))
    led = store.replace("leaders", prefix.join(leaders, "h").select(F.col("l.set_id").alias("leader"), F.col("l.n").alias("leader_n"), "set_id", "n", "known").distinct())
    pairs = led.where(f"set_id <> leader and 100 * least(n, leader_n) >= {percent} * greatest(n, leader_n)")
    links = store.replace("leader-links", _linked(pairs.select(F.col("set_id").alias("a"), F.col("leader").alias("b")), sets, percent))
    grouped = components(links, store.child("leader-rounds")).withColumnRenamed("node", "set_id")

    members = led.join(grouped, "set_id", "left").withColumn("c", F.coalesce("component", "set_id"))
    members = store.replace("members", members.join(sets.where("bitmap is not null").select("set_id", "bitmap"), "set_id").select("leader", "set_id", "n", "known", "c", "bitmap"))
    largest = members.groupBy("leader", "c").count().groupBy("leader").agg(F.max_by("c", F.struct("count", "c")).alias("top"), F.count("*").alias("groups"))
    apart = members.join(largest.where("groups > 1"), "leader").where("c <> top")
    apart = apart.select("leader", F.col("set_id").alias("a"), F.col("n").alias("na"), F.col("known").alias("ka"), F.col("c").alias("ca"), F.col("bitmap").alias("bits"), "top")
    # A link needs (100 + percent) * overlap >= percent * (na + n), and no overlap exceeds what a set shares at all.
    lowest, highest = f"({percent} * na + 99) div 100", f"least(100 * na div {percent}, ({100 + percent} * ka - {percent} * na) div {percent})"
    apart = apart.where(f"{highest} >= {lowest}").withColumn("size_class", F.explode(F.sequence(_size_class(F.expr(lowest)), _size_class(F.expr(highest)))))
    # Every flipped bit that differs stands for a shingle that only one of the two sets has.
    apart_at_least = " + ".join(f"bit_count(bits[{k}] ^ bitmap[{k}])" for k in range(BITMAP_WORDS))
    room = f"{100 + percent} * (n + na - ({apart_at_least})) >= {2 * percent} * (n + na)"
    once = "(c = top or a < set_id)"
    sized = members.withColumn("size_class", _size_class(F.col("n"))).where(f"100 * known >= {percent} * n")
    rest = apart.join(sized, ["leader", "size_class"]).where(f"c <> ca and {once} and 100 * least(n, na) >= {percent} * greatest(n, na) and {room}")
    rest = store.replace("rest", rest.select(F.least("a", "set_id").alias("a"), F.greatest("a", "set_id").alias("b")).distinct())
    more = store.replace("other-links", _linked(rest, sets, percent))
    grouped = components(links.unionByName(more), store.child("all-rounds")).withColumnRenamed("node", "set_id")

    named = chosen.join(grouped, "set_id", "left").select("n", "fp1", "fp2", F.coalesce("component", "set_id").alias("component_id"))
    linked = near.join(named, ["n", "fp1", "fp2"], "left").select("doc_id", "n", "component_id")
    alone = found.where(f"not (n > 0 and alone <= n - {need})").select("doc_id", "n", F.lit(None).cast(T.LongType()).alias("component_id"))
    return linked.unionByName(alone).select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
