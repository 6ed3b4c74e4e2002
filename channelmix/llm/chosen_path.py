"""Near-duplicate documents by a chosen-path similarity join on minwise tokens.

A document's shingle set is sketched by its minwise tokens: for each of many hash orders
the first shingle in that order. Two sets agree in a token with a probability equal to
their Jaccard similarity. The sketch also keeps the parity of the shingles in each of many
buckets: two sets differ in at least as many shingles as buckets, which rules out most pairs
below the threshold without ever losing a link. Documents with the same shingle set are
worked on as one.

Several independent trees each send every set down to the node of one chosen token. A node
with many sets branches on: its sets go to the children of one further token, now and then
of two, so that links survive on average while unrelated sets part. In small nodes, and in
those that branching no longer makes smaller, all sets are compared by their sketches. What
looks alike is confirmed on full shingle sets.

Large groups of near copies never become all pairs. Each node's sets are first compared with
the one that has the most company in all trees, then each with the most similar one in a
slice. A node whose sets are in one component by then is finished, and elsewhere only sets of
different components are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmix.llm.components import components, sent_if_small
from channelmix.llm.shingles import mix, shingle_sets
from channelmix.sources.tables import TableStore, new_version_id

#: Minwise tokens of a sketch.
TOKENS = 64
#: Buckets whose parity a sketch keeps, a multiple of 32.
BUCKETS = 1024
#: Integers of a sketch: the tokens, the parities and the size of the set.
SKETCH = TOKENS + BUCKETS // 32 + 1
#: Share of links at the threshold that may be missed by all trees together.
MISSED = 1e-8
#: Sets up to which all sets of a node are compared with one another.
SMALL_NODE = 256
#: Sets of a random slice, in which each looks for its most similar one.
SLICE = 32
#: Branching ends after so many levels, or once a level leaves over this share of the comparisons.
LEVELS = 16
WORTHWHILE = 0.7
#: Pairs with the same second set that are worked on together.
PAIRS_OF_ONE = 256

_ORDERS = mix(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)


def _sketches(size: int):
    """The shingle count, two fingerprints and the sketch of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.zeros(batch.num_rows, np.int32)
            prints = np.zeros((2, batch.num_rows), np.uint64)
            sketches = np.zeros((batch.num_rows, SKETCH), np.uint32)
            for row, shingles in shingle_sets(batch.column(2), size):
                counts[row] = len(shingles)
                if not len(shingles):
                    continue
                prints[:, row] = shingles.sum(dtype=np.uint64), mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)
                for k in range(0, len(shingles), 1 << 14):
                    lowest = ((shingles[k:k + (1 << 14)] * _ORDERS[:, None]) >> np.uint64(32)).min(axis=1).astype(np.uint32)
                    sketches[row, :TOKENS] = np.minimum(sketches[row, :TOKENS], lowest) if k else lowest
                odd = np.bincount((shingles & np.uint64(BUCKETS - 1)).astype(np.int64), minlength=BUCKETS) & 1
                sketches[row, TOKENS:-1] = np.packbits(odd.astype(bool)).view(np.uint32)
                sketches[row, -1] = len(shingles)
            offsets = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * SKETCH)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts), *(pa.array(p.view(np.int64)) for p in prints), pa.ListArray.from_arrays(offsets, pa.array(sketches.ravel().view(np.int32)))],
                names=["doc_id", "text_key", "n", "fp1", "fp2", "sketch"],
            )

    return run


def _full_sets(size: int):
    """set_id and all shingles of the documents whose fingerprint is the expected one; equal texts of a batch once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            once = pa.array(np.sort(np.unique(batch.column(0).to_numpy(), return_index=True)[1]))
            ids, expected, texts = (batch.column(k).take(once) for k in range(3))
            found = [(ids[row].as_py(), s.tobytes()) for row, s in shingle_sets(texts, size) if int(s.sum(dtype=np.uint64).astype(np.int64)) == expected[row].as_py()]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.binary())], names=["set_id", "shingles"])

    return run


def _confirm(percent: int):
    """The pairs whose full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                left, right = (np.frombuffer(x.as_py(), np.uint64) for x in (left, right))
                both = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * both >= percent * (len(left) + len(right) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def _agreement(left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Tokens in which sketches agree, 0 where the sets can't be linked.

    The parities and sizes rule out no link; the tokens about one in a billion.
    """
    share = percent / 100
    least = math.floor(TOKENS * share - 6 * math.sqrt(TOKENS * share * (1 - share)))
    n, m = left[..., -1].astype(np.int64), right[..., -1].astype(np.int64)
    differ = np.abs(n - m)
    parities = np.zeros(differ.shape, np.uint16)
    for k in range(TOKENS, SKETCH - 1):
        parities += np.bitwise_count(left[..., k] ^ right[..., k])
    # Few pairs get past the parities; only their tokens are compared.
    possible = np.nonzero((100 + percent) * np.maximum(parities, differ) <= (100 - percent) * (n + m))
    tokens = [np.broadcast_to(side, (*differ.shape, SKETCH))[possible][:, :TOKENS] for side in (left, right)]
    same = (tokens[0] == tokens[1]).sum(axis=1)
    agree = np.zeros(differ.shape, np.int64)
    agree[possible] = np.where(same >= least, same, 0)
    return agree


def _sketch_rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().view(np.uint32).reshape(-1, SKETCH)


def _alike(percent: int):
    """The pairs (a, b) whose sketches leave room for a link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            agree = _agreement(_sketch_rows(batch.column(2)), _sketch_rows(batch.column(3)), percent)
            yield batch.select([0, 1]).filter(pa.array(agree > 0))

    return run


def _in_nodes(percent: int, nearest: bool):
    """Pairs of alike sets that lie in one node but in different components; with nearest only each set's most similar one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [np.zeros((2, 0), np.int64)]
            for sets in batch.column(0):
                ids, component = (sets.values.field(k).to_numpy() for k in range(2))
                sketches = np.asfortranarray(_sketch_rows(sets.values.field(2)))
                for k in range(0, len(ids), SLICE):
                    first = 0 if nearest else k
                    agree = _agreement(sketches[k:k + SLICE, None], sketches[None, first:], percent)
                    agree[component[k:k + SLICE, None] == component[first:]] = 0
                    if nearest:
                        a = np.flatnonzero(agree.any(axis=1))
                        b = agree[a].argmax(axis=1)
                    else:
                        a, b = np.nonzero(np.triu(agree))
                    a, b = ids[a + k], ids[b + first]
                    out.append(np.stack([np.minimum(a, b), np.maximum(a, b)]))
            a, b = np.concatenate(out, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return run


class _Join:
    """One join's written tables and steps."""

    def __init__(self, docs: DataFrame, sets: DataFrame, size: int, percent: int, store: TableStore):
        self.docs, self.sets, self.size, self.percent, self.store = docs, sets, size, percent, store

    def both(self, pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
        """Pairs with the column of both sets. A set that very many pairs have as b is copied for parts of them."""
        often = pairs.groupBy("b").agg((1 + F.floor(F.count("*") / PAIRS_OF_ONE)).alias("parts")).where("parts > 1")
        often = sent_if_small(self.store.replace("often", often))
        part = pairs.join(often, "b", "left").select("a", "b", F.expr("pmod(xxhash64(a), coalesce(parts, 1))").alias("part"))
        left = table.select(F.col("set_id").alias("a"), F.col(column).alias("left"))
        right = table.select(F.col("set_id").alias("b"), F.col(column).alias("right")).join(often, "b", "left")
        right = right.select("b", "right", F.explode(F.expr("sequence(0, coalesce(parts, 1) - 1)")).alias("part"))
        return part.join(left, "a").join(right, ["b", "part"]).select("a", "b", "left", "right")

    def confirmed(self, name: str, pairs: DataFrame) -> DataFrame:
        """The written pairs that are links on full shingle sets."""
        used = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        used = self.store.replace(f"{name}-used", self.sets.join(used, "set_id").select("text_key", "set_id", "fp1"))
        texts = self.docs.join(sent_if_small(used), "text_key").select("set_id", "fp1", "text")
        full = self.store.replace(f"{name}-full", texts.mapInArrow(_full_sets(self.size), "set_id long, shingles binary").dropDuplicates(["set_id"]))
        return self.store.replace(name, self.both(pairs, full, "shingles").mapInArrow(_confirm(self.percent), "a long, b long"))

    def mixed(self, name: str, entries: DataFrame) -> DataFrame:
        """Written entries of the nodes whose sets are in several components, with the number of their sets."""
        nodes = entries.groupBy("node").agg(F.count("*").alias("sets"), F.min("component").alias("low"), F.max("component").alias("high"))
        return self.store.replace(name, entries.join(nodes.where("low < high").select("node", "sets"), "node"))

    def leaves(self, entries: DataFrame) -> DataFrame:
        """Entries of small nodes that hold every chance of a link between components."""
        tokens = self.sets.select("set_id", F.slice("sketch", 1, TOKENS).alias("tokens"))
        entries = self.mixed("mixed", self.store.replace("labelled", entries))
        done, before = [], math.inf
        for level in range(LEVELS + 1):
            done.append(entries.where(f"sets <= {SMALL_NODE}").select("node", "set_id", "component"))
            large = entries.where(f"sets > {SMALL_NODE}")
            comparisons = large.agg(F.sum("sets")).first()[0]
            if not comparisons:
                return reduce(DataFrame.unionByName, done)
            # Unlinked sets that share most of their tokens hardly part, however often they branch.
            if level == LEVELS or comparisons > WORTHWHILE * before:
                break
            before = comparisons
            # One child, and a second one as often as keeps a link at the threshold alive on average.
            second = F.expr(f"pmod(xxhash64(node, 'again'), 1000) < {100_000 // self.percent - 1000}")
            chosen = [F.expr(f"pmod(xxhash64(node, {k}), {TOKENS})").cast("int") for k in range(2)]
            children = [F.xxhash64("node", F.lit(k), F.get("tokens", c)) for k, c in enumerate(chosen)]
            below = large.join(tokens, "set_id").select(F.explode(F.when(second, F.array(*children)).otherwise(F.array(children[0]))).alias("node"), "set_id", "component")
            entries = self.mixed(f"mixed-{level}", self.store.replace(f"below-{level}", below))
        # What is still large is cut into slices, and every two slices of a node meet.
        slices = f"cast(ceil(sets / {SMALL_NODE}) as int)"
        own = large.withColumn("slice", F.expr(f"cast(pmod(xxhash64(set_id), {slices}) as int)"))
        other = own.withColumn("other", F.explode(F.expr(f"sequence(0, {slices} - 1)")))
        done.append(other.select(F.xxhash64("node", F.least("slice", "other"), F.greatest("slice", "other")).alias("node"), "set_id", "component"))
        return reduce(DataFrame.unionByName, done)

    def grouped(self, name: str, links: DataFrame, before: DataFrame | None = None) -> DataFrame:
        """The written component of every linked set: those found before, joined by the new written links."""
        if before is not None:
            if links.isEmpty():
                return before
            links = links.unionByName(before.select(F.col("set_id").alias("a"), F.col("component").alias("b")))
        return self.store.replace(f"{name}-groups", components(links, self.store.child(name)).withColumnRenamed("node", "set_id"))

    def labelled(self, entries: DataFrame, groups: DataFrame) -> DataFrame:
        """Entries with the component that each set is in."""
        return entries.join(groups, "set_id", "left").select("node", "set_id", F.coalesce("component", "set_id").alias("component"))

    def within(self, name: str, entries: DataFrame, nearest: bool = False) -> DataFrame:
        """Alike pairs of different components in small nodes."""
        sets = entries.join(self.sets.select("set_id", "sketch"), "set_id")
        nodes = sets.groupBy("node").agg(F.collect_list(F.struct("set_id", "component", "sketch")).alias("sets")).where("size(sets) > 1")
        return self.store.replace(name, nodes.select("sets").mapInArrow(_in_nodes(self.percent, nearest), "a long, b long").distinct())


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = 4,
    percent: int = 80,
    missed: float = MISSED,
    store: TableStore | None = None,
) -> DataFrame:
    """Groups of near-duplicate documents, and the one of each group to keep.

    Words are runs without ASCII white space, A-Z lower-cased; a document's set holds its
    distinct shingles of size words, or its whole word sequence when it is shorter. Documents
    link when 100 * intersection >= percent * union. Every reported link is exact. A link at
    the threshold escapes all trees with probability missed, a stronger one far less often.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest id reachable
    over links) and kept (doc_id = component_id). A null or blank text has no shingles and
    links with nothing. A row with a null id takes part but never names a component. Rows that
    repeat an id are separate documents. Other columns are ignored. Ids must be integers.
    """
    store = store or TableStore.shared(docs.sparkSession, "_work", f"chosen-path-{new_version_id()}")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    found = store.replace("sketches", docs.mapInArrow(_sketches(size), "doc_id long, text_key long, n int, fp1 long, fp2 long, sketch array<int>"))
    same = found.where("n > 0").groupBy("n", "fp1", "fp2")
    sets = same.agg(F.count("*").alias("docs"), F.min("doc_id").alias("label"), F.min("text_key").alias("text_key"), F.first("sketch").alias("sketch"))
    sets = store.replace("sets", sets.withColumn("set_id", F.monotonically_increasing_id()))
    join = _Join(docs, sets, size, percent, store)

    trees = min(TOKENS, math.ceil(math.log(missed) / math.log(1 - percent / 100)))
    roots = F.array(*(F.xxhash64(F.lit(t), F.get("sketch", F.lit(t))) for t in range(trees)))
    entries = sets.select("set_id", F.explode(roots).alias("node"))
    nodes = entries.groupBy("node").agg(F.count("*").alias("sets")).where("sets > 1")
    entries = store.replace("roots", entries.join(nodes, "node"))
    # Copies with different changes may all link to their original, but not to one another.
    # The original has the tokens that most of them have, so it lies in the largest nodes.
    company = entries.groupBy("set_id").agg(F.sum("sets").alias("company"))
    centres = entries.join(company, "set_id").groupBy("node").agg(F.max(F.struct("company", "set_id")).alias("c"))
    entries = store.replace("entries", entries.join(centres.select("node", F.col("c.set_id").alias("centre")), "node"))

    near = entries.where("set_id <> centre").select(F.col("set_id").alias("a"), F.col("centre").alias("b")).distinct()
    near = join.both(store.replace("centres", near), sets, "sketch").mapInArrow(_alike(percent), "a long, b long")
    groups = join.grouped("first", join.confirmed("centre-links", store.replace("alike-centres", near)))
    entries = entries.where("sets > 2")
    # Groups without a clear centre: random slices of each node, in which every set meets its most similar one.
    part = F.expr(f"pmod(xxhash64(set_id, node), cast(ceil(sets / {SLICE}) as bigint))")
    slices = join.labelled(entries.select(F.xxhash64("node", part).alias("node"), "set_id"), groups)
    groups = join.grouped("second", join.confirmed("nearest-links", join.within("nearest", slices, nearest=True)), groups)
    rest = join.leaves(join.labelled(entries.select("node", "set_id"), groups))
    groups = join.grouped("last", join.confirmed("other-links", join.within("alike", rest)), groups)

    named = sets.select("set_id", "n", "fp1", "fp2", "docs", "label").join(groups, "set_id", "left").where("component is not null or docs > 1")
    named = store.replace("named", named.withColumn("component", F.coalesce("component", "set_id")))
    least = named.groupBy("component").agg(F.min("label").alias("component_id"))
    labels = store.replace("labels", named.join(least, "component").select("n", "fp1", "fp2", "component_id"))
    out = found.select("doc_id", "n", "fp1", "fp2").join(sent_if_small(labels), ["n", "fp1", "fp2"], "left")
    out = out.select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")) & F.col("doc_id").isNotNull())
