"""Find benchmark items in documents, also with other numbers, names or units in them.

Words become template tokens: numbers, units after a number and names turn into typed
placeholders. Windows of template tokens are hash-joined between documents and items.
Each text is compared in two forms, with names as they stand (in any case) and with runs
of names as placeholders. Windows in line with each other must then agree on what each
placeholder value was replaced by.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmix.llm.shingles import PUNCTUATION, mix, ngram_hashes, number_points, text_chunks, word_hashes, word_spans

#: Most and fewest tokens of a window. Between them a window has half of an item's tokens, so that one inserted word leaves both halves.
WINDOW = 8
LEAST_WINDOW = 6
#: Items of fewer words are compared without placeholders, and only with what stands between punctuation marks: short phrases are common inside sentences.
LEAST_WORDS = 4
#: Tokens of an item that matched windows must cover; shorter items need fewer, but never less than a window.
LEAST_COVERED = 13
#: Windows whose alignments differ by so many tokens still add up, as after inserted or left-out words.
DRIFT = 8
#: Size of the table that rules out most windows of documents before the join.
TABLE_BITS = 24

UNITS = """mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers
mg g kg t lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons ml l liter liters litre litres gallon gallons
s sec min h hr second seconds minute minutes hour hours day days week weeks month months year years
dollar dollars cent cents euro euros usd eur gbp percent degrees celsius fahrenheit mph kmh watt watts volts hz khz mhz ghz kb mb gb tb""".split()

_NUMBER, _NAME, _UNIT = np.uint64(1), np.uint64(2), np.uint64(3)
#: Marks after which a capital letter need not mean a name.
_STOPS = np.isin(np.arange(256), np.frombuffer(b".!?:;\n\"()[]|", np.uint8))
#: Code points of scripts written without spaces: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = ((0xE00, 0xEFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x3007), (0x3040, 0x30FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))
#: Spaces, dashes and single quotes, then marks that end or enclose a phrase.
_GAPS = ((0x2000, 0x201B), (0x3000, 0x3000))
_MARKS = ((0x201C, 0x205E), (0x3001, 0x3004), (0x3008, 0x303F), (0xFF01, 0xFF0F), (0xFF1A, 0xFF20), (0xFF3B, 0xFF40), (0xFF5B, 0xFF65))


def _is(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def _within(points: np.ndarray, ranges: tuple[tuple[int, int], ...]) -> np.ndarray:
    return np.any([(points >= a) & (points <= b) for a, b in ranges], axis=0)


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    start, end, _ = word_spans(data, np.array([0, len(data)]))
    return np.sort(word_hashes(data, start, end))


def _in_sorted(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(hashes), bool)
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def _by_character(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text with ASCII marks in place of wide punctuation, and the edges of every character that is a word of its own."""
    lead = np.flatnonzero(data >= 0xE0)
    if not len(lead):
        return data, lead
    a, b, c, d = (data[np.minimum(lead + k, len(data) - 1)].astype(np.int64) & 63 for k in range(4))
    wide = data[lead] >= 0xF0
    points = np.where(wide, (a & 7) << 18 | b << 12 | c << 6 | d, (a & 15) << 12 | b << 6 | c)
    data = data.copy()
    for ranges, mark in ((_GAPS, " "), (_MARKS, ".")):
        at = lead[_within(points, ranges)]
        for k in range(3):
            data[at + k] = ord(mark)
    alone = _within(points, _UNSPACED)
    return data, np.concatenate([lead[alone], lead[alone] + 3 + wide[alone]])


@dataclass
class Words:
    """The words of a text batch."""

    hashes: np.ndarray
    of_row: np.ndarray  #: each row's first word, one more at the end
    number: np.ndarray
    unit: np.ndarray
    capital: np.ndarray  #: written like a name
    opens: np.ndarray  #: first of a text or after a mark that ends or encloses a phrase
    joined: np.ndarray  #: only one byte apart from the word before

    @classmethod
    def read(cls, data: np.ndarray, rows: np.ndarray, units: np.ndarray) -> Words:
        data, edges = _by_character(data)
        start, end, _ = word_spans(data, np.union1d(rows, edges), PUNCTUATION, number_points(data))
        of_row = np.searchsorted(start, rows)
        hashes = word_hashes(data, start, end)
        if not len(hashes):
            none = np.zeros(0, bool)
            return cls(hashes, of_row, none, none, none, none, none)
        heads = np.zeros(len(hashes), bool)
        heads[of_row[:-1][np.diff(of_row) > 0]] = True
        number = _is(data[start], "0", "9")
        unit = np.concatenate([[False], number[:-1]]) & ~heads & _in_sorted(units, hashes)
        stops = np.cumsum(_STOPS[data])
        opens = heads | np.concatenate([[True], stops[start[1:]] > stops[end[:-1] - 1]])
        second = np.minimum(start + 1, len(data) - 1)
        capital = _is(data[start], "A", "Z") & (end - start > 1) & ~_is(data[second], "A", "Z")
        joined = ~opens & np.concatenate([[False], start[1:] - end[:-1] == 1])
        return cls(hashes, of_row, number, unit, capital, opens, joined)

    def names(self, common: np.ndarray, by_place: bool) -> np.ndarray:
        """Capitalised words that no item uses as a common word; by_place adds those that their text also has inside a sentence."""
        at = np.flatnonzero(self.capital)
        found = ~_in_sorted(common, self.hashes[at])
        if by_place:
            text = np.searchsorted(self.of_row, at, side="right").astype(np.uint64)
            keys = mix(self.hashes[at] + text)
            found |= np.isin(keys, keys[~self.opens[at]])
        out = np.zeros(len(self.hashes), bool)
        out[at[found]] = True
        return out


def _size(count: np.ndarray) -> np.ndarray:
    """Tokens of each window of an item with so many tokens."""
    return np.where(count < LEAST_WINDOW, count, np.clip(count // 2, LEAST_WINDOW, WINDOW))


def _common_words(benchmark: DataFrame) -> np.ndarray:
    """Sorted hashes of the words that items have in lower case, or capitalised only where a sentence starts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = _unit_hashes()
        for batch in batches:
            for _, data, rows in text_chunks(batch.column(0)):
                words = Words.read(data, rows, units)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.hashes.view(np.int64)), pa.array(~words.capital), pa.array(words.capital & ~words.opens)], names=["w", "lower", "inside"]
                )

    found = benchmark.mapInArrow(run, "w long, lower boolean, inside boolean").groupBy("w").agg(F.max("lower").alias("lower"), F.max("inside").alias("inside"))
    return np.sort(found.where("lower or not inside").select("w").toArrow().column(0).to_numpy().view(np.uint64))


def _windows(forms: dict[int, list[int]], common: np.ndarray, table: np.ndarray | None, prefix: str):
    """Rows (id, form, position, window hash, placeholder values, first and last word, tokens), one for each window.

    Form 0 has names as they stand, forms 1 and 2 have placeholders for them, by the two
    rules of Words.names. forms gives the window sizes of each. Without a table the texts
    are items, and each is cut into windows of its own size only.
    """
    names = [f"{prefix}_{n}" for n in ("id", "form", "at", "h", "slots", "first", "last", "tokens")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = _unit_hashes()
        for batch in batches:
            for first, data, rows in text_chunks(batch.column(1)):
                words = Words.read(data, rows, units)
                if not len(words.hashes):
                    continue
                for form, sizes in forms.items():
                    name = words.names(common, form == 2) if form else np.zeros(len(words.hashes), bool)
                    # A run of names is one token.
                    begin = np.flatnonzero(~(name & words.joined & np.concatenate([[False], name[:-1]])))
                    last = np.append(begin[1:], len(name)) - 1
                    value = np.add.reduceat(words.hashes, begin)
                    slot = (name | words.number | words.unit)[begin]
                    token = np.where(name[begin], _NAME, np.where(words.number[begin], _NUMBER, np.where(words.unit[begin], _UNIT, value)))
                    of_row = np.searchsorted(begin, words.of_row)
                    count = np.diff(of_row)
                    text = np.repeat(np.arange(len(count)), count)
                    place = np.arange(len(begin)) - of_row[:-1][text]
                    slots = np.concatenate([[0], np.cumsum(slot)])
                    named = np.bincount(text, name[begin], len(count)) > 0
                    values = value[slot].view(np.int64)
                    closes = np.append(words.opens, True)[last + 1]
                    for size in sizes:
                        if len(token) < size:
                            continue
                        at = np.arange(len(token) - size + 1)
                        counts = slots[at + size] - slots[at]
                        # Placeholders alone say too little, so where they prevail the words themselves count.
                        real = 2 * counts > size if size >= LEAST_WORDS else np.ones(len(at), bool)
                        hashes = ngram_hashes(token, size)
                        if real.any():
                            hashes = np.where(real, ngram_hashes(value, size), hashes)
                        hashes = mix(hashes + np.uint64(size + 16 * (form > 0)))
                        fits = place[at] + size <= count[text[at]]
                        if table is None:
                            fits &= _size(count)[text[at]] == size
                            if form:
                                fits &= named[text[at]]
                        else:
                            fits &= table[hashes >> np.uint64(64 - TABLE_BITS)]
                            if size < LEAST_WORDS:
                                fits &= words.opens[begin[at]] & closes[at + size - 1]
                        at = at[fits]
                        if not len(at):
                            continue
                        counts = counts[at]
                        total = np.cumsum(counts)
                        inner = np.arange(total[-1]) + np.repeat(slots[at] - total + counts, counts)
                        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], total]), pa.int32()), pa.array(values[inner]))
                        before = words.of_row[:-1][text[at]]
                        ints = (place[at], begin[at] - before, last[at + size - 1] - before, count[text[at]])
                        where, start, end, tokens = (pa.array(x.astype(np.int32)) for x in ints)
                        ids = batch.column(0).take(pa.array(first + text[at]))
                        kind = pa.array(np.full(len(at), form, np.int32))
                        yield pa.RecordBatch.from_arrays([ids, kind, where, pa.array(hashes[at].view(np.int64)), lists, start, end, tokens], names=names)

    return run, "{0}_id {1}, {0}_form int, {0}_at int, {0}_h long, {0}_slots array<long>, {0}_first int, {0}_last int, {0}_tokens int".format(prefix, "{}")


def _consistent(swaps: str) -> str:
    return f"size({swaps}) = size(array_distinct({swaps}.old))"


def find_items(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Pairs of documents and the benchmark items that they contain.

    Returns, once for each pair, doc_id, item_id, windows (matched windows of the best
    alignment), first_word and last_word (the words of the document that it spans).
    An item matches when its windows that stand in the document at about one alignment
    cover enough of it and one placeholder value of the item always meets the same value in
    the document. Items under LEAST_WORDS words must stand between punctuation marks, word
    for word. A character of a script without spaces counts as a word. Null and empty texts
    match nothing. Repeated ids are treated as one document or item. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    doc_type, item_type = (d.schema[c].dataType.simpleString() for d, c in ((docs, id_col), (benchmark, item_col)))
    common = _common_words(benchmark.select(item_text_col))
    sizes = list(range(1, WINDOW + 1))
    cut, schema = _windows({0: sizes, 2: sizes[LEAST_WORDS - 1:]}, common, None, "item")
    items = benchmark.select(item_col, item_text_col).mapInArrow(cut, schema.format(item_type))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, used = np.zeros(1 << TABLE_BITS, bool), set()
        for batch in batches:
            table[batch.column(0).to_numpy().view(np.uint64) >> np.uint64(64 - TABLE_BITS)] = True
            # Sizes of windows with names as placeholders count from 16.
            used.update((_size(batch.column(1).to_numpy()) + 16 * (batch.column(2).to_numpy() > 0)).tolist())
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(table).tobytes()], pa.binary()), pa.array([sorted(used)], pa.list_(pa.int32()))], names=["bits", "sizes"])

    marks = items.select("item_h", "item_tokens", "item_form").coalesce(8).mapInArrow(mark, "bits binary, sizes array<int>").collect()
    table = np.zeros(1 << TABLE_BITS, bool)
    for row in marks:
        table |= np.unpackbits(np.frombuffer(row.bits, np.uint8)).astype(bool)
    used = sorted({s for row in marks for s in row.sizes})
    plain, named = [s for s in used if s < 16], [s - 16 for s in used if s > 16]
    shared = spark.sparkContext.broadcast((table, common))
    schema = _windows({}, common, None, "doc")[1]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, common = shared.value
        return _windows({0: plain, 1: named, 2: named} if named else {0: plain}, common, table, "doc")[0](batches)

    found = docs.select(id_col, text_col).mapInArrow(scan, schema.format(doc_type))
    together = found.join(items, F.col("doc_h") == F.col("item_h")).withColumn("shift", F.col("doc_at") - F.col("item_at"))
    swaps = F.transform(F.arrays_zip("item_slots", "doc_slots"), lambda s: F.struct(s["item_slots"].alias("old"), s["doc_slots"].alias("new")))
    lines = together.groupBy("doc_id", "item_id", "doc_form", "item_tokens", "shift").agg(
        F.array_distinct(F.flatten(F.collect_set(swaps))).alias("swaps"), F.collect_set("item_at").alias("at"),
        F.min("doc_first").alias("first_word"), F.max("doc_last").alias("last_word"), F.min(F.col("doc_first") - F.col("item_first")).alias("offset"),
    ).withColumn("clash", F.expr(f"not {_consistent('swaps')}"))

    def ranges(*steps: int) -> Column:
        return F.array_distinct(F.array(*(F.floor((F.col("offset") + (k + s) * DRIFT) / (2 * DRIFT)) * 2 + k for k in (0, 1) for s in steps)))

    # Alignments up to DRIFT apart share at least one of two overlapping ranges; one that clashes is seen in all ranges of its neighbours.
    place = F.explode(F.when(F.col("clash"), ranges(-1, 0, 1)).otherwise(ranges(0))).alias("range")
    line = F.struct((-F.size("at")).alias("order"), "clash", "doc_form", "item_tokens", "shift", "swaps", "at", "first_word", "last_word").alias("line")
    near = lines.select("doc_id", "item_id", place, line).groupBy("doc_id", "item_id", "range").agg(F.array_sort(F.collect_list("line")).alias("lines"))
    # Where the longest alignment clashes, the text asks something else, even if a part of it doesn't clash.
    near = near.where("not lines[0].clash").withColumn("form", F.explode(F.array(F.lit(0), F.lit(1), F.lit(2))))
    near = near.withColumn("lines", F.expr("filter(lines, x -> x.doc_form = form and not x.clash)")).where("size(lines) > 0")
    # The longest alignment of a form leads; the others add to it where they replace values alike.
    merged = near.withColumn("all", F.expr(f"""aggregate(slice(lines, 2, size(lines)), get(lines, 0), (a, b) -> if(
        {_consistent("array_union(a.swaps, b.swaps)")},
        named_struct('order', a.order, 'clash', a.clash, 'doc_form', a.doc_form, 'item_tokens', a.item_tokens, 'shift', a.shift,
            'swaps', array_union(a.swaps, b.swaps), 'at', array_union(a.at, b.at),
            'first_word', least(a.first_word, b.first_word), 'last_word', greatest(a.last_word, b.last_word)), a))"""))
    tokens = "all.item_tokens"
    size = f"if({tokens} < {LEAST_WINDOW}, {tokens}, least({WINDOW}, greatest({LEAST_WINDOW}, {tokens} div 2)))"
    covered = f"size(array_distinct(flatten(transform(all.at, x -> sequence(x, x + {size} - 1)))))"
    enough = f"{covered} >= least({tokens}, {LEAST_COVERED}, greatest({WINDOW}, {WINDOW} - 1 + ceil(({tokens} - {WINDOW} + 1) / 2)))"
    best = F.max(F.struct(F.size("all.at").alias("windows"), -F.col("all.shift"), "all.first_word", "all.last_word")).alias("best")
    matched = merged.where(enough).groupBy("doc_id", "item_id").agg(best)
    return matched.select("doc_id", "item_id", "best.windows", "best.first_word", "best.last_word")
