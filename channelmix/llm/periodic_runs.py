"""Periodic runs: stretches of a text that repeat the same few words over and over.

Only words whose five-word windows come again in the same text can belong to a run of at
least five words more than its period. An enhanced suffix array is built over those words.
Where two suffixes share exactly d words and start d words apart, a word sequence of length
d stands twice in a row and what follows differs: a branching tandem repeat. Every LCP
interval is split where its shared length is reached; for each suffix of the smaller side
the inverse suffix array tells whether the suffix d words before or after it lies on the
other side. Rotating a repeat to the left as far as the text agrees gives the whole run.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from channelmix.llm.shingles import mix, ngram_hashes, places_in, text_chunks, word_hashes, word_spans

#: A run has so many words at least, and repeats its period so many times.
LEAST_WORDS = 6
LEAST_REPEATS = 4
#: Suffixes looked at together when intervals are tested.
BLOCK = 1 << 20


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array and its inverse, by sorting on prefixes of doubled length.

    The last symbol must occur once. Only suffixes that still tie are sorted again.
    """
    size = len(symbols)
    order = np.argsort(symbols, kind="stable")
    tied, key, width = np.arange(size), symbols[order], 1
    rank = np.empty(size, np.int64)
    while True:
        new = np.concatenate([[True], key[1:] != key[:-1]])
        first = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        rank[order[tied]] = first
        alone = new & np.concatenate([new[1:], [True]])
        tied, first = tied[~alone], first[~alone]
        if not len(tied):
            return order, rank
        at = order[tied]
        key = first * size + rank[at + width]
        turn = np.argsort(key, kind="stable")
        order[tied], key = at[turn], key[turn]
        width *= 2


def shared_lengths(symbols: np.ndarray, order: np.ndarray, rank: np.ndarray) -> array:
    """How many symbols each suffix in order shares with the one before it; -1 for the first."""
    text, before = array("q", symbols.tobytes()), array("q", order.tobytes())
    out, shared = array("q", [-1]) * len(text), 0
    for i, place in enumerate(array("q", rank.tobytes())):
        if not place:
            shared = 0
            continue
        j = before[place - 1]
        while text[i + shared] == text[j + shared]:
            shared += 1
        out[place] = shared
        shared = max(0, shared - 1)
    return out


def _sides(shared: array) -> tuple[np.ndarray, np.ndarray]:
    """For each place, where the suffixes before it and after it that share as much begin and end.

    Before a place only suffixes count that share more with one another, so every pair of
    suffixes is split at exactly one place.
    """
    size = len(shared)
    begin, end = array("q", [0]) * size, array("q", [size]) * size
    open_places = [0]
    for place in range(1, size):
        length = shared[place]
        while shared[open_places[-1]] > length:
            end[open_places.pop()] = place
        begin[place] = open_places[-1]
        open_places.append(place)
    return np.frombuffer(begin, np.int64), np.frombuffer(end, np.int64)


def tandem_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every branching tandem repeat; the last symbol must occur once."""
    order, rank = suffix_array(symbols)
    shared = shared_lengths(symbols, order, rank)
    begin, end = _sides(shared)
    length = np.frombuffer(shared, np.int64)
    places = np.flatnonzero(length > 0)
    left, right = places - begin[places], end[places] - places
    smaller = np.where(left <= right, begin[places], places)
    other, other_end = np.where(left <= right, places, begin[places]), np.where(left <= right, end[places], places)
    sizes = np.minimum(left, right)
    total = np.concatenate([[0], np.cumsum(sizes)])
    starts, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    a = 0
    while a < len(places):
        b = max(a + 1, int(np.searchsorted(total, total[a] + BLOCK, side="right")) - 1)
        node = np.repeat(np.arange(a, b), sizes[a:b])
        suffix = order[smaller[node] + np.arange(len(node)) - (total[node] - total[a])]
        period = length[places[node]]
        for partner in (suffix + period, suffix - period):
            inside = (partner >= 0) & (partner < len(symbols))
            at = rank[np.where(inside, partner, 0)]
            hit = inside & (at >= other[node]) & (at < other_end[node])
            starts.append(np.minimum(suffix, partner)[hit])
            periods.append(period[hit])
        a = b
    return np.concatenate(starts), np.concatenate(periods)


def runs(symbols: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all long runs, by start, then period; the last symbol must occur once."""
    starts, periods = tandem_repeats(symbols)
    text = symbols.tolist()
    ends = starts + 2 * periods
    by_end = np.lexsort((periods, ends))
    out, known_end, known = [], -1, []
    for start, period, end in zip(starts[by_end].tolist(), periods[by_end].tolist(), ends[by_end].tolist(), strict=True):
        if end != known_end:
            known_end, known = end, []
        # Inside a run with a shorter period this repeat only repeats that run.
        if any(start >= first for first in known):
            continue
        while start and text[start - 1] == text[start - 1 + period]:
            start -= 1
        known.append(start)
        if end - start >= max(LEAST_WORDS, LEAST_REPEATS * period):
            out.append((start, end - start, period))
    return sorted(out, key=lambda run: (run[0], run[2]))


def _repeated_windows(grams: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which window hashes occur more than once in their text. A hash of another window may rarely count too."""
    keys = grams ^ mix(text.astype(np.uint64))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    return places_in(twice, keys) >= 0


def text_runs(texts: pa.Array) -> Iterator[tuple[int, list[tuple[int, int, int]], bytes]]:
    """Row, runs and the text without its repetitions, for every text of an Arrow array."""
    window = LEAST_WORDS - 1
    for first, data, rows in text_chunks(texts):
        start, end, of_row = word_spans(data, rows)
        count = np.diff(of_row)
        text = np.repeat(np.arange(len(count)), count)
        grams = ngram_hashes(word_hashes(data, start, end), window)
        whole = text[:len(grams)] == text[window - 1:] if len(grams) else np.zeros(0, bool)
        again = np.zeros(len(start) + 1, np.int64)
        at = np.flatnonzero(whole)
        at = at[_repeated_windows(grams[at], text[at])]
        again[at] += 1
        np.subtract.at(again, at + window, 1)
        inside = np.cumsum(again)[:-1] > 0
        # Stretches of such words, each followed by a symbol of its own. Stretches of two texts may touch.
        words = np.flatnonzero(inside)
        found: dict[int, list[tuple[int, int, int]]] = {}
        if len(words):
            raw = data.tobytes()
            numbers: dict[bytes, int] = {}
            symbols = np.array([numbers.setdefault(raw[a:b], len(numbers)) for a, b in zip(start[words].tolist(), end[words].tolist(), strict=True)], np.int64)
            cuts = np.flatnonzero((np.diff(words) > 1) | (np.diff(text[words]) > 0)) + 1
            cuts = np.append(cuts, len(words))
            marked = np.insert(symbols, cuts, len(numbers) + np.arange(len(cuts)))
            place = np.insert(words, cuts, -1)
            for begin, length, period in runs(marked):
                word = int(place[begin])
                row = int(text[word])
                found.setdefault(row, []).append((word - int(of_row[row]), length, period))
        for row in range(len(count)):
            kept = data[rows[row]:rows[row + 1]].tobytes().split()
            if row in found:
                drop = np.zeros(len(kept), bool)
                for begin, length, period in found[row]:
                    drop[begin + period:begin + length] = True
                kept = [w for w, gone in zip(kept, drop.tolist(), strict=True) if not gone]
            yield first + row, found.get(row, []), b" ".join(kept)


def find_runs(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Every periodic run of every whole text, and the text with each run cut to one period.

    Words are runs without ASCII white space and count as equal only when they are identical.
    A run is a longest stretch in which words one period apart are equal, with its smallest
    period; it has at least LEAST_WORDS words and LEAST_REPEATS periods. Runs may overlap.

    Returns one row per input row: id_col, runs (start, length and period in words, by start,
    then period) and collapsed, the words that no run holds after its first period, joined by
    one space. A null or blank text has no runs and an empty collapsed text. Rows that repeat
    an id are separate; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in batches:
            found, texts = [], []
            for _, each, text in text_runs(batch.column(1)):
                found.append([{"start": s, "length": n, "period": p} for s, n, p in each])
                texts.append(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, kind), pa.array(texts, pa.binary()).cast(pa.string())], names=[id_col, "runs", "collapsed"]
            )

    ids = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {ids}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
