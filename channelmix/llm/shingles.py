"""Word and shingle hashes of whole Arrow text batches, computed with numpy.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased. Word hashes
are differences of one running polynomial sum over the text bytes, so a batch needs a few
array passes and no loop over words. Hashes are the same in every process.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

#: Text bytes hashed at once; a longer single text is hashed alone. Hashing takes some 60 times as much memory.
CHUNK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Bytes that end a word of letters and digits; all of other scripts belong to words.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut an Arrow string array into runs of about CHUNK_BYTES.

    Yields the first row, the UTF-8 bytes and the row offsets into them. Null texts are
    empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, rows: np.ndarray, breaks: np.ndarray = _SPACE, joined: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each row the index of its first word (one more at the end).

    breaks says of each byte value whether it separates words; joined marks further bytes as parts of words.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~breaks[data]
    if joined is not None:
        inside[1:-1] |= joined
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    cuts = rows[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    starts[cuts] = True
    ends[cuts] = True
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    return start, end, np.searchsorted(start, rows)


def number_points(data: np.ndarray) -> np.ndarray:
    """Which bytes are points or commas between digits, as in 3.14."""
    digit = np.zeros(len(data) + 2, dtype=bool)
    digit[1:-1] = (data >= ord("0")) & (data <= ord("9"))
    return ((data == ord(".")) | (data == ord(","))) & digit[:-2] & digit[2:]


def span_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes spans of the text, given their starts and ends, A-Z lower-cased."""
    up, down = _power(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=total[1:])
    return lambda start, end: mix((total[end] - total[start]) * down[start])


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, A-Z lower-cased."""
    return span_hasher(data)(start, end)


def ngram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of size consecutive word hashes."""
    count = max(0, len(words) - size + 1)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + words[k:k + count]
    return mix(out)


def places_in(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Each hash's place in the sorted array of known ones, -1 where it has none."""
    out = np.full(len(hashes), -1)
    if not len(known):
        return out
    # A small table of the hashes' upper bits rules out most unknown ones at once.
    table = np.zeros(1 << 16, bool)
    table[known >> np.uint64(48)] = True
    maybe = np.flatnonzero(table[hashes >> np.uint64(48)])
    at = np.minimum(np.searchsorted(known, hashes[maybe]), len(known) - 1)
    hit = known[at] == hashes[maybe]
    out[maybe[hit]] = at[hit]
    return out


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle hashes of every text.

    A text with fewer words than size has its whole word sequence as one shingle; a text
    without words has none.
    """
    for first, data, rows in text_chunks(texts):
        start, end, of_row = word_spans(data, rows)
        words = word_hashes(data, start, end)
        grams = ngram_hashes(words, size)
        for row, (a, b) in enumerate(zip(of_row[:-1].tolist(), of_row[1:].tolist(), strict=True), first):
            if b - a >= size:
                yield row, np.unique(grams[a:b - size + 1])
            elif b > a:
                yield row, ngram_hashes(words[a:b], b - a) ^ np.uint64(b - a)
            else:
                yield row, grams[:0]
