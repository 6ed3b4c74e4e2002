"""Invented near copies, and their groups by a comparison of all pairs."""

from __future__ import annotations

import random
import re


def brute_force(rows, size, percent):
    """(id, shingles, smallest id reachable) of every row, from a comparison of all pairs."""
    sets = []
    for doc_id, text in rows:
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                parent[root(i)] = root(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[root(i)] = min(doc_id, least.get(root(i), doc_id))
    return sorted(((d, len(s), least.get(root(i))) for i, ((d, _), s) in enumerate(zip(rows, sets))), key=str)


def made_up_rows():
    """Invented word sequences: near copies of differing strength, chains, exact copies, odd texts."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    passage = rng.choices(words, k=20)
    rows, next_id = [], 100
    for _ in range(40):
        base = rng.choices(words, k=rng.choice([5, 9, 30, 80, 200]))
        for _ in range(rng.choice([1, 1, 2, 6, 25])):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 20)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            if rng.random() < 0.3:
                copy[len(copy) // 2:len(copy) // 2] = passage
            rows.append((next_id, " ".join(copy)))
            next_id += 1
    chain = rng.choices(words, k=60)
    for k in range(8):
        rows.append((next_id + k, " ".join(chain[k * 3:] + [f"x{i}" for i in range(k * 3)])))
    rows += [(1, None), (2, ""), (3, " \n\t"), (4, "one two"), (5, "ONE\u000btwo "), (6, "one two three"), (7, "é É"), (8, "é é")]
    rows += [(9, "word " * 30_000), (10, "Word " * 9), (None, rows[3][1]), (rows[4][0], rows[4][1]), (rows[5][0], "another text under a used id")]
    rng.shuffle(rows)
    return rows
