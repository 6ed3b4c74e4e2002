"""Benchmark items in made-up documents: verbatim, with other values, and look-alikes that must stay."""

from __future__ import annotations

from channelmix.llm.decontamination import find_items

ITEMS = [
    (1, "A train leaves the old station and travels 120 km in 2 hours, then Maria waits 2 hours before it returns. How fast was it?"),
    (2, "Which planet has the largest ring system that can be seen with a small telescope from the ground at night?"),
    (3, "Name the smallest prime"), (4, "Why"), (5, None), (6, ""),
]
DOCS = [
    (10, f"Some words before. {ITEMS[0][1]} And after.", [1]),
    (11, "Intro: A train leaves the old station and travels 75.5 miles in 3 hours, then Peter waits 3 hours before it returns. How fast was it?", [1]),
    # The two equal times of the item meet two different ones: another question.
    (12, "A train leaves the old station and travels 75 km in 3 hours, then Peter waits 9 hours before it returns to.", []),
    (13, "which planet has the LARGEST ring system, that can be seen with a small telescope from the ground", [2]),
    (14, "The largest ring system was seen with a telescope. " * 3, []),
    (15, "They asked to name the smallest prime once more.", [3]),
    (16, None, []), (17, "", []), (18, "Why " * 30_000, []), (19, "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16 17", []),
    (20, "word " * 50_000 + ITEMS[1][1], [2]), (21, f"{ITEMS[0][1]} {ITEMS[1][1]}", [1, 2]), (21, f"{ITEMS[0][1]} {ITEMS[1][1]}", []),
]


def test_items_are_found_with_other_values_but_not_in_look_alikes(spark):
    docs = spark.createDataFrame([(i, t, i) for i, t, _ in DOCS], "doc_id long, text string, item_id long").repartition(3)
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in ITEMS], "item_id long, text string, doc_id string")
    rows = find_items(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in rows) == [(i, x) for i, _, want in DOCS for x in want]
    whole = next(r for r in rows if (r.doc_id, r.item_id) == (10, 1))
    assert (whole.first_word, whole.last_word) == (3, 26) or whole.windows >= 6


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, ITEMS[0][1])], "doc_id long, item_id long, text string")
    assert find_items(none, some).collect() == find_items(some, none).collect() == []


def found(spark, items, texts):
    """For each text, the items found in it, both counted from 0."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = find_items(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    return [sorted(r.item_id for r in rows if r.doc_id == i) for i in range(len(texts))]


def test_exact_copies_of_items_rich_in_values_short_or_without_spaces(spark):
    items = [
        "What is 17 * 23 + 4?", "In 1815 Napoleon Bonaparte met Wellington and Blucher near Waterloo, Belgium.", "Who wrote Hamlet?",
        "水为什么在零度时结冰？", "ทำไมท้องฟ้าจึงเป็นสีฟ้า", "12 + 30 = ?",
    ]
    assert found(spark, items, [f"Some words before. {item} And more after it." for item in items]) == [[i] for i in range(len(items))]
    assert found(spark, items, ["他说水为什么在零度时结冰呢", "What is 18 * 29 + 5?", "Nobody knows who wrote Hamlet and why."]) == [[3], [], []]


def test_items_with_other_names_letter_case_or_an_inserted_word(spark):
    items = [
        "Tom has 5 apples. Tom buys 3 more. How many apples does Tom have?",
        "Which river flows through Paris, Rouen and Le Havre before it meets the sea?",
        "A farmer wants to fence a square field and will need to know how long the whole fence must be",
    ]
    assert found(spark, items, [
        "Anna has 7 apples. Anna buys 4 more. How many apples does Anna have?",
        "Will has 7 apples. Will buys 4 more. How many apples does Will have?",
        "Mary Ann has 7 apples. Mary Ann buys 4 more. How many apples does Mary Ann have?",
        items[1].lower(), items[1].upper(),
        items[2].replace("field and", "field today and"),
        "Anna has 7 apples. Peter buys 4 more. How many apples does Carl have?",
    ]) == [[0], [0], [0], [1], [1], [2], []]
