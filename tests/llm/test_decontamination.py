"""Benchmark passages against a search through every window."""

import random
from collections import Counter

from pyspark.sql import functions as F

from spokes.llm.decontamination import counted, find_passages, similarity, windows
from spokes.llm.text import shingles

WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "i", "o", "u", "ar", "en", "il")]


def _shingles(words):
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def _similarity(a, b):
    both = sum((a & b).values())
    return both / (sum(a.values()) + sum(b.values()) - both)


def _best(text, item):
    words, size = text.lower().split(), len(item.lower().split())
    wanted = _shingles(item.lower().split())
    return max((_similarity(_shingles(words[i:i + size]), wanted) for i in range(max(1, len(words) - size + 1)) if words), default=0)


def test_planted_passages_are_found(spark):
    rng = random.Random(1)
    prose = lambda n: [rng.choice(WORDS) for _ in range(n)]
    items = [prose(n) for n in (20, 20, 35, 50, 7)]
    docs = [prose(200) for _ in range(20)]
    for i, item in enumerate(items):
        docs.append(prose(30 * i) + item + prose(40))
        changed = item.copy()
        changed[-1] = "other"
        docs.append(prose(10) + [w.upper() for w in changed] + prose(5))
        docs.append(prose(10) + item[: len(item) // 2] + prose(30))
    docs.append(items[2] + prose(3) + items[3] + items[2])
    texts = [" \n".join(d) for d in docs]
    found = {(r.doc_id, r.item_id): r.similarity for r in find_passages(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")).collect()}
    best = {(d, i): _best(t, " ".join(item)) for d, t in enumerate(texts) for i, item in enumerate(items)}
    assert found == {k: v for k, v in best.items() if v >= 0.75} and len(found) == 11


def test_similarity_counts_repeats(spark):
    rng = random.Random(4)
    rows = [([rng.randrange(k) for _ in range(rng.randint(1, 60))], [rng.randrange(k) for _ in range(rng.randint(1, 60))])
            for k in (1, 3, 20, 500) for _ in range(25)]
    for r in spark.createDataFrame(rows, "a array<long>, b array<long>").select(
            "a", "b", similarity(counted(F.col("a")), counted(F.col("b"))).alias("got")).collect():
        assert r.got == _similarity(Counter(r.a), Counter(r.b))


def test_items_of_one_template(spark):
    """Items of one length that begin alike, a text full of repeats, and documents that hold one of them each."""
    rng = random.Random(5)
    prose = lambda n: [rng.choice(WORDS) for _ in range(n)]
    opening = prose(8)
    items = [opening + prose(32) for _ in range(30)] + [prose(6) * 5]
    texts = [" ".join(prose(20) + item + prose(20)) for item in items]
    found = find_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                          spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.first_word, r.similarity) for r in found.collect()) == [(i, i, 20, 1.0) for i in range(31)]


def test_windows_cut_at_the_beginning_stay_apart(spark):
    """An item opens the document, and its first words stand later in another item of its length."""
    rng = random.Random(3)
    prose = lambda n: [rng.choice(WORDS) for _ in range(n)]
    item = prose(30)
    passages = lambda *texts: spark.createDataFrame([(" ".join(t),) for t in texts], "text string").select(shingles(F.col("text")).alias("passage"))
    found = windows(spark.createDataFrame([(1, " ".join(item + prose(50)))], "doc_id long, text string"),
                    passages(item, prose(10) + item[:20]).withColumn("length", F.size("passage")))
    assert sorted((r.start, len(r.window)) for r in found.collect()) == [(0, 16), (0, 26)]


def test_odd_rows(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, None), (2, ""), (3, "WORD"), (4, "same text here."), (4, "same text here."), (None, "no id")],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_passages(odd_docs, items).collect()}
    assert found == {(3, 3), (5, 4), (6, 4), (7, 4), (None, None)}
    assert find_passages(no_docs, items).count() == 0
    assert find_passages(odd_docs, items.limit(0)).count() == 0
