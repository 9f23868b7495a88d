"""Benchmark passages inside documents, found by SimHash fingerprints.

A document is read through windows as long as a benchmark item, laid where they
share a shingle with it. Each window gets a 64-bit SimHash. Cut into one block
more than the radius, two fingerprints within the radius agree in at least one
block. The index of the items is keyed by block and by shared shingle, so a
window meets only items that hold its shingle at its place. The weighted shingles
of each pair then decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.llm.text import NEAR, broadcast_if_small, shingles
from spokes.session import staged

#: Bits in which the fingerprints of a window and its item may differ. At a
#: similarity of 0.75 about 11 of 64 do, with a standard deviation of 3.
RADIUS = 23
#: Most rows of shingles or blocks of the benchmark that are sent to every task.
BROADCAST_ROWS = 1_000_000


def simhash(hashes: Column) -> Column:
    """64 bits, each set where most of the hashes have it set; a repeated hash counts again."""
    def bit(fingerprint: Column, b: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, b).cast("int"))
        return fingerprint.bitwiseOR(F.when(2 * ones > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), b))
                                     .otherwise(F.lit(0).cast("long")))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), bit)


def blocks(fingerprint: Column, radius: int) -> Column:
    """The fingerprint cut into ``radius + 1`` runs of bits."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    return F.array(*(F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << (high - low)) - 1))
                     for low, high in zip(edges, edges[1:])))


def counted(values: Column) -> Column:
    """Each distinct value with its number of occurrences, by falling value."""
    def runs(ordered: Column) -> Column:
        firsts = F.filter(F.transform(ordered, lambda v, i: F.when(~v.eqNullSafe(F.get(ordered, i - 1)), i)), lambda i: i.isNotNull())
        return F.transform(F.array(firsts), lambda begins: F.transform(begins, lambda begin, i: F.struct(
            F.get(ordered, begin).alias("value"), (F.coalesce(F.get(begins, i + 1), F.size(ordered)) - begin).alias("times"))))[0]

    # One-element arrays bind what is computed once to a variable.
    return F.transform(F.array(F.sort_array(values, asc=False)), runs)[0]


def similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two ``counted`` arrays, each value weighted by how often it occurs.

    Sorted together, a value of both stands beside itself, so the work grows
    with the length and not with its square.
    """
    def common(merged: Column) -> Column:
        return F.aggregate(F.transform(merged, lambda x, i: F.when(
            x["value"] == F.get(merged, i - 1)["value"], F.least(x["times"], F.get(merged, i - 1)["times"])).otherwise(0)),
            F.lit(0), lambda n, x: n + x)

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0), lambda n, x: n + x["times"])

    both = F.transform(F.array(F.sort_array(F.concat(a, b))), common)[0]
    return F.transform(F.array(both), lambda n: n / (total(a) + total(b) - n))[0]


def anchor(length: Column, offset: Column, shingle: Column) -> Column:
    """Key of a shingle at its place in items of one length."""
    return F.xxhash64(length, offset, shingle)


def windows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Item-sized windows of the documents that hold a shingle of some item.

    A shared run of shingles gives one window, laid so that the run stands
    where it stands in the item, and cut at the document's ends. ``anchor`` is
    the key of the run's first shingle.
    """
    marks = items.select("length", F.posexplode("passage").alias("offset", "shingle"), "passage").select(
        "length", "offset", "shingle", F.get("passage", F.col("offset") - 1).alias("before")).distinct()
    placed = docs.select("doc_id", shingles(F.col("text")).alias("passage")).select(
        "doc_id", "passage", F.posexplode("passage").alias("place", "shingle"))
    start = F.col("place") - F.col("offset")
    end = F.least(start + F.col("length"), F.size("passage"))
    run_begins = ~F.get("passage", F.col("place") - 1).eqNullSafe(F.col("before")) | F.col("before").isNull()
    found = placed.join(broadcast_if_small(marks, BROADCAST_ROWS), "shingle").where(run_begins)
    # Windows cut at the document's beginning share their start, but not their end.
    return found.select(
        "doc_id", "length", F.greatest(start, F.lit(0)).alias("start"), end.alias("end"),
        anchor(F.col("length"), F.col("offset"), F.col("shingle")).alias("anchor"),
        F.slice("passage", F.greatest(start, F.lit(0)) + 1, end - F.greatest(start, F.lit(0))).alias("window"),
    ).dropDuplicates(["doc_id", "start", "end", "anchor"]).drop("end")


def find_passages(docs: DataFrame, benchmark: DataFrame, least: float = NEAR, radius: int = RADIUS) -> DataFrame:
    """Every benchmark item that stands in a document, whole or nearly so.

    Returns ``doc_id``, ``item_id``, ``first_word`` (from 0), ``n_shingles`` of
    the window and ``similarity``, one row per document and item: the most
    similar window. Case and white space don't count. Null or empty texts on
    either side match nothing, repeated rows count once, further columns are
    ignored, and items of fewer than five words match only such documents.
    """
    items = staged(benchmark.select("item_id", shingles(F.col("text")).alias("passage"))
                   .where(F.size("passage") > 0).distinct()
                   .withColumns({"length": F.size("passage"), "item_print": simhash(F.col("passage")),
                                 "item_counts": counted(F.col("passage")), "item": F.monotonically_increasing_id()}), "benchmark")
    # Only numbers of fixed width go into the index; passages are fetched for the pairs that are left.
    index = items.select("item", "item_print", F.posexplode(blocks(F.col("item_print"), radius)).alias("block", "value"), "length", "passage").select(
        "item", "item_print", "block", "value", "length", F.posexplode("passage").alias("offset", "shingle")).select(
        "item", "item_print", "block", "value", anchor(F.col("length"), F.col("offset"), F.col("shingle")).alias("anchor"))
    prints = windows(docs, items).withColumn("print", simhash(F.col("window")))
    window_blocks = prints.withColumn("blocks", blocks(F.col("print"), radius)).select(
        "*", F.posexplode("blocks").alias("block", "value"))
    first_equal = F.array_position(F.zip_with("blocks", blocks(F.col("item_print"), radius), lambda a, b: a == b), True) - 1
    near = window_blocks.join(broadcast_if_small(index, BROADCAST_ROWS), ["anchor", "block", "value"]).where(
        (F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= radius) & (first_equal == F.col("block")))
    checked = near.select("doc_id", "start", "window", "item").join(items.select("item", "item_id", "item_counts"), "item").withColumn(
        "similarity", similarity(counted(F.col("window")), F.col("item_counts"))).where(F.col("similarity") >= least)
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back"), F.size("window").alias("n_shingles")))
    return checked.groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id", "item_id", (-F.col("best.back")).alias("first_word"), "best.n_shingles", "best.similarity")
