"""Near copies by an exact Jaccard join on five-word shingles.

Two sets with a similarity of 0.75 share a token among the first quarter of
each, under every order of all tokens. The first order puts tokens that many
documents hold last, so few documents meet at a token. There each set lists a
few tokens more than that quarter; similar sets then share as many more, so long
documents that have some shingles in common by chance are told apart by counting.
Pairs that are left must share a first token under every other order as well;
only then are their sets fetched and compared.

Documents with equal sets are joined first and go on as one. Bit maps of the
sets, which bound how much two of them share, rule out most pairs that merely
have a passage in common. Where very many documents meet at one token, each is
compared with a few neighbours; since near copies link up into one component
quickly, only documents outside the largest component are then compared with
all others they can meet, in blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from spokes.llm.components import components
from spokes.llm.text import SHINGLE_WORDS, broadcast_if_small, row_groups
from spokes.session import staged

#: Two sets are linked when the shared part is at least this share, in percent, of their union.
PERCENT = 75
#: For each so many tokens of a set, its first tokens are one more, and similar sets share one more of them.
TOKENS_A_MEETING = 32
#: Tokens that a task counts at a time, the count from which a token is common, and most common tokens that are told apart.
COUNTED_AT_ONCE, COMMON, MOST_COMMON = 2_000_000, 8, 1_000_000
#: Up to this many documents at one token are all compared; of more, each with some neighbours.
COMPANY, NEIGHBOURS = 64, 4
#: The maps by which most pairs are ruled out before their sets are fetched have at least so many bits, and so many a token.
MAP_BITS, TOKEN_BITS = 1024, 4
#: Documents in a block of the comparison of the rest: outside the largest component, and all.
REST_BLOCK, MEMBER_BLOCK = 512, 512
#: Most ids that are sent to every task; beyond that the join shuffles.
BROADCAST_ROWS = 1_000_000

_BASE = 0x9E3779B97F4A7C15
#: Bytes of a text for which the powers of the base are kept once made; longer texts make their own.
USUAL_BYTES = 1 << 20
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_BYTE_CODES = np.random.default_rng(5).integers(1, 2 ** 63, 256, np.uint64)
#: Multipliers that put the tokens in further orders.
_OTHER_ORDERS = [np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)]
#: Columns with a document's first tokens under these orders.
FIRSTS = [f"first{k}" for k in range(len(_OTHER_ORDERS))]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(size, b, np.uint64)])
                 for b in (_BASE, pow(_BASE, -1, 1 << 64)))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xE7037ED1A0B428DB)
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's shingles."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), np.uint8)
    edges = np.flatnonzero(np.diff(np.r_[True, _IS_SPACE[raw], True]))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers, inverse = _powers(max(USUAL_BYTES, 1 << len(raw).bit_length()))
    sums = np.r_[np.uint64(0), np.cumsum(_BYTE_CODES[raw] * powers[:len(raw)])]
    words = _mix((sums[ends] - sums[starts]) * inverse[starts])
    size = min(SHINGLE_WORDS, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + words[i:len(words) - size + 1 + i]
    tokens = np.sort(_mix(total))
    return tokens[np.r_[True, tokens[1:] != tokens[:-1]]]


def prefix(tokens: np.ndarray, order: np.ndarray, shared: int = 1) -> np.ndarray:
    """The tokens of which a set must share ``shared`` with any similar set, given their places in an order."""
    size = len(tokens) - -(-PERCENT * len(tokens) // 100) + shared
    return tokens if size >= len(tokens) else tokens[np.argpartition(order, size - 1)[:size]]


def first_under_others(tokens: np.ndarray) -> list[np.ndarray]:
    """A set's first tokens under each further order, cut to 32 bits."""
    return [np.unique((prefix(tokens, tokens * order) >> np.uint64(32)).astype(np.uint32)) for order in _OTHER_ORDERS]


def is_near(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets are similar."""
    if not len(a) or not len(b) or 100 * min(len(a), len(b)) < PERCENT * max(len(a), len(b)):
        return False
    shared = np.intersect1d(a, b, assume_unique=True).size
    return 100 * shared >= PERCENT * (len(a) + len(b) - shared)


def by_text(docs: DataFrame, derive: Callable[[list[np.ndarray]], dict], schema: str) -> DataFrame:
    """``doc_id`` and what ``derive`` makes of the shingle sets, a few texts at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_groups(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": rows["doc_id"], **derive([shingle_set(t) for t in rows["text"].to_pylist()])})

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {schema}")


def packed(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([a.tobytes() for a in arrays], pa.binary())


def unpacked(column: pa.Array, kind: type = np.uint64) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in column.to_pylist()]


def set_profiles(docs: DataFrame) -> DataFrame:
    """The size of each text's shingle set, a digest that equal sets share, and the set's bit map."""
    def bit_map(tokens: np.ndarray) -> np.ndarray:
        bits = np.zeros(max(MAP_BITS, 1 << (TOKEN_BITS * len(tokens)).bit_length()), bool)
        bits[(tokens >> np.uint64(20)) % np.uint64(len(bits))] = True
        return np.packbits(bits)

    def derive(sets: list[np.ndarray]) -> dict:
        return {"n_shingles": pa.array(map(len, sets), pa.int64()), "set_digest": [blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                "bits": packed([bit_map(s) for s in sets])}

    return by_text(docs, derive, "n_shingles long, set_digest binary, bits binary")


def kept_pairs(pairs: DataFrame, keep: Callable[[pa.RecordBatch], np.ndarray], column: str) -> DataFrame:
    """The pairs ``a``, ``b`` that ``keep`` lets pass; ``column`` holds most of their bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_groups(batches, column):
            yield rows.select(["a", "b"]).filter(pa.array(keep(rows), pa.bool_()))

    return pairs.mapInArrow(run, "a long, b long")


def with_both(pairs: DataFrame, docs: DataFrame, *columns: str) -> DataFrame:
    """Pairs with the ``columns`` of both documents, named ``<column>_a`` and ``<column>_b``.

    A small table of pairs goes to where the first documents lie, so that only
    their rows, and the second documents', are shuffled.
    """
    def side(name: str) -> DataFrame:
        return docs.select(F.col("doc_id").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in columns))

    return side("a").join(broadcast_if_small(pairs, BROADCAST_ROWS), "a").join(side("b"), "b")


def may_be_near(rows: pa.RecordBatch) -> np.ndarray:
    """False only for sets whose bit maps differ more than similar sets can.

    Every bit of one map that the other lacks stands for a token that the other
    set lacks. Map lengths are powers of two; a longer map is folded to the shorter.
    """
    def differ_little(a: np.ndarray, b: np.ndarray, size_a: int, size_b: int) -> bool:
        width = min(len(a), len(b))
        a, b = (np.bitwise_or.reduce(bits.reshape(-1, width)) for bits in (a, b))
        shared = -(-PERCENT * (size_a + size_b) // (100 + PERCENT))
        return np.bitwise_count(a & ~b).sum() <= size_a - shared and np.bitwise_count(b & ~a).sum() <= size_b - shared

    maps = (unpacked(rows[f"bits_{side}"]) for side in "ab")
    return np.array([differ_little(*pair) for pair in zip(*maps, *(rows[f"n_shingles_{side}"].to_pylist() for side in "ab"))], bool)


def share_first_token(rows: pa.RecordBatch, name: str) -> np.ndarray:
    """Whether both documents of a pair hold a common token among their first ones."""
    firsts = (unpacked(rows[f"{name}_{side}"], np.uint32) for side in "ab")
    return np.array([np.intersect1d(a, b, assume_unique=True).size > 0 for a, b in zip(*firsts)], bool)


def similar(rows: pa.RecordBatch) -> np.ndarray:
    return np.array([is_near(a, b) for a, b in zip(*(unpacked(rows[f"tokens_{side}"]) for side in "ab"))], bool)


def frequency_levels(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The common tokens, sorted, and for each a level that rises with every doubling of its count.

    Tasks count the tokens of some thousand documents at a time and pass on those
    that several of these hold. A token's chance to be passed on grows with the
    square of the documents that hold it, so common ones stand out in large
    tables too, while few rare ones are shuffled. The levels only set the order
    of the tokens: any levels give the same links.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0

        def repeated() -> pa.RecordBatch:
            tokens, counts = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.RecordBatch.from_pydict({"token": tokens[counts > 1].view(np.int64), "docs": counts[counts > 1]})

        for rows in row_groups(batches):
            waiting += map(shingle_set, rows["text"].to_pylist())
            held += sum(map(len, waiting[-rows.num_rows:]))
            if held >= COUNTED_AT_ONCE:
                yield repeated()
                waiting, held = [], 0
        if waiting:
            yield repeated()

    common = staged(docs.select("text").mapInArrow(count, "token long, docs long").groupBy("token").agg(F.sum("docs").alias("docs"))
                    .where(F.col("docs") >= COMMON).select("token", F.ceil(F.log2("docs")).cast("int").alias("level")), "common-tokens")
    lowest, told_apart = 64, 0
    for row in common.groupBy("level").count().orderBy(F.desc("level")).collect():
        told_apart += row["count"]
        if told_apart > MOST_COMMON:
            break
        lowest = row.level
    rows = common.where(F.col("level") >= lowest).toArrow()
    tokens, levels = rows["token"].to_numpy().view(np.uint64), rows["level"].to_numpy().astype(np.uint8)
    order = np.argsort(tokens)
    return tokens[order], levels[order]


def levels_of(tokens: np.ndarray, levels: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The level of each token; 0 for those that are not common."""
    common, level = levels
    found = np.zeros(len(tokens), np.uint64)
    if len(common):
        at = np.minimum(np.searchsorted(common, tokens), len(common) - 1)
        np.copyto(found, level[at], where=common[at] == tokens)
    return found


def first_tokens(docs: DataFrame, levels: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Each document's ``size`` and its first ``tokens`` when common ones come last."""
    def derive(sets: list[np.ndarray]) -> dict:
        keys = [(levels_of(s, levels) << np.uint64(56)) | (s >> np.uint64(8)) for s in sets]
        firsts = [prefix(s, k, 1 + len(s) // TOKENS_A_MEETING).view(np.int64) if len(s) else s.view(np.int64) for s, k in zip(sets, keys)]
        starts = np.cumsum([0, *map(len, firsts)], dtype=np.int32)
        return {"size": pa.array(map(len, sets), pa.int32()), "tokens": pa.ListArray.from_arrays(starts, np.concatenate(firsts))}

    return by_text(docs, derive, "size int, tokens array<long>")


def meetings(firsts: DataFrame) -> DataFrame:
    """Every first token that several documents hold, with the documents ``before`` each of them in order of size.

    Where more than ``COMPANY`` documents meet, only the nearest ones are listed.
    """
    at_token = Window.partitionBy("token")
    in_order = at_token.orderBy("size", "doc_id")
    tokens = firsts.select("doc_id", "size", F.explode("tokens").alias("token"))
    return tokens.withColumn("company", F.count(F.lit(1)).over(at_token)).where("company > 1").select(
        "token", "doc_id", "company", "size", F.when(F.col("company") <= COMPANY, F.collect_list(F.struct("doc_id", "size")).over(in_order.rowsBetween(1 - COMPANY, -1)))
        .otherwise(F.collect_list(F.struct("doc_id", "size")).over(in_order.rowsBetween(-NEIGHBOURS, -1))).alias("before"))


def pairs_that_meet(met: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` that meet as often as similar sets of their size must.

    Neighbours at a crowded token are kept however often they meet, as not all
    their meetings are listed.
    """
    listed = met.select("doc_id", "size", (F.col("company") > COMPANY).alias("crowded"), F.explode("before").alias("other")).where(
        f"100 * other.size >= {PERCENT} * size and other.doc_id <> doc_id")
    return (listed.groupBy(F.least("doc_id", "other.doc_id").alias("a"), F.greatest("doc_id", "other.doc_id").alias("b"))
                  .agg(F.count(F.lit(1)).alias("times"), F.min("other.size").alias("smaller"), F.max("crowded").alias("crowded"))
                  .where(f"crowded or times > smaller div {TOKENS_A_MEETING}").select("a", "b"))


def candidate_sets(docs: DataFrame) -> DataFrame:
    """Each document's ``tokens``, packed, and its first ones under each further order."""
    def derive(sets: list[np.ndarray]) -> dict:
        firsts = [first_under_others(s) if len(s) else [s] * len(_OTHER_ORDERS) for s in sets]
        return {"tokens": packed(sets), **{name: packed([f[k] for f in firsts]) for k, name in enumerate(FIRSTS)}}

    return by_text(docs, derive, "tokens binary, " + ", ".join(f"{name} binary" for name in FIRSTS))


class TokenIndex:
    """Which of some sets hold a token."""

    def __init__(self, sets: list[np.ndarray]):
        self.count = len(sets)
        tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), list(map(len, sets)))
        order = np.argsort(tokens, kind="stable")
        self.tokens, self.owner = tokens[order], owner[order]

    def shared(self, own: np.ndarray) -> np.ndarray:
        """How many tokens of ``own`` each set holds."""
        low, high = np.searchsorted(self.tokens, own, "left"), np.searchsorted(self.tokens, own, "right")
        runs = high - low
        at = np.repeat(low - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
        return np.bincount(self.owner[at], minlength=self.count)


def links_between_blocks(rest: pa.Table, members: pa.Table) -> pa.Table:
    """For each document of ``rest``, one link to each other component among ``members``."""
    found = []
    if rest.num_rows and members.num_rows:
        names = {"tokens": np.uint64, **dict.fromkeys(FIRSTS, np.uint32)}
        sets = unpacked(members["tokens"])
        sizes, (whole, *firsts) = np.array(list(map(len, sets))), [TokenIndex(unpacked(members[name], kind)) for name, kind in names.items()]
        ids, groups = members["doc_id"].to_numpy(), members["component"].to_numpy()
        for doc, group, own, *own_firsts in zip(rest["doc_id"].to_pylist(), rest["component"].to_pylist(), *(unpacked(rest[name], kind) for name, kind in names.items())):
            met = groups != group
            for index, first in zip(firsts, own_firsts):
                met &= index.shared(first) > 0
            if met.any():
                shared = whole.shared(own)
                hits = np.flatnonzero(met & (100 * shared >= PERCENT * (len(own) + sizes - shared)))
                found += [(doc, ids[hits[i]]) for i in np.unique(groups[hits], return_index=True)[1]]
    a, b = zip(*found) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def linked(pairs: DataFrame, sets: DataFrame, grouped: DataFrame | None = None) -> DataFrame:
    """The components that the similar ones among ``pairs`` form, together with those already ``grouped``."""
    pairs = staged(pairs, "pairs-to-compare")
    links = staged(kept_pairs(with_both(pairs, sets, "tokens"), similar, "tokens_a"), "links")
    if grouped is not None:
        if links.isEmpty():
            return grouped
        links = links.union(grouped.select(F.col("node").alias("a"), F.col("component").alias("b")))
    return components(links)


def links_of_the_rest(meetings: DataFrame, grouped: DataFrame, sets: DataFrame) -> DataFrame | None:
    """Links that the comparison with neighbours has left open; none if nothing is open.

    ``meetings`` (``token``, ``doc_id``) are the tokens at which a document had
    more company than neighbours. Documents that can meet, directly or through
    others, form a cluster. Within it every document outside the largest
    component is compared with all documents, block by block.
    """
    joined = meetings.join(grouped, meetings["doc_id"] == grouped["node"], "left").select(
        "token", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    spans = joined.groupBy("token").agg(F.min("doc_id").alias("first"), F.min("component").alias("low"), F.max("component").alias("high"))
    open_rows = staged(joined.join(spans.where("low <> high"), "token").select("doc_id", "component", "first").distinct(), "open-tokens")
    if open_rows.isEmpty():
        return None
    clusters = components(open_rows.select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    members = open_rows.select("doc_id", "component").distinct().join(clusters.withColumnsRenamed({"component": "cluster", "node": "doc_id"}), "doc_id")
    sizes = members.groupBy("cluster", "component").agg(F.count(F.lit(1)).alias("n"))
    shape = sizes.groupBy("cluster").agg(F.max(F.struct("n", "component")).alias("largest"), F.sum("n").alias("all")).select(
        "cluster", F.col("largest.component").alias("largest"), F.ceil(F.col("all") / MEMBER_BLOCK).alias("member_blocks"),
        F.ceil((F.col("all") - F.col("largest.n")) / REST_BLOCK).alias("rest_blocks"))
    placed = staged(members.join(shape, "cluster").join(sets, "doc_id"), "clusters")

    def blocks(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    def own_block(count: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.col(count))

    columns = ["cluster", "rest_block", "member_block", "component", *sets.columns]
    rest = placed.where("component <> largest").withColumns({"rest_block": own_block("rest_blocks"), "member_block": blocks("member_blocks")})
    everyone = placed.withColumns({"member_block": own_block("member_blocks"), "rest_block": blocks("rest_blocks")})
    keys = columns[:3]
    return rest.select(columns).groupBy(keys).cogroup(everyone.select(columns).groupBy(keys)).applyInArrow(
        links_between_blocks, "a long, b long")


def link_near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Words are parted by white space, A-Z count as a-z. A text of fewer than
    five words is one shingle; null and blank texts have none and link with
    nothing. ``component_id`` is the smallest id that links lead to. Rows that
    share an id are linked as one document; a row without an id only joins
    documents with the same shingles. Further columns are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    profile = staged(set_profiles(docs), "shingle-sets")
    same = profile.where("n_shingles > 0").groupBy("set_digest").agg(F.min("doc_id").alias("first_id"))
    alike = staged(profile.join(same, "set_digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id"), "bits"), "equal-sets")
    copies = alike.where("doc_id <> first_id").select("doc_id").distinct().join(
        alike.where("doc_id = first_id").select("doc_id"), "doc_id", "left_anti")
    singles = docs.where("doc_id is not null").join(broadcast_if_small(staged(copies, "copies"), BROADCAST_ROWS), "doc_id", "left_anti")

    met = staged(meetings(first_tokens(singles, frequency_levels(docs))), "meetings")
    pairs = staged(pairs_that_meet(met), "met-pairs")
    maps = alike.where("doc_id = first_id").select("doc_id", "n_shingles", "bits")
    pairs = staged(kept_pairs(with_both(pairs, maps, "n_shingles", "bits"), may_be_near, "bits_a").distinct(), "pairs")

    wanted = staged(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).union(
        met.where(f"company > {COMPANY}").select("doc_id")).distinct(), "candidates")
    sets = staged(candidate_sets(singles.join(broadcast_if_small(wanted, BROADCAST_ROWS), "doc_id", "left_semi")), "candidate-sets")
    for name in FIRSTS:
        pairs = staged(kept_pairs(with_both(pairs, sets, name), partial(share_first_token, name=name), f"{name}_a"), "pairs-under-an-order")
    # One pair a document links most near copies; after that only pairs between two components are open.
    grouped = linked(pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"), sets)
    parts = [grouped.select(F.col("node").alias(side), F.col("component").alias(f"component_{side}")) for side in "ab"]
    still_open = pairs.join(parts[0], "a", "left").join(parts[1], "b", "left").where(
        "coalesce(component_a, a) <> coalesce(component_b, b)").select("a", "b")
    grouped = linked(still_open, sets, grouped)
    more = links_of_the_rest(met.where(f"company > {COMPANY}").select("token", "doc_id"), grouped, sets)
    if more is not None:
        grouped = components(grouped.select(F.col("node").alias("a"), F.col("component").alias("b")).union(staged(more, "further-links")))
    return alike.join(grouped, alike["first_id"] == grouped["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
