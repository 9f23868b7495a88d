"""Which tokens of one vocabulary stand for which tokens of another.

Both tokenizers cut the same bytes. Where tokens of both end together, a group
ends; every token of the one links to every token of the other in its group. The
distinct linked pairs get a minimal perfect hash, under which each task sums how
many documents hold a pair as one dense vector; the vectors are added up in a
tree. A second pass aligns the documents again and looks their pairs up.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokes.llm.pair_hash import PairHash, build_bucket
from spokes.llm.text import row_groups
from spokes.llm.token_counts import PRE_TOKENS
from spokes.llm.vocabulary import read_vocabulary, token_bytes
from spokes.session import staged

#: Parts of the pair table that are hashed on their own; a pair's part follows from its first token.
BUCKETS = 256
#: Most pairs looked up in one pass, which bounds what every task holds; a larger table takes several passes.
PAIRS_AT_ONCE = 8_000_000
#: Pairs a task remembers before it passes their counts on, and entries of a vector that are added up together.
REMEMBERED, VECTOR_PART = 2_000_000, 500_000
#: Bytes of packed ids that a task aligns at a time to count pairs, and to look them up: bounds on memory only.
COUNTED_BYTES, LOOKED_UP_BYTES = 500_000, 150_000
#: A group with more links than this is worked on by its distinct tokens.
CROWDED = 1000


class Tokenizers:
    """Two tokenizers and the bytes of their tokens. Their files are read here and sent to the tasks."""

    def __init__(self, byte_file: str, piece_file: str):
        vocabulary = read_vocabulary(byte_file)
        self.ranks = token_bytes(vocabulary)
        with open(piece_file, "rb") as file:
            self.piece_model = file.read()
        pieces = sentencepiece.SentencePieceProcessor(model_proto=self.piece_model)
        self.surfaces = [bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()
                         for i, piece in enumerate(map(pieces.id_to_piece, range(pieces.vocab_size())))]
        self.sizes = np.zeros(len(vocabulary.texts), np.int64), np.array([len(s) for s in self.surfaces])
        for token, i in self.ranks.items():
            self.sizes[0][i] = len(token)
        self.key = f"{byte_file}:{os.path.getmtime(byte_file)}:{piece_file}:{os.path.getmtime(piece_file)}"

    def encoders(self) -> tuple[tiktoken.Encoding, sentencepiece.SentencePieceProcessor]:
        """The task's encoders, made once per worker."""
        if self.key not in _ENCODERS:
            _ENCODERS[self.key] = (
                tiktoken.Encoding("bytes", pat_str=PRE_TOKENS.pattern, mergeable_ranks=self.ranks, special_tokens={}),
                sentencepiece.SentencePieceProcessor(model_proto=self.piece_model))
        return _ENCODERS[self.key]

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Both tokenizers' ids of a text with a space before it; none if the tokens don't spell exactly that."""
        by_bytes, by_pieces = self.encoders()
        if text:
            source = f" {text}"
            ids, pieces = by_bytes.encode_to_numpy(source, disallowed_special=()).astype(np.int32), by_pieces.encode(text)
            spelled = source.encode()
            # Tokens made of a text's own bytes can only differ from it in length.
            if self.sizes[0][ids].sum() == len(spelled) and b"".join(map(self.surfaces.__getitem__, pieces)) == spelled:
                return ids, np.array(pieces, np.int32)
        return np.zeros(0, np.int32), np.zeros(0, np.int32)


_ENCODERS: dict[str, tuple[tiktoken.Encoding, sentencepiece.SentencePieceProcessor]] = {}


@lru_cache(maxsize=1)
def _marked_ids(count: int) -> list[str]:
    """The text of every id followed by each of the three marks."""
    return [f"{i}{mark}" for mark in ",|;" for i in range(count)]


class Alignment:
    """The aligned tokens of some documents, one after the other."""

    def __init__(self, a_ids: list[np.ndarray], b_ids: list[np.ndarray], sizes: tuple[np.ndarray, np.ndarray]):
        self.a, self.b = np.concatenate(a_ids).astype(np.int64), np.concatenate(b_ids).astype(np.int64)
        self.vocabulary, self.width = len(sizes[0]), len(sizes[1])
        self.n_a, self.n_b = np.array([len(x) for x in a_ids]), np.array([len(x) for x in b_ids])
        ends = np.cumsum(sizes[0][self.a]), np.cumsum(sizes[1][self.b])
        common = np.intersect1d(*ends, assume_unique=True)
        self.group_a, self.group_b = (np.searchsorted(common, e) for e in ends)
        self.in_a, self.in_b = (np.bincount(g, minlength=len(common)) for g in (self.group_a, self.group_b))
        #: The group at which each document ends.
        self.group_ends = np.r_[0, self.group_a + 1][np.cumsum(self.n_a)]

    def per_document(self, values: np.ndarray, group: np.ndarray | None = None) -> np.ndarray:
        """Sums over each document's groups; of several values a group, ``group`` tells whose they are, in order."""
        ends = self.group_ends if group is None else np.searchsorted(group, self.group_ends)
        return np.diff(np.r_[0, np.cumsum(values)][ends], prepend=0)

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The group, the pair and the number of all links; a pair is one integer made of both ids."""
        def distinct(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            keys, times = np.unique(group << 32 | ids, return_counts=True)
            return keys >> 32, keys & 0xFFFFFFFF, times

        a, b = (self.group_a, self.a, None), (self.group_b, self.b, None)
        if (self.in_a * self.in_b).max(initial=0) > CROWDED:
            a, b = distinct(*a[:2]), distinct(*b[:2])
        in_b = np.bincount(b[0], minlength=len(self.in_b))
        runs = in_b[a[0]]
        first = (np.cumsum(in_b) - in_b)[a[0]]
        from_a = np.repeat(np.arange(len(runs)), runs)
        at = np.arange(len(from_a)) + np.repeat(first - np.cumsum(runs) + runs, runs)
        times = np.ones(len(at), np.int64) if a[2] is None else a[2][from_a] * b[2][at]
        return a[0][from_a], a[1][from_a] * self.width + b[1][at], times

    def texts(self) -> list[str]:
        """Each document's groups: ``a1,a2|b1;a3|b2,b3``, ids in order."""
        step = max(self.vocabulary, self.width)
        marks = _marked_ids(step)
        codes = np.empty(len(self.a) + len(self.b), np.int64)
        last_a, last_b = (np.diff(g, append=-1) != 0 for g in (self.group_a, self.group_b))
        codes[np.arange(len(self.a)) + (np.cumsum(self.in_b) - self.in_b)[self.group_a]] = self.a + step * last_a
        codes[np.arange(len(self.b)) + np.cumsum(self.in_a)[self.group_b]] = self.b + 2 * step * last_b
        ends = np.cumsum(self.n_a + self.n_b).tolist()
        codes = codes.tolist()
        return ["".join(map(marks.__getitem__, codes[start:end])).removesuffix(";") for start, end in zip([0, *ends], ends)]


def id_types(sizes: tuple[np.ndarray, np.ndarray]) -> list[np.dtype]:
    """The smallest integers that hold the ids of each vocabulary."""
    return [np.min_scalar_type(len(s)) for s in sizes]


def aligned(batches: Iterator[pa.RecordBatch], sizes: tuple[np.ndarray, np.ndarray], most_bytes: int) -> Iterator[tuple[pa.RecordBatch, Alignment]]:
    """Rows with packed ids ``a`` and ``b``, about ``most_bytes`` of ``a`` at a time, with their alignment."""
    for rows in row_groups(batches, "a", most_bytes):
        yield rows, Alignment(*([np.frombuffer(x, kind) for x in rows[side].to_pylist()] for side, kind in zip("ab", id_types(sizes))), sizes)


def documents_with_pairs(tokens: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """How many documents hold each linked ``pair``, summed within every task."""
    sizes = tokenizers.sizes
    width = len(sizes[1])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(keys // width % BUCKETS, pa.int32()), pa.array(keys), pa.array(counts)], ["bucket", "pair", "docs"])

        for _, alignment in aligned(batches, sizes, COUNTED_BYTES):
            group, pairs, _ = alignment.links()
            document, count = np.searchsorted(alignment.group_ends, group, "right"), len(alignment.n_a)
            held = np.sort(pairs * count + document)
            pairs = held[np.r_[True, held[1:] != held[:-1]][:len(held)]] // count
            first = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]][:len(pairs)])
            new, times = pairs[first], np.diff(first, append=len(pairs))
            keys, at = np.unique(np.concatenate((keys, new)), return_inverse=True)
            summed = np.zeros(len(keys), np.int64)
            np.add.at(summed, at, np.concatenate((counts, times)))
            counts = summed
            if len(keys) > REMEMBERED:
                yield rows()
                keys, counts = keys[:0], counts[:0]
        yield rows()

    return tokens.select("a", "b").mapInArrow(count, "bucket int, pair long, docs long")


def hash_pairs(partial: DataFrame) -> DataFrame:
    """The minimal perfect hash of each bucket's distinct pairs."""
    def build(rows: pa.Table) -> pa.Table:
        sizes, words, keys = build_bucket(rows["pair"].to_numpy())
        return pa.table({"bucket": rows["bucket"][:1], "n": pa.array([len(keys)], pa.int64()), "sizes": pa.array([sizes], pa.list_(pa.int32())),
                         "words": [words.tobytes()], "pairs": [keys.tobytes()]})

    return partial.select("bucket", "pair").distinct().groupBy("bucket").applyInArrow(
        build, "bucket int, n long, sizes array<int>, words binary, pairs binary")


def summed_counts(partial: DataFrame, hashed, size: int) -> np.ndarray:
    """The number of documents at each slot: a vector from every task, added up part by part."""
    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for rows in batches:
            slots = hashed.value.slots(rows["pair"].to_numpy(), rows["bucket"].to_numpy())
            np.add.at(total, slots[slots >= 0], rows["docs"].to_numpy()[slots >= 0])
        for part, start in enumerate(range(0, size, VECTOR_PART)):
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "counts": [total[start:start + VECTOR_PART].tobytes()]})

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.int64) for x in rows["counts"])
        return pa.table({"part": rows["part"][:1], "counts": [total.tobytes()]})

    schema = "part int, counts binary"
    # Tasks' vectors meet in small companies first, so that no task adds up all of them.
    company = F.floor(F.sqrt(F.spark_partition_id())).cast("int")
    once = partial.mapInArrow(vectors, schema).withColumn("company", company).groupBy("company", "part").applyInArrow(
        add, schema)
    rows = sorted(once.groupBy("part").applyInArrow(add, schema).collect())
    return np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(row.counts, np.int64) for row in rows)])


def passes(hashes: DataFrame) -> list[list[int]]:
    """The buckets of each pass over the documents."""
    rounds, held = [[]], 0
    for row in hashes.select("bucket", "n").orderBy("bucket").collect():
        if held and held + row.n > PAIRS_AT_ONCE:
            rounds.append([])
            held = 0
        rounds[-1].append(row.bucket)
        held += row.n
    return rounds


def align_documents(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """How every document's tokens of two vocabularies stand for each other.

    ``byte_file`` is a byte-level ``tokenizer.json`` (a), which sees each text
    with a space before it; ``piece_file`` is a piece ``.model`` (b), which adds
    that space itself. Special strings inside texts are plain text. The columns:
    ``doc_id``; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``n_best``, the
    links whose pair is in as many documents as the best pair of its ``a``;
    ``count_sum``, the documents with the pair summed over all links; and
    ``groups``, the ids as ``a1,a2|b1;a3|b2``. A text that is null or empty, or
    that the tokens don't spell exactly, has no tokens: zeros and no groups.
    Repeated rows count as documents each; further columns are ignored.
    """
    spark, tokenizers = docs.sparkSession, Tokenizers(byte_file, piece_file)
    sizes, width = tokenizers.sizes, len(tokenizers.sizes[1])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_groups(batches):
            ids = [tokenizers.encode(text) for text in rows["text"].to_pylist()]
            zeros = pa.array(np.zeros(len(ids), np.int64))
            yield pa.RecordBatch.from_arrays([rows["doc_id"], *(pa.array([x.astype(kind).tobytes() for x in side], pa.binary()) for side, kind in zip(zip(*ids), id_types(sizes))), zeros, zeros],
                                             ["doc_id", "a", "b", "n_best", "count_sum"])

    key = docs.schema["doc_id"]
    coded = T.StructType([key, *T.StructType.fromDDL("a binary, b binary, n_best long, count_sum long")])
    tokens = staged(docs.select("doc_id", "text").mapInArrow(encode, coded), "tokens")
    partial = staged(documents_with_pairs(tokens, tokenizers), "linked-pairs")
    hashes = staged(hash_pairs(partial), "pair-hash")

    def look_up(hashed, counts, last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table, known = hashed.value, counts.value
            best = np.zeros(len(sizes[0]), np.int64)
            np.maximum.at(best, table.keys // width, known)
            for rows, alignment in aligned(batches, sizes, LOOKED_UP_BYTES):
                group, pairs, times = alignment.links()
                slots = table.slots(pairs, pairs // width % BUCKETS)
                here = slots >= 0
                group, pairs, times, found = group[here], pairs[here], times[here], known[slots[here]]
                sums = [rows[column].to_numpy() + alignment.per_document(weights, group) for column, weights in (
                    ("n_best", times * (found == best[pairs // width])), ("count_sum", times * found))]
                if last:
                    numbers = [alignment.n_a, alignment.n_b, np.diff(alignment.group_ends, prepend=0),
                               alignment.per_document(alignment.in_a * alignment.in_b), *sums]
                    columns = [rows["doc_id"], *(pa.array(n, pa.int64()) for n in numbers), pa.array(alignment.texts(), pa.string())]
                else:
                    columns = [rows["doc_id"], rows["a"], rows["b"], *map(pa.array, sums)]
                yield pa.RecordBatch.from_arrays(columns, names=(result if last else coded).names)
        return run

    result = T.StructType([key, *T.StructType.fromDDL(
        "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")])
    rounds = passes(hashes)
    for number, buckets in enumerate(rounds, 1):
        rows = hashes.where(F.col("bucket").isin(buckets)).collect()
        table = PairHash({r.bucket: (r.sizes, np.frombuffer(r.words, np.uint64), np.frombuffer(r.pairs, np.int64)) for r in rows}, BUCKETS)
        hashed = spark.sparkContext.broadcast(table)
        counts = summed_counts(partial.where(F.col("bucket").isin(buckets)), hashed, len(table.keys))
        last = number == len(rounds)
        tokens = tokens.mapInArrow(look_up(hashed, spark.sparkContext.broadcast(counts), last), result if last else coded)
        tokens = tokens if last else staged(tokens, "looked-up")
    return tokens
