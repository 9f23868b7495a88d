"""Token counts by rank-synchronous merging of ragged arrays.

A text is cut into pre-tokens (a word with its leading space, a run of digits,
a run of signs, white space). The distinct pre-tokens of a batch lie in one
flat array of symbols. In every step each of them applies its own lowest-ranked
pair, all at once; what is left when no pair has a rank are its tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.llm.vocabulary import Vocabulary, read_vocabulary

#: How byte-level vocabularies cut a text before merging.
PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Pre-tokens remembered by a task, and characters cut at a time: bounds on memory only.
REMEMBERED, CHARS_AT_ONCE = 400_000, 1_000_000
NO_RANK = np.iinfo(np.int32).max


class RaggedMerger:
    """Merges many short symbol sequences at once."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        ids = vocabulary.tokens
        self.width = len(vocabulary.texts)
        keys = np.array([ids[a] * self.width + ids[b] for a, b in vocabulary.merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in vocabulary.merges], np.int32)
        self.byte_ids = np.array([ids[s] for s in (vocabulary.symbols(bytes([b])) for b in range(256))], np.int32)

    def pair_ranks(self, symbols: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The rank of each symbol with its right neighbour; none at a sequence's last symbol."""
        keys = symbols[:-1].astype(np.int64) * self.width + symbols[1:]
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        ranks = np.append(np.where(self.keys[at] == keys, self.ranks[at], NO_RANK), NO_RANK)
        ranks[last] = NO_RANK
        return ranks

    def tokens(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Each non-empty word's number of tokens, and all their ids in the words' order."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        counts, owner = np.zeros(len(words), np.int64), np.arange(len(words))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(sizes):
            starts = np.cumsum(sizes) - sizes
            ranks = self.pair_ranks(symbols, starts + sizes - 1)
            lowest = np.minimum.reduceat(ranks, starts)
            going = lowest != NO_RANK
            spread = np.repeat(going, sizes)
            if not going.all():
                counts[owner[~going]] = sizes[~going]
                done.append((np.repeat(owner[~going], sizes[~going]), symbols[~spread]))
                symbols, ranks, sizes = symbols[spread], ranks[spread], sizes[going]
                owner, lowest = owner[going], lowest[going]
                if not len(sizes):
                    break
            hits = np.flatnonzero((ranks == np.repeat(lowest, sizes)) & (ranks != NO_RANK))
            # Of a run of overlapping hits (a a a), every other one merges, from the left.
            first = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) != 1, np.arange(len(hits)), 0))
            hits = hits[(np.arange(len(hits)) - first) % 2 == 0]
            symbols[hits] = self.merged[ranks[hits]]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            sizes = np.add.reduceat(keep, np.cumsum(sizes) - sizes, dtype=np.int64)
            symbols = symbols[keep]
        owners = np.concatenate([o for o, _ in done]) if done else np.zeros(0, np.int64)
        ids = np.concatenate([s for _, s in done]) if done else np.zeros(0, np.int32)
        return counts, ids[np.argsort(owners, kind="stable")]


def added_pattern(vocabulary: Vocabulary) -> re.Pattern | None:
    """Finds the vocabulary's special strings, which a text may spell out."""
    longest_first = sorted(vocabulary.added, key=len, reverse=True)
    return re.compile("|".join(map(re.escape, longest_first))) if longest_first else None


class Counter:
    """Counts texts' tokens, remembering the pre-tokens it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.merger, self.added = RaggedMerger(vocabulary), added_pattern(vocabulary)
        self.known: dict[str, int] = {}

    def learn(self, texts: Iterable[list[str]]) -> None:
        new = list(set().union(*texts).difference(self.known))
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, list(set().union(*texts))
        if new:
            counts, _ = self.merger.tokens([w.encode() for w in new])
            self.known.update(zip(new, counts.tolist()))

    def counts(self, texts: Iterable[str]) -> Iterator[int]:
        for group in chunks(texts):
            special = [len(self.added.findall(t)) if self.added else 0 for t in group]
            cut = [[w for part in self.added.split(t) for w in PRE_TOKENS.findall(part)] if n
                   else PRE_TOKENS.findall(t) for t, n in zip(group, special)]
            self.learn(cut)
            yield from (n + sum(map(self.known.__getitem__, words)) for n, words in zip(special, cut))


def chunks(texts: Iterable[str]) -> Iterator[list[str]]:
    """Groups of whole texts with about ``CHARS_AT_ONCE`` characters each."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= CHARS_AT_ONCE:
            yield group
            group, size = [], 0
    if group:
        yield group


_COUNTERS: dict[str, Counter] = {}


def token_count(text: Column, tokenizer: str) -> Column:
    """The number of tokens of ``text``; null counts as empty, which has none.

    ``tokenizer`` is the path of a byte-level ``tokenizer.json``. It is read
    here once and sent to the tasks. Special strings inside a text count as one
    token each; none is added around it.
    """
    vocabulary = read_vocabulary(tokenizer)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if vocabulary.key not in _COUNTERS:
            _COUNTERS[vocabulary.key] = Counter(vocabulary)
        for batch in batches:
            yield pd.Series(_COUNTERS[vocabulary.key].counts(batch), dtype="int64")

    return count(F.coalesce(text, F.lit("")))


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every document.

    Null and empty texts have no tokens. Repeated rows are counted each, and
    further columns are ignored.
    """
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_count(F.col("text"), tokenizer).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
