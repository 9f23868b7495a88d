"""Token ids of documents packed into rows of fixed length for training.

Documents longer than a row are split without loss; the pieces are packed best
fit, longest first: each goes into the fullest row that still has room, found
by a descent through a segment tree over the rows' free space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.llm.token_counts import PRE_TOKENS
from spokes.llm.vocabulary import Vocabulary, read_vocabulary, token_bytes

ROW_TOKENS = 2048
#: Tokens packed together: a bound on a task's memory.
TOKENS_AT_ONCE = 8_000_000
SCHEMA = ("pack_id long, n_tokens int, doc_ids array<long>, starts array<long>, segment_ends array<int>, "
          "ids binary, positions binary")


class FreeSpace:
    """A segment tree that finds the row with the least free space that still fits a piece.

    Leaf ``s`` counts the rows with ``s`` free tokens; inner nodes hold sums.
    """

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def _change(self, space: int, by: int) -> None:
        node = space + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, row: int, space: int) -> None:
        self.rows[space].append(row)
        self._change(space, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the tightest row with at least ``size`` free tokens, and its space."""
        node = size + self.leaves
        while not self.count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        space = node - self.leaves
        self._change(space, -1)
        return self.rows[space].pop(), space


def best_fit(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Rows of piece numbers, each row at most ``length`` long, longest pieces placed first."""
    free, rows = FreeSpace(length), []
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        row, space = free.take(size) or (len(rows), length)
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        free.put(row, space - size)
    return rows


def pack(docs: list[tuple[int | None, np.ndarray]], length: int) -> Iterator[tuple]:
    """Packed rows of documents given as id and token ids; see ``pack_documents``."""
    pieces = [(doc, start, ids[start:start + length]) for doc, ids in docs for start in range(0, len(ids), length)]
    for row in best_fit(np.array([len(p[2]) for p in pieces], np.int64), length):
        chosen = [pieces[i] for i in row]
        sizes = [len(ids) for _, _, ids in chosen]
        yield (sum(sizes), [doc for doc, _, _ in chosen], [start for _, start, _ in chosen], np.cumsum(sizes).tolist(),
               np.concatenate([ids for _, _, ids in chosen]).astype("<u4").tobytes(),
               np.concatenate([np.arange(n) for n in sizes]).astype("<u4").tobytes())


_ENCODERS: dict[str, tiktoken.Encoding] = {}


def _encoder(vocabulary: Vocabulary) -> tiktoken.Encoding:
    """The task's encoder, made once per worker; a special string spelt out in a text is ordinary text."""
    if vocabulary.key not in _ENCODERS:
        _ENCODERS[vocabulary.key] = tiktoken.Encoding(
            "bytes", pat_str=PRE_TOKENS.pattern, mergeable_ranks=token_bytes(vocabulary), special_tokens={})
    return _ENCODERS[vocabulary.key]


def pack_documents(docs: DataFrame, tokenizer: str, length: int = ROW_TOKENS) -> DataFrame:
    """Every document's token ids in rows of at most ``length``.

    Each row has a ``pack_id``, its ``n_tokens``, the packed pieces' ``doc_ids``
    and ``starts`` (place of the piece's first token in its document), the
    cumulative ``segment_ends``, the ``ids`` and the ``positions``, which begin
    at 0 in each piece; the last two are little-endian unsigned 32-bit integers.
    Each task packs its own documents, so nothing is shuffled. Null and empty
    texts have no tokens and appear in no row; repeated rows are packed each;
    further columns are ignored.
    """
    vocabulary = read_vocabulary(tokenizer)
    names = [field.split()[0] for field in SCHEMA.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, tokens, number = [], 0, TaskContext.get().partitionId() << 33

        def rows() -> pd.DataFrame:
            nonlocal number
            packed = [(number + i, *row) for i, row in enumerate(pack(waiting, length))]
            number += len(packed)
            return pd.DataFrame(packed, columns=names)

        for batch in batches:
            ids = [None if pd.isna(i) else int(i) for i in batch["doc_id"]]
            for doc, text in zip(ids, batch["text"]):
                coded = _encoder(vocabulary).encode_to_numpy(text, disallowed_special=())
                waiting.append((doc, coded))
                tokens += len(coded)
                if tokens >= TOKENS_AT_ONCE:
                    yield rows()
                    waiting, tokens = [], 0
        if waiting:
            yield rows()

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(run, SCHEMA)
