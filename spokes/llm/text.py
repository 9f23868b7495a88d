"""Words and shingles of texts as Spark expressions, batches of texts, and joins with small tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The characters that part words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[ \x09-\x0D]+"
#: Words in a shingle, and the similarity from which texts count as near copies.
SHINGLE_WORDS, NEAR = 5, 0.75
#: Bytes of text that a task works on at a time: a bound on memory only.
BYTES_AT_ONCE = 1_000_000


def words(text: Column) -> Column:
    """The words of a text in lower case; none for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SPACES), "")


def shingles(text: Column) -> Column:
    """A 64-bit hash of every run of five words, in order and with repeats.

    Fewer words make one shingle; a text without words has none.
    """
    hashed = F.transform(words(text), lambda word: F.xxhash64(word))

    def runs(h: Column) -> Column:
        firsts = F.slice(h, 1, F.greatest(F.size(h) - (SHINGLE_WORDS - 1), F.lit(1)))
        return F.transform(firsts, lambda first, i: F.xxhash64(
            first, *(F.get(h, i + k) for k in range(1, SHINGLE_WORDS))))

    # The one-element array binds the hashed words to a variable, so that they are computed once.
    return F.transform(F.array(hashed), runs)[0]


def broadcast_if_small(table: DataFrame, most_rows: int) -> DataFrame:
    """Mark a table for broadcast when it has at most ``most_rows`` rows.

    Above that it is returned as it is, and Spark joins by shuffling.
    """
    return F.broadcast(table) if len(table.select(F.lit(1)).head(most_rows + 1)) <= most_rows else table


def row_groups(batches: Iterable[pa.RecordBatch], column: str = "text", most_bytes: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices with about ``most_bytes`` bytes of ``column`` each."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, done + most_bytes)))
            yield batch.slice(start, end - start)
            start = end
