"""Document quality by gradient-boosted trees over document statistics.

Trees grow on histograms of binned statistics and are stored as flat arrays:
complete binary trees whose node ``i`` has the children ``2i + 1`` and
``2i + 2``. Scoring a batch steps all its documents down all trees at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS, DEPTH, TREES, RATE, LEAST_WEIGHT, SHRINK = 64, 5, 80, 0.15, 5.0, 1.0
#: Labelled rows that the classifier is fitted on: the first by a hash of their id.
SAMPLE_ROWS = 20_000
#: The score from which a document is accepted.
ACCEPT = 0.7

_KINDS = np.zeros((256, 7))
for _i, _members in enumerate([range(65, 91), range(97, 123), range(48, 58), b" \t\r\x0b\x0c", b"\n", b".,;:!?'\"()-"]):
    _KINDS[list(_members), _i] = 1
_KINDS[[b for b in range(33, 127) if not _KINDS[b].any()], 6] = 1


def statistics(text: str) -> list[float]:
    """Shares of character kinds, lengths and repetition of one whole text."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    counts = np.bincount(raw, minlength=256)
    size, chance = max(len(raw), 1), counts[counts > 0] / max(len(raw), 1)
    words, lines = text.split(), [x for x in text.split("\n") if x.strip()]
    n, distinct, n_lines = max(len(words), 1), len(set(words)), max(len(lines), 1)
    return [*(counts @ _KINDS / size), counts[128:].sum() / size, -float(chance @ np.log2(chance)) if len(raw) else 0.0,
            np.log1p(len(raw)), np.log1p(len(words)), sum(map(len, words)) / n, distinct / n, distinct / n ** 0.8,
            max(map(len, words), default=0), len(set(lines)) / n_lines, len(words) / n_lines,
            sum(x.rstrip()[-1] in ".!?\"" for x in lines) / n_lines, sum(w.isupper() for w in words) / n,
            sum(w.isalpha() for w in words) / n, sum(len(w) <= 3 for w in words) / n]


@dataclass
class BoostedTrees:
    """A fitted classifier: per tree and node a statistic, a limit and a value."""

    base: float
    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of ``x``."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += value[node - (2 ** DEPTH - 1)]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray) -> BoostedTrees:
    """Fit trees to the logistic loss; without both labels the score is constant."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    base, inner = float(np.log(share / (1 - share))), 2 ** DEPTH - 1
    feature, limit = np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf)
    value = np.zeros((TREES, inner + 1))
    if len(np.unique(y)) < 2:
        return BoostedTrees(base, feature, limit, value)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in x.T]
    bins = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T)], 1)
    offsets, columns = bins + np.arange(x.shape[1]) * BINS, x.shape[1]
    total = np.full(len(y), base)
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        slope, weight, node = y - chance, chance * (1 - chance), np.zeros(len(y), np.int64)
        for depth in range(DEPTH):
            first, nodes = 2 ** depth - 1, 2 ** depth
            cell = ((node - first)[:, None] * columns * BINS + offsets).ravel()
            slopes, weights = (np.bincount(cell, np.repeat(v, columns), nodes * columns * BINS)
                               .reshape(nodes, columns, BINS).cumsum(2) for v in (slope, weight))
            rest, heavy = slopes[:, :, -1:] - slopes, weights[:, :, -1:] - weights
            gain = slopes ** 2 / (weights + SHRINK) + rest ** 2 / (heavy + SHRINK) - slopes[:, :, -1:] ** 2 / (weights[:, :, -1:] + SHRINK)
            gain[(weights < LEAST_WEIGHT) | (heavy < LEAST_WEIGHT)] = 0
            best = gain.reshape(nodes, -1).argmax(1)
            for i, at in enumerate(best):
                column, cut = divmod(int(at), BINS)
                if gain[i, column, cut] > 1e-6 and cut < len(edges[column]):
                    feature[tree, first + i], limit[tree, first + i] = column, edges[column][cut]
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[tree, node]] > limit[tree, node])
        leaf = node - inner
        value[tree] = RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, weight, inner + 1) + SHRINK)
        total += value[tree, leaf]
    return BoostedTrees(base, feature, limit, value)


def text_statistics(text: Column) -> Column:
    """``statistics`` of a text as an array of doubles."""
    @F.pandas_udf("array<double>")
    def compute(batch: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in batch], dtype=object)
    return compute(F.coalesce(text, F.lit("")))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> BoostedTrees:
    """Fit the classifier to labelled documents (``labels``: ``doc_id``, ``quality`` 0 or 1).

    At most ``sample_rows`` labels are used, chosen by a hash of the id. Null
    ids and labels are left out.
    """
    sample = (labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .select("quality", text_statistics(F.col("text")).alias("x")).limit(2 * sample_rows).toPandas())
    width = len(statistics(""))
    return fit(np.array(rows["x"].tolist(), float).reshape(-1, width), rows["quality"].to_numpy(float))


def quality_score(text: Column, model: BoostedTrees) -> Column:
    """The chance that a text is good; null counts as empty, which is scored like any text."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.score(np.array([statistics(t) for t in batch], float).reshape(len(batch), -1)))
    return score(F.coalesce(text, F.lit("")))


def score_documents(docs: DataFrame, model: BoostedTrees, accept: float = ACCEPT) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from ``accept`` on) of every row of ``docs``."""
    return docs.select("doc_id", quality_score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= accept).cast("int"))
