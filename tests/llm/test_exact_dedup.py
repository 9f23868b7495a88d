"""Exact copies against a plain grouping, and later batches against the index."""

import hashlib
import re
import uuid

import pytest

from spokes.llm.exact_dedup import DigestIndex


@pytest.fixture()
def index(spark):
    index = DigestIndex(spark, f"digests_{uuid.uuid4().hex[:8]}", buckets=4)
    yield index
    index.drop()


def _digest(text):
    return hashlib.sha256(re.sub("[ \t-\r]+", " ", text or "").encode()).hexdigest()


def test_equal_texts_form_groups(index, odd_docs):
    rows = [(r.doc_id, _digest(r.text)) for r in odd_docs.collect()]
    got = index.add(odd_docs).collect()
    assert len(got) == len(rows)
    for r in got:
        ids = [i for i, d in rows if d == r.text_sha256]
        keep = min((i for i in ids if i is not None), default=None)
        assert (r.doc_id, r.text_sha256) in rows
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(ids), r.doc_id == keep)


def test_a_later_batch_meets_the_index(spark, index):
    schema = "doc_id long, text string"
    index.add(spark.createDataFrame([(5, "old text"), (6, "second")], schema))
    again = DigestIndex(spark, index.table)
    got = {r.doc_id: r for r in again.add(spark.createDataFrame([(1, "old  text"), (2, "new"), (3, "new")], schema)).collect()}
    assert again.buckets == 4
    assert [(got[i].keep_id, got[i].kept, got[i].group_size) for i in (1, 2, 3)] == [(5, False, 1), (2, True, 2), (2, False, 2)]
    assert spark.table(index.table).count() == 3


def test_the_index_is_joined_without_a_shuffle(spark, index):
    indexed = spark.table(index.table)
    plan = indexed.hint("merge").join(indexed.selectExpr("text_sha256", "1 as x"), "text_sha256", "left_anti")
    assert "Exchange" not in plan._jdf.queryExecution().sparkPlan().toString()


def test_no_documents(index, no_docs):
    assert index.add(no_docs).count() == 0
