"""Packed rows give back every document's ids, and rows are well filled."""

import numpy as np
from tokenizers import Tokenizer

from spokes.llm import packing
from spokes.llm.queries import tokenizer


def _plain_best_fit(sizes, length):
    rows = []
    for size in sorted(sizes, reverse=True):
        room = [r for r in rows if sum(r) + size <= length]
        if room:
            max(room, key=sum).append(size)
        else:
            rows.append([size])
    return sorted(map(sorted, rows))


def test_rows_equal_a_plain_best_fit():
    rng = np.random.default_rng(1)
    for length in (1, 7, 64, 100):
        sizes = rng.integers(1, length + 1, 300)
        rows = packing.best_fit(sizes, length)
        assert sorted(i for r in rows for i in r) == list(range(300))
        assert sorted(sum(sizes[r]) for r in rows) == sorted(map(sum, _plain_best_fit(sizes.tolist(), length)))


def test_documents_come_back_whole(odd_docs, monkeypatch):
    docs = odd_docs.where("doc_id > 4")
    rows = packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"), 256).collect()
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    pieces = {}
    for r in rows:
        ids, places, begin = np.frombuffer(r.ids, "<u4"), np.frombuffer(r.positions, "<u4"), 0
        assert len(ids) == r.n_tokens == r.segment_ends[-1] <= 256
        for doc, start, end in zip(r.doc_ids, r.starts, r.segment_ends):
            assert places[begin:end].tolist() == list(range(end - begin))
            pieces.setdefault(doc, {})[start] = ids[begin:end].tolist()
            begin = end
    assert {d: [i for s in sorted(p) for i in p[s]] for d, p in pieces.items()} == {
        r.doc_id: library.encode(r.text).ids for r in docs.collect()}
    assert len({r.pack_id for r in rows}) == len(rows)


def test_words_that_never_repeat(spark):
    """Made-up words, each in one text only, are encoded as the library does."""
    rng = np.random.default_rng(2)
    texts = [" ".join("".join(map(chr, rng.integers(97, 123, n))) for n in rng.integers(1, 30, 400)) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    got = {}
    packed = packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"), 20_000).collect()
    for row in packed:
        ids, ends = np.frombuffer(row.ids, "<u4"), [0, *row.segment_ends]
        got |= {doc: ids[start:end].tolist() for doc, start, end in zip(row.doc_ids, ends, ends[1:])}
    assert got == {i: library.encode(t).ids for i, t in enumerate(texts)}


def test_odd_rows(odd_docs, no_docs):
    packed = packing.pack_documents(odd_docs, tokenizer("byte_bpe_50k.json")).collect()
    assert {d for r in packed for d in r.doc_ids} == {None, *range(3, 12), 2}
    assert packing.pack_documents(no_docs, tokenizer("byte_bpe_50k.json")).count() == 0
