"""Token alignment compared with a plain search through all documents."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from spokes.llm import token_alignment
from spokes.llm.pair_hash import PairHash, build_bucket
from spokes.llm.token_alignment import Tokenizers
from spokes.llm.vocabulary import byte_symbols

BYTES, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
NAMES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]


def groups_of(texts):
    """Each text's groups of ids, from both libraries' tokens."""
    a = Tokenizer.from_file(BYTES)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
    for text in texts:
        if not text:
            yield []
            continue
        ids_a, ids_b = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)
        spelled_a = [bytes(byte_of[s] for s in a.id_to_token(i)) for i in ids_a]
        spelled_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not b"".join(spelled_a) == b"".join(spelled_b) == f" {text}".encode():
            yield []
            continue
        found, end_b, at = [([], [])], 0, 0
        end_a = 0
        for i, token in zip(ids_a, spelled_a):
            found[-1][0].append(i)
            end_a += len(token)
            while at < len(ids_b) and end_b + len(spelled_b[at]) <= end_a:
                end_b += len(spelled_b[at])
                found[-1][1].append(ids_b[at])
                at += 1
            if end_a == end_b:
                found.append(([], []))
        yield found[:-1]


def expected(texts):
    all_groups = list(groups_of(texts))
    links = [[(a, b) for group in groups for a in group[0] for b in group[1]] for groups in all_groups]
    counts = Counter(pair for found in links for pair in set(found))
    best = Counter()
    for (a, _), count in counts.items():
        best[a] = max(best[a], count)
    for groups, found in zip(all_groups, links):
        yield (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(found),
               sum(counts[pair] == best[pair[0]] for pair in found), sum(counts[pair] for pair in found),
               ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups))


def made_up():
    rng = random.Random(4)
    words = ["thething", "  ", "42", "12345678", "\n\n", "漢字", "🙂", "naïve", "don't", "aaaaaaa", "</s>", "<|endoftext|>", ";;;", "Ünder"]
    texts = ["".join(rng.choices(words, k=rng.randint(1, 12))) for _ in range(120)]
    return [*texts, texts[0], "", None, "a ▁ b", " ", "the thing " * 3000, "0" * 5000]


@pytest.mark.parametrize("limits", [{}, {"PAIRS_AT_ONCE": 60, "CROWDED": 0, "REMEMBERED": 20, "VECTOR_PART": 7}])
def test_equals_a_plain_search(spark, monkeypatch, limits):
    """With small limits the pairs take several passes and every group counts as crowded."""
    for name, value in limits.items():
        monkeypatch.setattr(token_alignment, name, value)
    texts = made_up()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' as a", "2 as groups").repartition(4)
    got = {r.doc_id: tuple(r[name] for name in NAMES) for r in token_alignment.align_documents(docs, BYTES, PIECES).collect()}
    assert got == dict(enumerate(expected(texts)))


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_no_tokens(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = token_alignment.align_documents(docs, BYTES, PIECES).collect()
    assert sorted(tuple(r) for r in rows) == [(i, 0, 0, 0, 0, 0, 0, "") for i in range(len(texts))]


def test_every_key_has_a_slot_of_its_own():
    keys = np.unique(np.random.default_rng(0).integers(0, 2 ** 40, 20_000))
    buckets = {i: build_bucket(keys[keys % 8 == i]) for i in range(7)}
    table = PairHash(buckets, 8)
    here = keys[keys % 8 < 7]
    assert sorted(table.slots(here, here % 8)) == list(range(len(here)))
    strangers = np.setdiff1d(np.arange(5000), keys)
    assert (table.slots(strangers, strangers % 8) == -1).all()


def test_ids_are_packed_tightly_and_looked_up_in_small_slices():
    """A task's memory depends on how many tokens it aligns at a time, and on the bytes of each id."""
    sizes = Tokenizers(BYTES, PIECES).sizes
    assert [kind.itemsize for kind in token_alignment.id_types(sizes)] == [2, 2]
    a = b = np.full(2000, int(np.flatnonzero(sizes[0] == 1)[0]), np.uint16)
    sizes = sizes[0], np.ones_like(sizes[1])
    rows = pa.RecordBatch.from_pydict({"a": [a.tobytes()] * 300, "b": [(b % len(sizes[1])).tobytes()] * 300})
    slices = list(token_alignment.aligned(iter([rows]), sizes, token_alignment.LOOKED_UP_BYTES))
    assert sum(part.num_rows for part, _ in slices) == 300 and max(len(alignment.a) for _, alignment in slices) <= 80_000
