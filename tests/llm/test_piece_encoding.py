"""Piece encoding compared with the library that made the model."""

import os
import random

import pytest
import sentencepiece

from spokes.llm import piece_encoding
from spokes.llm.piece_encoding import Normalizer, encode_documents, encoder_of, read_normalizer, read_piece_model

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
#: Made up for the test: letters, spaces, signs and characters without a piece of their own.
LETTERS = "aeinth  ▁\n\t12,.äßµ漢字🙂́\x00\x01　"


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def made_up(seed: int, letters: str, count: int, most: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(0, most))) for _ in range(count)]


def test_documents_equal_the_library(spark, library):
    texts = [*made_up(1, LETTERS, 300, 80), "", None, "the " * 50_000, "a" * 30_000, "<s> </s> <0x41>"]
    docs = spark.createDataFrame([*enumerate(texts), (1, texts[1]), (None, "no id")], "doc_id long, text string").selectExpr(
        "*", "'other' as ids", "1 as decoded")
    rows = encode_documents(docs, MODEL).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        text = "no id" if row.doc_id is None else texts[row.doc_id] or ""
        pieces = library.encode(text, return_type="proto").pieces
        assert list(row.ids) == [p.id for p in pieces]
        assert list(row.ends) == [p.end for p in pieces]
        assert row.decoded == library.decode(list(row.ids))


def test_no_documents(spark):
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), MODEL).collect() == []


def test_queue_and_short_search_agree(library, monkeypatch):
    monkeypatch.setattr(piece_encoding, "SHORT_WORD", 2)
    encoder = piece_encoding.PieceEncoder(read_piece_model(MODEL))
    for text in made_up(2, "aeinth ", 500, 60):
        assert encoder.encode(text)[0].tolist() == library.encode(text)


def test_bytes_without_a_character_are_marked():
    encoder = encoder_of(read_piece_model(MODEL))
    ids = [encoder.byte_ids[b] for b in b"\xe6\xbc\xff"]
    assert encoder.decode(ids) == "�" * 3 == sentencepiece.SentencePieceProcessor(model_file=MODEL).decode(ids)


@pytest.mark.parametrize("rule", ["nfkc", "nmt_nfkc_cf"])
def test_longest_prefixes_of_a_character_map(rule):
    """A normalizer with a compiled map of many thousand entries, with the source offset of every character."""
    library = sentencepiece.SentencePieceNormalizer(rule_name=rule)
    own = Normalizer(**read_normalizer(library.serialized_normalizer_spec()))
    for text in made_up(3, "aeth  12,ÅＡﬁ①½ｶﾞΩ가̣̇sẛ", 2000, 30):
        text = f"x{text}"
        normalized, origins = own.normalize(text)
        want, offsets = library.normalize(text, with_offsets=True)
        assert normalized == want
        assert origins.tolist() == [len(text[:at].encode()) for at in offsets]
