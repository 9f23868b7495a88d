"""Token counts and encodings equal those of the tokenizers library."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from spokes.llm import token_counts, trie_encoding
from spokes.llm.queries import tokenizer
from spokes.llm.vocabulary import read_vocabulary


def _random_texts(seed=3, n=3000):
    rng = random.Random(seed)
    letters = "abcdeéßΣςİ ñ中文字🙂'’.,!<|>0123٣½\n\t\xa0 ABC"
    return ["".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(n)] + [
        "".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(1, 30))) for _ in range(n)]


def test_counts_of_random_texts():
    path = tokenizer("byte_bpe_50k.json")
    texts = _random_texts()
    expected = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert list(token_counts.Counter(read_vocabulary(path)).counts(texts)) == expected


def test_merged_symbols_are_the_ids():
    path = tokenizer("byte_bpe_50k.json")
    words = [w for t in _random_texts(5, 300) for w in token_counts.PRE_TOKENS.findall(t) if "<|" not in w]
    counts, ids = token_counts.RaggedMerger(read_vocabulary(path)).tokens([w.encode() for w in words])
    library = Tokenizer.from_file(path)
    assert np.split(ids, np.cumsum(counts)[:-1])[7].tolist() == library.encode(words[7]).ids
    assert ids.tolist() == [i for w in words for i in library.encode(w).ids]


def _rare_letters(seed=7, n=2000):
    """Letters, signs and marks from all over Unicode, new and unassigned ones included."""
    rng = random.Random(seed)
    blocks = [(32, 126), (160, 0x24F), (0x300, 0x36F), (0x370, 0x1FFF), (0x1DF0, 0xD7FF), (0xE000, 0x1E8FF)]
    return ["".join(chr(rng.randint(*rng.choice(blocks))) for _ in range(rng.randint(1, 40))) for _ in range(n)]


def test_encodings_of_random_texts():
    path = tokenizer("word_bpe_49k.json")
    texts = _random_texts(4) + _rare_letters()
    library = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    got = trie_encoding.TrieEncoder(read_vocabulary(path)).encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in got] == [e.ids for e in library]


def test_forgetting_changes_nothing(monkeypatch):
    texts = _random_texts(6, 200)
    for module, kind, name, run in ((token_counts, "Counter", "byte_bpe_50k.json", "counts"),
                                    (trie_encoding, "TrieEncoder", "word_bpe_49k.json", "encode")):
        vocabulary = read_vocabulary(tokenizer(name))
        expected = list(getattr(getattr(module, kind)(vocabulary), run)(texts))
        monkeypatch.setattr(module, "REMEMBERED", 5)
        small = getattr(module, kind)(vocabulary)
        assert [x for t in texts for x in getattr(small, run)([t])] == expected


def test_odd_documents(odd_docs):
    rows = odd_docs.collect()
    byte_level, word_level = (Tokenizer.from_file(tokenizer(n)) for n in ("byte_bpe_50k.json", "word_bpe_49k.json"))
    counted = token_counts.count_tokens(odd_docs, tokenizer("byte_bpe_50k.json")).collect()
    coded = trie_encoding.encode_documents(odd_docs, tokenizer("word_bpe_49k.json")).collect()
    for row, count, code in zip(rows, counted, coded):
        text = row.text or ""
        n = len(byte_level.encode(text, add_special_tokens=False).ids)
        assert tuple(count) == (row.doc_id, len(text.encode()), n, n > 1024)
        ids = word_level.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(code.ids, "<u4").tolist() == ids and code.n_tokens == len(ids)
        assert code.decoded == word_level.decode(ids, skip_special_tokens=False)


def test_no_documents(no_docs):
    assert token_counts.count_tokens(no_docs, tokenizer("byte_bpe_50k.json")).count() == 0
    assert trie_encoding.encode_documents(no_docs, tokenizer("word_bpe_49k.json")).count() == 0


def test_a_vocabulary_without_word_ends_is_refused(no_docs):
    with pytest.raises(ValueError, match="no word ends"):
        trie_encoding.encode_documents(no_docs, os.path.join(tokenizer("byte_bpe_50k.json")))
