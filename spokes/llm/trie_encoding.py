"""BPE encoding by a walk through a trie of distinct words, and decoding.

The encoding of a word is fixed by the last token of each of its prefixes: the
tokens before it are the encoding of the shorter prefix. Words that begin alike
share those last tokens, so a depth-first walk through the trie of all distinct
words works each shared prefix out once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from struct import pack
from unicodedata import category

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Regex, normalizers, pre_tokenizers

from spokes.llm.text import row_groups
from spokes.llm.token_counts import added_pattern, chunks
from spokes.llm.vocabulary import Vocabulary, read_vocabulary

#: How vocabularies with word ends cut a lower-case text; white space falls away.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Words and pairs of tokens remembered by a task: bounds on memory only.
REMEMBERED = 400_000
NEVER = 1 << 60
#: Versions of Unicode differ on new characters; these follow the one that vocabularies of this kind are used with.
COMPOSE, LOWER_CASE = normalizers.NFC(), normalizers.Lowercase()
NEW_CHARACTER_WORDS = pre_tokenizers.Split(Regex(WORDS.pattern), "removed", invert=True)


class TrieEncoder:
    """Encodes words of a vocabulary, sharing the work on common prefixes."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.added = vocabulary, added_pattern(vocabulary)
        self.ranks = {pair: rank for rank, pair in enumerate(vocabulary.merges)}
        self.parts = {a + b: (a, b) for a, b in reversed(vocabulary.merges)}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.whole: dict[str, bool] = {}
        self.usable = {t: i for t, i in vocabulary.tokens.items() if self.is_whole(t)}
        #: The length of the longest token that ends with two given symbols.
        self.reach: dict[str, int] = {}
        for token in self.usable:
            self.reach[token[-2:]] = max(len(token), self.reach.get(token[-2:], 1))
        self.known: dict[str, bytes] = {}

    def edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The tokens that stand at one edge of ``token`` while it grows, with the rank that ends each."""
        found, ends = [(token, NEVER)], NEVER
        while token in self.parts:
            ends = self.ranks[self.parts[token]]
            token = self.parts[token][side]
            found.append((token, ends))
        return found

    def stay_apart(self, left: str, right: str, before: int = NEVER) -> bool:
        """Whether no merge below rank ``before`` joins the two where they meet.

        Of two merges with one rank, the left one comes first.
        """
        rights = self.edge(right, 0)
        return not any(
            (rank := self.ranks.get((a, b), NEVER)) < min(a_ends, before) and rank <= b_ends
            for a, a_ends in self.edge(left, 1) for b, b_ends in rights)

    def is_whole(self, token: str) -> bool:
        """Whether a token's own symbols merge into it and into nothing else."""
        if token not in self.whole:
            parts = self.parts.get(token)
            self.whole[token] = parts is None or (
                self.is_whole(parts[0]) and self.is_whole(parts[1])
                and self.stay_apart(*parts, before=self.ranks[parts]))
        return self.whole[token]

    def last_token(self, word: str, end: int, last: list[str]) -> str:
        """The last token of ``word[:end]``; ``last`` holds those of all shorter prefixes."""
        usable, pairs = self.usable, self.pairs
        for start in range(max(0, end - self.reach.get(word[end - 2:end], 1)), end):
            token = word[start:end]
            if token in usable:
                if not start:
                    return token
                pair = (last[start], token)
                if pair not in pairs:
                    pairs[pair] = self.stay_apart(*pair)
                if pairs[pair]:
                    return token
        raise ValueError(f"the vocabulary lacks the symbol {word[end - 1]!r}")

    def encode_words(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Ids of each distinct word; ``words`` come in their trie's depth-first order.

        That order is the sorted order of their symbols. ``last`` is the path
        from the root to the present node.
        """
        before, last, ids = "", [""], self.usable
        for word in words:
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                last.append(self.last_token(word, end, last))
            found, end = [], len(word)
            while end:
                token = last[end]
                found.append(ids[token])
                end -= len(token)
            before = word
            yield found[::-1]

    def learn(self, texts: list[list[str]]) -> None:
        new = set().union(*texts).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, set().union(*texts)
        if len(self.pairs) > REMEMBERED:
            self.pairs.clear()
        nodes = sorted((self.vocabulary.symbols(w.encode()), w) for w in new)
        for (_, word), ids in zip(nodes, self.encode_words(symbols for symbols, _ in nodes)):
            self.known[word] = pack(f"<{len(ids)}I", *ids)

    def cut(self, text: str) -> list[str]:
        """The words of a text, normalised: composed letters, lower case."""
        if not text.isascii():
            # Lower case letter by letter: a capital sigma never becomes a final one.
            text = COMPOSE.normalize_str(text).replace("Σ", "σ")
            if any(category(letter) == "Cn" for letter in set(text)):
                return [word for word, _ in NEW_CHARACTER_WORDS.pre_tokenize_str(LOWER_CASE.normalize_str(text))]
        return WORDS.findall(text.lower())

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        special = {t: np.array([i], "<u4").tobytes() for t, i in self.vocabulary.added.items()}
        for group in chunks(texts):
            found = [self.added.findall(t) if self.added else [] for t in group]
            parts = [[self.cut(part) for part in self.added.split(t)] if marks else [self.cut(t)]
                     for t, marks in zip(group, found)]
            self.learn([words for text in parts for words in text])
            for marks, text in zip(found, parts):
                pieces = [b"".join(map(self.known.__getitem__, words)) for words in text]
                yield b"".join(x for i, piece in enumerate(pieces)
                               for x in (piece, special[marks[i]] if i < len(marks) else b""))


_ENCODERS: dict[str, TrieEncoder] = {}


def decode(ids: bytes, texts: list[str]) -> str:
    """The tokens of packed ids, as the vocabulary spells them, joined by spaces."""
    return " ".join(map(texts.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, packed ``ids`` and the text ``decoded`` from them.

    ``tokenizer`` is the path of a ``tokenizer.json`` with word ends; it is read
    here once and sent to the tasks. The ids are little-endian unsigned 32-bit
    integers. Special strings inside a text become their own id; none is added.
    Null and empty texts have no ids and decode to an empty text. Repeated rows
    are encoded each, and further columns are ignored.
    """
    vocabulary = read_vocabulary(tokenizer)
    if not vocabulary.word_ends:
        raise ValueError(f"{tokenizer} has no word ends")

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vocabulary.key not in _ENCODERS:
            _ENCODERS[vocabulary.key] = TrieEncoder(vocabulary)
        for rows in row_groups(batches):
            coded = list(_ENCODERS[vocabulary.key].encode(text or "" for text in rows["text"].to_pylist()))
            yield pa.RecordBatch.from_arrays([
                rows["doc_id"], pa.array([len(ids) // 4 for ids in coded], pa.int64()), pa.array(coded, pa.binary()),
                pa.array([decode(ids, vocabulary.texts) for ids in coded], pa.string())], schema.names)

    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL("n_tokens long, ids binary, decoded string")])
    return docs.select("doc_id", "text").mapInArrow(code, schema)
