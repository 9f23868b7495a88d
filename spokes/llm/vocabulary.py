"""Byte-pair vocabularies read from ``tokenizer.json`` files."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

#: End-of-word symbols are single characters moved up by this much, so that a
#: word is a plain string of symbols and a token is a substring of it.
END_SHIFT = 0x1000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in a vocabulary.

    Printable Latin-1 bytes stand for themselves; the rest take the characters
    from U+0100 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


@dataclass(frozen=True)
class Vocabulary:
    """Merge ranks and token ids; ``tokens`` holds symbols, ``texts`` the file's own spelling."""

    key: str
    tokens: dict[str, int]
    texts: list[str]
    merges: list[tuple[str, str]]
    added: dict[str, int]
    word_ends: bool

    def symbols(self, word: bytes) -> str:
        """A word's bytes as vocabulary symbols, the last marked when words have ends."""
        text = word.decode("latin-1").translate(BYTE_TABLE)
        return text[:-1] + chr(ord(text[-1]) + END_SHIFT) if self.word_ends and text else text


BYTE_TABLE = dict(enumerate(byte_symbols()))


def token_bytes(vocabulary: Vocabulary) -> dict[bytes, int]:
    """The ids of a byte-level vocabulary's tokens by the bytes that they stand for."""
    byte_of = {symbol: byte for byte, symbol in BYTE_TABLE.items()}
    return {bytes(byte_of[s] for s in token): i for token, i in vocabulary.tokens.items()}


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE ``tokenizer.json``, with or without word ends."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model = spec["model"]
    if model["type"] != "BPE":
        raise ValueError(f"{path} holds a {model['type']} model, not BPE")
    end = model.get("end_of_word_suffix") or ""

    def as_symbols(token: str) -> str:
        if end and token.endswith(end) and len(token) > len(end):
            body = token[: -len(end)]
            return body[:-1] + chr(ord(body[-1]) + END_SHIFT)
        return token

    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    texts = [""] * (max([*model["vocab"].values(), *added.values()]) + 1)
    for token, i in (*model["vocab"].items(), *added.items()):
        texts[i] = token
    pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
    return Vocabulary(
        key=f"{os.path.abspath(path)}:{os.path.getmtime(path)}",
        tokens={as_symbols(t): i for t, i in model["vocab"].items() if t not in added},
        texts=texts, merges=[(as_symbols(a), as_symbols(b)) for a, b in pairs],
        added=added, word_ends=bool(end))
