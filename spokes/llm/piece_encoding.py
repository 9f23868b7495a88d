"""Encoding with a piece model, keeping where in the source every piece stands.

A text is first normalised: wherever a character begins an entry of the model's
compiled character map, the longest entry that fits is replaced. Each normalised
character remembers the source byte at which its origin begins. Pieces are merged
on the normalised text and projected back through these offsets.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokes.llm.text import row_groups

SPACE = "▁"
#: Words with their leading spaces; no piece reaches from a letter into a following space.
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Kinds of pieces in a model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
#: Bytes of words and their pieces remembered by a task: a bound on memory only.
REMEMBERED_BYTES = 100_000_000
#: Words up to this length are searched for their best pair anew in every step; longer ones keep a queue.
SHORT_WORD = 200
NEVER = float("inf")


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol-buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = number() if key & 7 == 2 else {1: 8, 5: 4}[key & 7]
            yield key >> 3, message[at:at + size]
            at += size


@dataclass(frozen=True)
class PieceModel:
    """What a model file says: pieces with scores and kinds, and how to normalise."""

    key: str
    pieces: list[tuple[str, float, int]]
    character_map: bytes = b""
    dummy_prefix: bool = True
    trim_spaces: bool = True


def read_normalizer(message: bytes) -> dict:
    """The character map and flags of a normalizer's specification."""
    spec = dict(_fields(message))
    return {"character_map": spec.get(2, b""), "dummy_prefix": bool(spec.get(3, 1)), "trim_spaces": bool(spec.get(4, 1))}


def read_piece_model(path: str) -> PieceModel:
    """Read a byte-pair ``.model`` file that spells unknown characters in bytes."""
    with open(path, "rb") as file:
        parts = list(_fields(file.read()))
    trainer = dict(_fields(next(value for number, value in parts if number == 2)))
    if trainer.get(3) != 2 or not trainer.get(35):
        raise ValueError(f"{path} is no byte-pair model with byte pieces")
    pieces = []
    for number, value in parts:
        if number == 1:
            piece = dict(_fields(value))
            pieces.append((piece[1].decode(), float(np.frombuffer(piece.get(2, bytes(4)), "<f4")[0]), piece.get(3, NORMAL)))
    if any(kind not in (NORMAL, UNKNOWN, CONTROL, BYTE) for *_, kind in pieces):
        raise ValueError(f"{path} has user-defined or unused pieces")
    if any(re.search(f"[^{SPACE}]{SPACE}", text) for text, *_ in pieces):
        raise ValueError(f"{path} has pieces that reach over a space")
    normalizer = next((value for number, value in parts if number == 3), b"")
    return PieceModel(f"{os.path.abspath(path)}:{os.path.getmtime(path)}", pieces, **read_normalizer(normalizer))


@dataclass
class Normalizer:
    """Replaces the longest entries of a compiled character map and tells where the result comes from.

    The map is a double array: at each unit, the offset to its children, the
    byte that leads to it, and whether an entry ends there. After the array come
    the replacements, each ended by a zero byte.
    """

    character_map: bytes
    dummy_prefix: bool
    trim_spaces: bool
    units: list[int] = field(init=False, default_factory=list)
    replacements: bytes = field(init=False, default=b"")
    begins: dict[str, bool] = field(init=False, default_factory=dict)

    def __post_init__(self) -> None:
        if self.character_map:
            size = int.from_bytes(self.character_map[:4], "little")
            self.units = np.frombuffer(self.character_map[4:4 + size], "<u4").tolist()
            self.replacements = self.character_map[4 + size:]

    def walk(self, source: bytes) -> tuple[int, int, int]:
        """How far the trie leads into ``source``, the length of the longest entry met and its replacement's place."""
        units, longest, place = self.units, 0, -1
        node = (units[0] >> 10) << ((units[0] & 512) >> 6)
        for depth, byte in enumerate(source):
            node ^= byte
            unit = units[node] if node < len(units) else 0
            if unit & 0x800000FF != byte:
                return depth, longest, place
            node ^= (unit >> 10) << ((unit & 512) >> 6)
            if unit & 256:
                longest, place = depth + 1, units[node] & 0x7FFFFFFF
        return len(source), longest, place

    def begins_entry(self, character: str) -> bool:
        if character not in self.begins:
            source = character.encode()
            self.begins[character] = bool(self.units) and self.walk(source)[0] == len(source)
        return self.begins[character]

    def replaced(self, text: str) -> tuple[str, np.ndarray]:
        """The text after the map, and the source byte at which each character's origin begins (and the end)."""
        offsets = np.r_[0, np.cumsum(utf8_sizes(text))]
        special = [c for c in set(text) if self.begins_entry(c)]
        if not special:
            return text, offsets
        texts, origins, done, source = [], [], 0, text.encode()
        for found in re.finditer("[" + re.escape("".join(special)) + "]", text):
            at = found.start()
            if at < done:
                continue
            _, size, place = self.walk(source[offsets[at]:])
            if size:
                new = self.replacements[place:self.replacements.index(b"\0", place)].decode()
                texts += [text[done:at], new]
                origins += [offsets[done:at], np.full(len(new), offsets[at])]
                done = int(np.searchsorted(offsets, offsets[at] + size))
        return "".join((*texts, text[done:])), np.concatenate((*origins, offsets[done:]))

    def normalize(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and each character's source byte followed by where the last one ends."""
        text, origins = self.replaced(text)
        begin = 0
        if self.trim_spaces:
            first = len(text) - len(text.lstrip(" "))
            begin = origins[first] if first else 0
            inner = text[first:].rstrip(" " + SPACE)
            keep = np.array([a != " " or b != " " for a, b in zip(inner, " " + inner)], bool)
            origins = np.append(origins[first:first + len(inner)][keep], origins[first + len(inner)])
            text = re.sub("  +", " ", inner)
        if self.dummy_prefix and text:
            text, origins = " " + text, np.r_[begin, origins]
        return text.replace(" ", SPACE), origins


def utf8_sizes(text: str) -> np.ndarray:
    """How many bytes each character takes."""
    if text.isascii():
        return np.ones(len(text), np.int64)
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return 1 + (codes >= 0x80) + (codes >= 0x800).astype(np.int64) + (codes >= 0x10000)


class PieceEncoder:
    """Encodes and decodes texts with one model, remembering the words it has met."""

    def __init__(self, model: PieceModel):
        self.normalizer = Normalizer(model.character_map, model.dummy_prefix, model.trim_spaces)
        self.ids = {text: i for i, (text, _, kind) in enumerate(model.pieces) if kind == NORMAL}
        self.ranks = {text: -score for text, score, kind in model.pieces if kind == NORMAL}
        self.byte_ids = {int(text[3:5], 16): i for i, (text, _, kind) in enumerate(model.pieces) if kind == BYTE}
        self.surfaces = [bytes([int(text[3:5], 16)]) if kind == BYTE else
                         text.replace(SPACE, " ").encode() if kind == NORMAL else b"" for text, _, kind in model.pieces]
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    def merge(self, word: str) -> list[str]:
        """The pieces of a word: the best-scored neighbours join first, from the left."""
        if len(word) > SHORT_WORD:
            return self.merge_long(word)
        rank, parts = self.ranks.get, list(word)
        found = [rank(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while found and (best := min(found)) != NEVER:
            at = found.index(best)
            parts[at] += parts.pop(at + 1)
            del found[at]
            if at < len(found):
                found[at] = rank(parts[at] + parts[at + 1], NEVER)
            if at:
                found[at - 1] = rank(parts[at - 1] + parts[at], NEVER)
        return parts

    def merge_long(self, word: str) -> list[str]:
        """As ``merge``, with a queue of pairs, so that the work stays near the word's length."""
        ranks, size = self.ranks, len(word)
        ends, before = list(range(1, size + 1)), list(range(-1, size))
        queue = [(ranks[pair], i, i + 2) for i in range(size - 1) if (pair := word[i:i + 2]) in ranks]
        heapify(queue)
        while queue:
            _, start, end = heappop(queue)
            middle = ends[start]
            if not middle or middle >= size or ends[middle] != end:
                continue
            ends[start], ends[middle] = end, 0
            if end < size:
                before[end] = start
                if (pair := word[start:ends[end]]) in ranks:
                    heappush(queue, (ranks[pair], start, ends[end]))
            if start and (pair := word[before[start]:end]) in ranks:
                heappush(queue, (ranks[pair], before[start], end))
        found, start = [], 0
        while start < size:
            found.append(word[start:ends[start]])
            start = ends[start]
        return found

    def learn(self, word: str) -> bytes:
        """A word's pieces as packed integers: the id of each and its length in characters.

        A character without a piece is spelled in bytes; the last of them counts as the character.
        """
        packed, ids = array("i"), self.ids
        for piece in self.merge(word):
            if piece in ids:
                packed.extend((ids[piece], len(piece)))
            else:
                spelled = piece.encode()
                for i, byte in enumerate(spelled, 1):
                    packed.extend((self.byte_ids[byte], i == len(spelled)))
        if self.known_bytes > REMEMBERED_BYTES:
            self.known, self.known_bytes = {}, 0
        self.known[word] = found = packed.tobytes()
        self.known_bytes += 200 + len(word) + len(found)
        return found

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a text and, for each, the source byte at which its piece ends.

        A piece begins where the one before it ends.
        """
        normalized, origins = self.normalizer.normalize(text)
        known = self.known.get
        packed = b"".join([known(word) or self.learn(word) for word in WORDS.findall(normalized)])
        ids, lengths = np.frombuffer(packed, np.int32).reshape(-1, 2).T
        return ids, origins[np.cumsum(lengths)].astype(np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The text that ids spell. Bytes that form no character become U+FFFD each."""
        spelled = b"".join(map(self.surfaces.__getitem__, ids))
        if self.normalizer.dummy_prefix or self.normalizer.trim_spaces:
            spelled = spelled.removeprefix(b" ")
        return spelled.decode(errors="one_by_one")


def _one_by_one(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


_ENCODERS: dict[str, PieceEncoder] = {}


def encoder_of(model: PieceModel) -> PieceEncoder:
    """The task's encoder for a model, made once per worker."""
    import codecs

    codecs.register_error("one_by_one", _one_by_one)
    if model.key not in _ENCODERS:
        _ENCODERS[model.key] = PieceEncoder(model)
    return _ENCODERS[model.key]


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, the ``ids`` of its pieces, the source byte where each ``ends``, and the text ``decoded`` from the ids.

    ``model_file`` is read here once and sent to the tasks. No begin or end ids
    are added. Null and empty texts have no pieces and decode to an empty text.
    Repeated rows are encoded each, and further columns are ignored.
    """
    model = read_piece_model(model_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(model)
        for rows in row_groups(batches):
            coded = [encoder.encode(text or "") for text in rows["text"].to_pylist()]
            starts = np.cumsum([0, *(len(ids) for ids, _ in coded)], dtype=np.int32)
            lists = [pa.ListArray.from_arrays(starts, np.concatenate(values)) for values in zip(*coded)]
            decoded = pa.array([encoder.decode(ids.tolist()) for ids, _ in coded], pa.string())
            yield pa.RecordBatch.from_arrays([rows["doc_id"], *lists, decoded], ["doc_id", "ids", "ends", "decoded"])

    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL("ids array<int>, ends array<int>, decoded string")])
    return docs.select("doc_id", F.col("text")).mapInArrow(encode, schema)
