"""Byte-level BPE with the sentencepiece library and a rank file.

A rank file lists byte strings with their merge ranks. Here it becomes a
sentencepiece BPE model: each byte is mapped to a printable character, each entry
is a piece that scores minus its rank, and normalisation is the identity. Texts
are split into pre-tokens first, and each one is encoded on its own.

No pre-token reaches over the space before the next word, nor from a letter to a sign.
So texts are cut there first, which is quick, and only words that are new to a worker are
split into pre-tokens and encoded. Ids are kept as packed 32-bit integers, as Arrow has them.
"""

from __future__ import annotations

import base64
import re
import struct
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pre-tokens of the rank files: contractions, words, numbers, signs, white space.
PRE_TOKENS = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
              r"""|\s+(?!\S)|\s+""")
#: Words with the space before them: ASCII letters that no other letter can follow, or
#: else all up to the space before the next word.
WORDS = re.compile(r" ?[A-Za-z]++(?![^\x00-\x7F])|(?s:.)[^ ]*+(?: (?!\S)[^ ]*+)*+")
#: Characters of words and pre-tokens that a worker remembers before it starts afresh.
REMEMBERED = 1 << 22
#: Characters of texts that are encoded together; a longer text is read bit by bit.
TOGETHER = 1 << 20
#: Words of such a text that are handled at a time.
STRETCH = 200_000
#: Characters of a word in such a text from which on its pre-tokens are handled singly.
LONG_WORD = 1000

#: A printable character for every byte; translates latin-1 text of the bytes.
BYTE_CHARS = {b: chr(b if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174 else 256 + b)
              for b in range(256)}


def read_ranks(path: str) -> dict[bytes, int]:
    """Vocabulary of a rank file: lines of a base64 byte string and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protobuf field."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def _mapped(token: bytes) -> str:
    return token.decode("latin-1").translate(BYTE_CHARS)


def model_from_ranks(ranks: dict[bytes, int]) -> bytes:
    """Serialised sentencepiece model whose ids are the ranks."""
    normal, unknown, bpe = 1, 2, 2
    tokens = sorted(ranks, key=ranks.__getitem__)
    if [ranks[t] for t in tokens] != list(range(len(tokens))):
        raise ValueError("ranks must run from 0 without gaps")
    pieces = [_field(1, _field(1, _mapped(t).encode()) + _field(2, -float(i)) + _field(3, normal))
              for i, t in enumerate(tokens)]
    pieces.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown)))
    trainer = _field(3, bpe) + _field(4, len(pieces)) + _field(40, len(tokens))
    identity = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, identity)


class Encoder:
    """Encodes texts in one Python worker and remembers the ids of words."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        self.whole = {token.decode(): _packed([rank]) for token, rank in ranks.items() if _is_text(token)}
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pattern = regex.compile(PRE_TOKENS)
        self.known = dict(self.whole)
        self.remembered = 0

    def _learn(self, words: Iterable[str]) -> None:
        """Remember the ids of words, and of their pre-tokens."""
        split = {word: self.pattern.findall(word) for word in words}
        new = list(set(chain.from_iterable(split.values())).difference(self.known))
        mapped = [_mapped(p.encode()) for p in new]
        self.known.update(zip(new, map(_packed, self.pieces.encode(mapped, num_threads=1))))
        for word, own in split.items():
            if len(own) > 1:
                self.known[word] = self._ids(own)
                self.remembered += len(word)
        self.remembered += sum(map(len, new))

    def _ids(self, words: list[str]) -> bytes:
        return b"".join(map(self.known.__getitem__, words))

    def _encode_words(self, texts: list[list[str]]) -> list[bytes]:
        if self.remembered > REMEMBERED:
            self.known, self.remembered = dict(self.whole), 0
        new = set().union(*texts).difference(self.known)
        if new:
            self._learn(new)
        return list(map(self._ids, texts))

    def _parts(self, text: str) -> Iterator[str]:
        for word in WORDS.finditer(text):
            if word.end() - word.start() < LONG_WORD:
                yield word.group()
            else:
                yield from (m.group() for m in self.pattern.finditer(text, word.start(), word.end()))

    def _encode_long(self, text: str) -> bytes:
        parts, ids = self._parts(text), []
        while words := list(islice(parts, STRETCH)):
            ids += self._encode_words([words])
        return b"".join(ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as packed 32-bit integers."""
        found, waiting, length = [], [], 0
        for text in texts:
            if length + len(text) > TOGETHER:
                found += self._encode_words(waiting)
                waiting, length = [], 0
            if len(text) > TOGETHER:
                found.append(self._encode_long(text))
            else:
                waiting.append(WORDS.findall(text))
                length += len(text)
        return found + self._encode_words(waiting)


def _packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def _is_text(token: bytes) -> bool:
    try:
        token.decode()
    except UnicodeDecodeError:
        return False
    return True


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: the id column and ``ids``.

    A null or empty text has no ids. Rows may repeat, ids may be null, other columns
    are ignored. No special tokens are added or recognised.
    """
    model = model_from_ranks(ranks)
    kind = docs.schema[id_col].dataType.simpleString()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks, model)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                ids = encoder.encode(part.column("text").to_pylist())
                ends = np.cumsum([0, *map(len, ids)]) // 4
                values = pa.array(np.frombuffer(b"".join(ids), np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], ["id", "ids"])

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return texts.mapInArrow(encoded, f"id {kind}, ids array<int>").select(F.col("id").alias(id_col), "ids")


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for; null ids give none."""
    tokens = pa.array(sorted(ranks, key=ranks.__getitem__), pa.binary())

    @F.arrow_udf("binary")
    def decoded(ids: pa.Array) -> pa.Array:
        # The tokens taken lie one after another, so a row's bytes run from its first to its last.
        found = tokens.take(ids.flatten())
        _, offsets, content = found.buffers()
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])
        bounds = np.frombuffer(offsets, np.int32)[ends]
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(bounds), content])

    return encoded.withColumn("decoded", decoded("ids"))
