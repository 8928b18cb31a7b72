"""Byte-level BPE tokens through a sentencepiece model made from a rank vocabulary."""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstone.llm.common import documents

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Cuts a text into the pieces that are encoded on their own.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Byte b is written as the character FIRST + b: none of them is white space or special.
FIRST = 0x100
TO_CHARS = {b: chr(FIRST + b) for b in range(256)}
#: Texts coded at a time; their result is handed on before the next ones are read.
SLICE = 500


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file: on each line the base64 of a token's bytes and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    out.append(n)
    return bytes(out)


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protobuf field: varint, 32-bit float or length-delimited, by the value's type."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    return _varint(number << 3) + _varint(value)


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """The serialised sentencepiece BPE model that merges as the ranks do.

    Piece r is the token of rank r with its bytes mapped to characters and the score -r, so
    the best-scored merge is the one of lowest rank. Unknown input cannot occur, but a model
    needs such a piece; it stands last. Normalisation is the identity.
    """
    tokens = sorted(ranks, key=ranks.__getitem__)
    if [ranks[t] for t in tokens] != list(range(len(tokens))):
        raise ValueError("ranks must run from 0 without gaps")
    pieces = [_field(1, t.decode("latin-1").translate(TO_CHARS).encode()) + _field(2, -float(r))
              for r, t in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = (_field(3, 2) + _field(4, len(pieces)) + _field(40, len(tokens))
               + b"".join(_field(n, (1 << 64) - 1) for n in (41, 42, 43)))
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normaliser)


class Codec:
    """Encodes and decodes with one sentencepiece model; remembers pieces it has met.

    Ids travel as the bytes of 32-bit numbers, so long texts stay small in memory.
    """

    def __init__(self, model: bytes, remembered: int = 100_000):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size() - 1)]
        self.whole = {p: i for i, p in enumerate(pieces)}
        self.bytes_of = [bytes(ord(c) - FIRST for c in p) for p in pieces]
        self.split = regex.compile(SPLIT).findall
        self.remembered = remembered
        self.known: dict[str, bytes] = {}

    def encode_piece(self, piece: str) -> bytes:
        mapped = piece.encode("utf-8", "replace").decode("latin-1").translate(TO_CHARS)
        token = self.whole.get(mapped)
        ids = np.array([token] if token is not None else self.processor.encode(mapped), np.int32).tobytes()
        if len(piece) <= 32:
            if len(self.known) >= self.remembered:
                self.known.clear()
            self.known[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        known, encode_piece = self.known.get, self.encode_piece
        return b"".join([known(piece) or encode_piece(piece) for piece in self.split(text)])

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def _codec(model: bytes) -> Codec:
    return Codec(model)


def _slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The batches in short slices, so that memory does not follow the size of a batch."""
    for batch in batches:
        for at in range(0, len(batch), SLICE):
            yield batch.slice(at, SLICE)


def encoder(model: bytes):
    """Column function: text to token ids. A null text gives no ids, like an empty one."""
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(model)
        for batch in _slices(texts):
            ids = [codec.encode(t.as_py() or "") for t in batch]
            borders = np.cumsum([0] + [len(i) // 4 for i in ids], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(borders), pa.array(np.frombuffer(b"".join(ids), np.int32)))
    return F.arrow_udf(encode, "array<int>")


def decoder(model: bytes):
    """Column function: token ids to the bytes they stand for; null gives empty bytes."""
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(model)
        for batch in _slices(batches):
            yield pa.array([codec.decode(ids.values.to_numpy()) if ids.is_valid else b"" for ids in batch], pa.binary())
    return F.arrow_udf(decode, "binary")


def load_model(folder: str | None = None, vocabulary: str = VOCABULARY) -> bytes:
    """The model of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return sentencepiece_model(read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], vocabulary)))


def tokenize(docs: DataFrame, model: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in column ``ids`` (replaced if present)."""
    return docs.withColumn(ids, encoder(model)(docs[f"`{text}`"]))


def ids_digest(ids: Column) -> Column:
    return F.sha2(F.concat_ws(",", ids.cast("array<string>")).cast("binary"), 256)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's token count, and digests of its ids and of the bytes they decode to."""
    model = load_model()
    coded = tokenize(documents(spark, data_dir).select("doc_id", "text"), model).drop("text")
    return (coded.withColumn("decoded", decoder(model)(F.col("token_ids")))
            .select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                    ids_digest(F.col("token_ids")).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))
