"""Byte-level BPE encoding and decoding through a sentencepiece model.

The rank file of a byte-level vocabulary is turned into a sentencepiece BPE
model without any training: every token becomes a piece whose bytes are mapped
to printable characters, and its score is its negative rank, so the pair that
sentencepiece merges first is the pair with the lowest rank. Texts are cut into
pre-tokens by the vocabulary's split pattern and each pre-token is encoded
separately. Decoding maps the pieces back to their bytes.

Defined results: a NULL text counts as empty; an empty text has no ids. Texts of
any length are encoded whole.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Split pattern of the rank files, as their documentation states it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pre-tokens remembered by a worker. Beyond it the memory starts afresh, which
# costs time only.
CACHED_PRE_TOKENS = 400_000
# Longer pre-tokens are encoded each time, so that the memory stays small.
CACHED_LENGTH = 64


def byte_characters() -> list[str]:
    """A printable character for each byte: itself where Latin-1 prints it, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def read_ranks(lines: Iterable[bytes]) -> list[bytes]:
    """The tokens of a rank file, by rank. Ranks must run from 0 without gaps."""
    pairs = sorted((int(rank), base64.b64decode(token)) for token, rank in (x.split() for x in lines if x.strip()))
    if [rank for rank, _ in pairs] != list(range(len(pairs))):
        raise ValueError("the ranks have gaps or repeats")
    return [token for _, token in pairs]


def _varint(n: int) -> bytes:
    n &= (1 << 64) - 1
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes([*out, n])


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _block(field: int, value: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(value)) + value


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model: piece i is token i, scored -i; the unknown piece comes last."""
    char = byte_characters()
    pieces = [
        _block(1, _block(1, "".join(char[b] for b in token).encode()) + b"\x15" + struct.pack("<f", -rank))
        for rank, token in enumerate(tokens)
    ]
    pieces.append(_block(1, _block(1, b"<unk>") + b"\x15" + struct.pack("<f", 0) + _number(3, 2)))
    bpe = _number(3, 2) + _number(40, len(tokens)) + _number(41, -1) + _number(42, -1) + _number(43, -1)
    unchanged = _block(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return b"".join(pieces) + _block(2, bpe) + _block(3, unchanged)


class ByteBpe(dict):
    """Encodes and decodes texts. As a dict it remembers the ids of pre-tokens, packed as unsigned 32-bit integers."""

    def __init__(self, model: bytes, pattern: str = SPLIT_PATTERN):
        super().__init__()
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._split = regex.compile(pattern).findall
        self._char = dict(enumerate(byte_characters()))
        byte = {ord(char): b for b, char in self._char.items()}
        # The last piece is the unknown one, which no text needs.
        pieces = self._pieces.id_to_piece(list(range(self._pieces.get_piece_size() - 1)))
        self._tokens = [piece.translate(byte).encode("latin-1") for piece in pieces]
        self._whole = {token: struct.pack("<I", rank) for rank, token in enumerate(self._tokens)}

    def __missing__(self, pre_token: str) -> bytes:
        raw = pre_token.encode()
        ids = self._whole.get(raw)
        if ids is None:
            found = self._pieces.encode(raw.decode("latin-1").translate(self._char))
            ids = np.asarray(found, "<u4").tobytes()
        if len(pre_token) <= CACHED_LENGTH:
            if len(self) >= CACHED_PRE_TOKENS:
                self.clear()
            self[pre_token] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, self._split(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def load_tokens(path: str) -> list[bytes]:
    with open(path, "rb") as lines:
        return read_ranks(lines)


def encode_documents(
    documents: DataFrame,
    rank_file: str,
    pattern: str = SPLIT_PATTERN,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep_ids: bool = True,
) -> DataFrame:
    """Token ids of each text with digests of the ids and of the text decoded from them.

    ``rank_file`` is read once, where this function is called. The result has the id column,
    ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and, with ``keep_ids``, ``token_ids``: the
    ids as little-endian unsigned 32-bit integers. One row comes back for each row, repeated or not.
    """
    shared = documents.sparkSession.sparkContext.broadcast(sentencepiece_model(load_tokens(rank_file)))
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(shared.value, pattern)
        for batch in batches:
            counts, digests, decoded, kept = [], [], [], []
            for text in batch.column(1):
                ids = bpe.encode(text.as_py())
                counts.append(len(ids) // 4)
                digests.append(hashlib.sha256(ids).hexdigest())
                decoded.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
                if keep_ids:
                    kept.append(ids)
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.string()), pa.array(decoded, pa.string())]
            names = ["id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if keep_ids:
                columns.append(pa.array(kept, pa.binary()))
                names.append("token_ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", token_ids binary" * keep_ids
    return rows.mapInArrow(encoded, schema).withColumnRenamed("id", id_column)


def default_rank_file() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
