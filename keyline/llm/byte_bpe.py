"""Byte-level BPE: texts to token ids by ranked merges over distinct words, and back.

A text is cut by the split pattern; each piece is encoded on its own by joining, again
and again, the neighbours whose union has the lowest rank.  Where white space is single
blanks, a word with the blank before it never shares a piece with the next one, so the
distinct words of many documents are encoded once.  Other texts are encoded whole.
Decoding concatenates the bytes of the ids.

Defined results: a null or empty text has no ids; repeated rows stay; an empty table
gives no rows; other columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.llm.words import WordEncoder
from keyline.session import ship_package

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ID_TYPE = "<u4"
#: Blanks next to other white space, and the character that parts words here.
_MIXED = re.compile(r"\s \s?| \s|\0")


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a ``.tiktoken`` file: one token in base64 and its rank per line."""
    with open(path, "rb") as f:
        return {base64.b64decode(a): int(b) for a, b in (line.split() for line in f if line.strip())}


class Codec(WordEncoder):
    """Encoder and decoder for one set of ranks."""

    id_type = ID_TYPE

    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken

        self.word_ids = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        pieces = [b""] * (max(ranks.values(), default=-1) + 1)
        for piece, rank in ranks.items():
            pieces[rank] = piece
        self.piece = pieces.__getitem__

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        texts = [t or "" for t in texts]
        mixed = [_MIXED.search(t) is not None for t in texts]
        fast = self.encode_words([t.replace(" ", "\0 ") for t, m in zip(texts, mixed, strict=True) if not m], "\0")
        return [np.array(self.word_ids(t), ID_TYPE).tobytes() if m else next(fast) for t, m in zip(texts, mixed, strict=True)]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.piece, np.frombuffer(ids, ID_TYPE).tolist()))


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` (binary) of every document; ``ranks`` is a ``.tiktoken`` file."""
    ship_package(docs.sparkSession)
    table = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks))  # of one size, whatever the documents

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(table.value)
        for b in batches:  # not through pandas, where one missing id turns the others into floats
            ids = codec.encode(b.column("text").to_pylist())
            n_tokens = pa.array([len(x) // 4 for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), n_tokens, pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def round_trip(docs: DataFrame, ranks: str) -> DataFrame:
    """Encode every document and decode its ids; number of ids and SHA-256 of both."""
    ship_package(docs.sparkSession)
    table = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(table.value)
        for b in batches:
            ids = codec.encode(b.column("text").to_pylist())
            n_tokens = pa.array([len(x) // 4 for x in ids], pa.int64())
            encoded = pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string())
            decoded = pa.array([hashlib.sha256(codec.decode(x)).hexdigest() for x in ids], pa.string())
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), n_tokens, encoded, decoded], names)

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
