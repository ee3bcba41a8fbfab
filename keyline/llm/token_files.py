"""Token files: the ids of every document, compressed one by one with a shared dictionary.

A file holds documents in ascending order of their id:

* the mark ``TOK1``, the SHA-256 of the dictionary and the bytes per id;
* one zstandard frame per document, so that a short document is read alone;
* the index: document id, place and size of its frame, number of ids;
* place and length of the index, and the mark again.

The dictionary is trained on the serialized ids of at most ``SAMPLE_DOCUMENTS``
documents and lies beside the files under its hash.  Texts are encoded word by word
and words are remembered, which gives the ids of the whole text because the
tokenizer never joins what white space parts.

Defined results: a null text counts as empty and has the end id alone; repeated rows
are written as often as they occur; an empty table gives no files and no rows; other
columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyline.llm.words import WordEncoder
from keyline.session import materialize, ship_package
from keyline.sources.storage import locate, read_file, write_file

MARK, ID_TYPE = b"TOK1", "<u2"
#: The trained dictionary: its size, the documents it sees and the bytes of each.
DICTIONARY_BYTES, SAMPLE_DOCUMENTS, SAMPLE_BYTES = 64_000, 1000, 16_000
INDEX = np.dtype([("doc_id", "<i8"), ("at", "<u8"), ("size", "<u4"), ("n", "<u4")])
HEAD = len(MARK) + 33

#: Letters with ASCII marks after them (no apostrophe, which may begin a suffix).
_PLAIN = re.compile(r"([^\W\d_]+)([!-&(-/:-@\[-`{-~]*)")
#: Byte-level alphabet: printable bytes stand for themselves, the others for code points from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_ALPHABET = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class Encoder(WordEncoder):
    """Ids of words, serialized; ``tokenizer`` is the path of a file of the tokenizers library."""

    id_type = ID_TYPE

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(tokenizer)
        self.whole.encode_special_tokens = True
        if self.whole.get_vocab_size() > 1 << 16:
            raise ValueError("ids of this tokenizer need more than two bytes")
        self.model = self.whole.model

    def __missing__(self, word: str) -> bytes:
        plain = _PLAIN.fullmatch(word)
        if plain and plain[2] and plain[1].isalpha():
            return self[plain[1]] + self[plain[2]]
        return super().__missing__(word)

    def word_ids(self, word: str) -> list[int]:
        if not word.isalpha() or "Σ" in word or "İ" in word:  # capitals whose small form depends on more
            return self.whole.encode(word, add_special_tokens=False).ids
        small = unicodedata.normalize("NFC", word).lower()
        letters = small if small.isascii() else small.encode().decode("latin-1").translate(_ALPHABET)
        return [t.id for t in self.model.tokenize(letters)]

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        return self.encode_words([(t or "").replace("\n", " ") for t in texts], " ")


def train_dictionary(docs: DataFrame, tokenizer: str) -> bytes:
    """A zstandard dictionary for the serialized ids of such documents."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(tokenizer)
        for b in batches:
            yield pd.DataFrame({"ids": [x[:SAMPLE_BYTES] for x in encoder.encode(b["text"].tolist())]})

    rows = docs.select("text").limit(SAMPLE_DOCUMENTS).mapInPandas(run, "ids binary").collect()
    samples = [bytes(r["ids"]) for r in rows if r["ids"]]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too little to train on: the samples themselves
        return b"".join(samples)[-DICTIONARY_BYTES:].ljust(8, b"\0")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write the ids of ``docs`` (``doc_id, text``) into the new folder ``path``.

    ``end_id`` closes every document.  Returns the files: ``file, first_doc, documents,
    ids, start`` with the number of ids in all files before it.
    """
    ship_package(docs.sparkSession)
    dictionary = train_dictionary(docs, tokenizer)
    digest = hashlib.sha256(dictionary).digest()
    write_file(f"{path}/{digest.hex()}.dictionary", [dictionary])

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = Encoder(tokenizer), np.array([end_id], ID_TYPE).tobytes()
        shared = zstandard.ZstdCompressionDict(dictionary)
        compress = zstandard.ZstdCompressor(dict_data=shared, write_dict_id=False).compress
        for b in batches:
            ids = [x + end for x in encoder.encode(b["text"].tolist())]
            yield pd.DataFrame({"doc_id": b["doc_id"], "n": [len(x) // 2 for x in ids], "frame": [compress(x) for x in ids]})

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, at = [], HEAD

        def chunks() -> Iterator[bytes]:
            nonlocal at
            yield MARK + digest + bytes([np.dtype(ID_TYPE).itemsize])
            for b in batches:
                for doc_id, n, frame in b.itertuples(index=False, name=None):
                    index.append((doc_id, at, len(frame), n))
                    at += len(frame)
                    yield frame
            yield np.array(index, INDEX).tobytes()
            yield np.array([at, len(index)], "<u8").tobytes() + MARK

        name = f"{TaskContext.get().partitionId():08d}.tokens"
        write_file(f"{path}/{name}", chunks())
        if index:
            yield pd.DataFrame([(name, index[0][0], len(index), sum(x[3] for x in index))], columns=["file", "first_doc", "documents", "ids"])

    encoded = docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, n long, frame binary")
    # Written first: dealing out by range reads its input twice.
    encoded = materialize(encoded, "encoded")
    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = materialize(ordered.mapInPandas(write, "file string, first_doc long, documents long, ids long"), "token-files")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


class TokenFile:
    """Random access to one token file."""

    def __init__(self, uri: str, dictionary: bytes | None = None):
        self.where, self.path = locate(uri)
        self.file = self.where.open_input_file(self.path)
        size = self.file.size()
        tail = self.file.read_at(20, size - 20)
        at, n = np.frombuffer(tail[:16], "<u8").tolist()
        head = self.file.read_at(HEAD, 0)
        if head[:4] != MARK or tail[16:] != MARK:
            raise ValueError(f"{uri} is not a token file")
        self.index = np.frombuffer(self.file.read_at(n * INDEX.itemsize, at), INDEX)
        dictionary = dictionary or read_file(f"{uri.rpartition('/')[0]}/{head[4:36].hex()}.dictionary")
        if hashlib.sha256(dictionary).digest() != head[4:36]:
            raise ValueError(f"{uri} was written with another dictionary")
        self.decompress = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).decompress

    def ids(self, row: int) -> np.ndarray:
        """Ids of the document in a row of the index."""
        _, at, size, _ = self.index[row].tolist()
        return np.frombuffer(self.decompress(self.file.read_at(size, at)), ID_TYPE)

    def document(self, doc_id: int) -> np.ndarray:
        row = int(np.searchsorted(self.index["doc_id"], doc_id))
        if row == len(self.index) or self.index["doc_id"][row] != doc_id:
            raise KeyError(doc_id)
        return self.ids(row)


def read_token_files(files: DataFrame, path: str) -> DataFrame:
    """Every document of ``files`` as read from the folder: ``doc_id, start, n_tokens, ids_crc32``."""
    ship_package(files.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for name, start in zip(b["file"], b["start"], strict=True):
                file, rows = TokenFile(f"{path}/{name}"), []
                for i, doc_id in enumerate(file.index["doc_id"].tolist()):
                    ids = file.ids(i)
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.select("file", "start").repartition(max(1, files.sparkSession.sparkContext.defaultParallelism), "file")
    return spread.mapInPandas(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
