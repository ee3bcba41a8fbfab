"""Encoding many texts through the ids of their distinct words."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words whose ids an encoder remembers, and characters that it encodes at once.
KNOWN_WORDS, CHUNK_CHARS = 400_000, 4_000_000


class WordEncoder(dict):
    """Ids by word, serialized; a subclass says how one word is encoded."""

    id_type = "<u2"

    def word_ids(self, word: str) -> list[int]:
        raise NotImplementedError

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.word_ids(word), self.id_type).tobytes()
        if len(self) < KNOWN_WORDS:
            self[word] = ids
        return ids

    def encode_words(self, texts: list[str], between: str) -> Iterator[bytes]:
        """Serialized ids of each text, whose words ``between`` parts; each distinct word is looked up once."""
        for part in _chunks(texts):
            split = pc.split_pattern(pa.array(part, pa.large_string()), between)
            words = split.flatten().dictionary_encode()
            ids = [self[w] for w in words.dictionary.to_pylist()]
            size = np.fromiter(map(len, ids), np.int64, len(ids)) // np.dtype(self.id_type).itemsize
            begin, no = np.cumsum(size) - size, words.indices.to_numpy()
            before = np.r_[0, np.cumsum(size[no])]
            place = np.repeat(begin[no] - before[:-1], size[no]) + np.arange(before[-1])
            flat = np.frombuffer(b"".join(ids), self.id_type)[place]
            ends = before[split.offsets.to_numpy()].tolist()
            yield from (flat[a:b].tobytes() for a, b in pairwise(ends))


def _chunks(texts: list[str]) -> Iterator[list[str]]:
    """The texts in lists of about ``CHUNK_CHARS`` characters."""
    part, size = [], 0
    for t in texts:
        part.append(t)
        size += len(t)
        if size >= CHUNK_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part
