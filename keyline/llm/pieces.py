"""SentencePiece encoding with merge-type vocabularies, and decoding.

A text is normalized as its model says, which puts a mark in front of every word, and cut
into words.  Within a word, an agenda holds all neighbouring symbols that the vocabulary
has as one piece.  The pair with the best score (the leftmost of equal ones) is merged
first, and the pairs that it makes with its neighbours join the agenda.  Symbols without a
piece are spelt out in bytes.

No piece of such a vocabulary reaches from one word into the next, so the distinct words of
many documents are encoded once.  The ids of each one are checked against the sentencepiece
library, a batch at a time; a difference ends in an error that names the word.

Defined results: a null or empty text has the end id alone; repeated rows stay; an empty
table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator
from hashlib import sha256
from heapq import heapify, heappop, heappush
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.llm.words import CHUNK_CHARS
from keyline.session import ship_package

#: The mark that stands for a blank.
BLANK = "▁"
ID_TYPE = "<u4"
#: Words of up to so many symbols are merged side by side.
SHORT = 32
#: Documents whose results leave a task together.
BATCH_ROWS = 500


class PieceEncoder:
    """Encoder for one model."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(len(lib))
        names = [lib.id_to_piece(i) for i in every]
        self.byte_ids = [i for i in every if lib.is_byte(i)]
        special = {i for i in every if lib.is_control(i) or lib.is_unknown(i)}.union(self.byte_ids)
        self.ids = {names[i]: i for i in every if i not in special}
        self.order = {names[i]: -lib.get_score(i) for i in every if i not in special and len(names[i]) > 1}
        if len(self.byte_ids) != 256 or lib.normalize("a") != BLANK + "a" or any(re.search(f"[^{BLANK}]{BLANK}", p) for p in self.ids):
            raise ValueError("the model must spell unknown symbols in bytes and mark the start of words")
        self.decimal = list(map(str, every))
        self.first = lib.encode("a")
        self.word = re.compile(f"{BLANK}+[^{BLANK}]*")
        self._number_symbols()

    def _number_symbols(self) -> None:
        """Tables for merging by symbol numbers: of characters, of pairs that make a piece, and their ranks."""
        symbols = {p: n for n, p in enumerate({*self.ids, *chain.from_iterable(self.ids)})}
        self.none = len(symbols)  # stands for no symbol; characters without a piece come after it
        self.of_char = np.arange(sys.maxunicode + 1) + self.none + 1
        for p, n in symbols.items():
            if len(p) == 1 and p in self.ids:
                self.of_char[ord(p)] = n
        halves = ((p, p[:k], p[k:]) for p in self.order for k in range(1, len(p)))
        pairs = {symbols[a] << 32 | symbols[b]: symbols[p] for p, a, b in halves if a in symbols and b in symbols}
        self.pairs = np.array(sorted(pairs))
        self.joined = np.array([pairs[k] for k in self.pairs.tolist()])
        self.rank, self.id_of = np.full(self.none + 1, np.inf), np.zeros(self.none + 1, ID_TYPE)
        for p, n in symbols.items():
            self.rank[n], self.id_of[n] = self.order.get(p, np.inf), self.ids.get(p, 0)

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The symbol that two neighbours make, or none."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.joined[at], self.none)

    def _merge_rows(self, symbols: np.ndarray) -> np.ndarray:
        """Merge the symbols of many words, one in each row; every row ends in a column without a symbol."""
        result, row = np.full_like(symbols, self.none), np.arange(len(symbols))
        agenda = self._join(symbols[:, :-1], symbols[:, 1:])
        while len(row):
            ranks = self.rank[agenda]
            best = ranks.argmin(axis=1)
            going = ranks[np.arange(len(row)), best] < np.inf
            result[row[~going], : symbols.shape[1]] = symbols[~going]
            row, symbols, agenda, best = row[going], symbols[going], agenda[going], best[going]
            each, places = np.arange(len(row)), np.arange(symbols.shape[1] - 1)
            new = agenda[each, best]
            places = places + (places > best[:, None])  # without the right one of the pair
            symbols, agenda = np.take_along_axis(symbols, places, 1), np.take_along_axis(agenda, places[:, :-1], 1)
            symbols[each, best] = new
            inner = best < agenda.shape[1]
            agenda[each[inner], best[inner]] = self._join(new[inner], symbols[each[inner], best[inner] + 1])
            inner = best > 0
            agenda[each[inner], best[inner] - 1] = self._join(symbols[each[inner], best[inner] - 1], new[inner])
        return result

    def _spell(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of symbols, those without a piece in bytes, and how many each has."""
        odd = symbols > self.none
        chars = symbols[odd] - self.none - 1
        size = np.ones(len(symbols), np.int64)
        size[odd] += (chars > 0x7F).astype(int) + (chars > 0x7FF) + (chars > 0xFFFF)
        ids = np.repeat(self.id_of[np.minimum(symbols, self.none)], size)
        text = "".join(map(chr, chars.tolist())).encode()
        ids[np.repeat(odd, size)] = np.array(self.byte_ids, ID_TYPE)[np.frombuffer(text, np.uint8)]
        return ids, size

    def merge(self, word: str) -> list[int]:
        """Ids of one word, mark included, however long it is."""
        order, parts = self.order, list(word)
        last = len(parts) - 1
        after, before = list(range(1, last + 2)), list(range(-1, last))
        agenda = [(order[p], i) for i in range(last) if (p := word[i : i + 2]) in order]
        heapify(agenda)
        while agenda:
            rank, i = heappop(agenda)
            j = after[i]
            if j > last or not parts[i] or order.get(pair := parts[i] + parts[j]) != rank:
                continue  # one of the two has been merged with another since
            parts[i], parts[j] = pair, ""
            after[i] = j = after[j]
            if j <= last:
                before[j] = i
                if (rank := order.get(pair + parts[j])) is not None:
                    heappush(agenda, (rank, i))
            if (h := before[i]) >= 0 and (rank := order.get(parts[h] + pair)) is not None:
                heappush(agenda, (rank, h))
        ids = []
        for part in filter(None, parts):
            own = self.ids.get(part)
            ids += [self.byte_ids[b] for b in part.encode()] if own is None else [own]
        return ids

    def merge_all(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and how many each has."""
        chars = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.of_char[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        begin = np.cumsum(chars) - chars
        size, parts, least = np.zeros(len(words), np.int64), [], 0
        for most in (SHORT // 4, SHORT // 2, SHORT):
            own = np.flatnonzero((chars > least) & (chars <= most))
            inside = np.arange(most + 1) < chars[own, None]
            merged = self._merge_rows(np.where(inside, symbols[np.where(inside, begin[own, None] + np.arange(most + 1), 0)], self.none))
            there = merged != self.none
            ids, each = self._spell(merged[there])
            np.add.at(size, np.repeat(own, there.sum(axis=1)), each)
            parts.append((own, ids))
            least = most
        for i in np.flatnonzero(chars > SHORT).tolist():
            ids = np.array(self.merge(words[i]), ID_TYPE)
            size[i] = len(ids)
            parts.append((np.array([i]), ids))
        begin, result = np.cumsum(size) - size, np.empty(size.sum(), ID_TYPE)
        for own, ids in parts:
            before = np.cumsum(size[own]) - size[own]
            result[np.repeat(begin[own] - before, size[own]) + np.arange(len(ids))] = ids
        return result, size

    def _checked(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """What :meth:`merge_all` returns, after a comparison with the library."""
        ids, size = self.merge_all(words)
        given = self.library.encode(["a" + w.replace(BLANK, " ") for w in words], num_threads=1)  # a text of its own would get another mark
        theirs = np.fromiter(chain.from_iterable(given), np.int64)
        first = np.cumsum(size + len(self.first)) - size - len(self.first)
        theirs = np.delete(theirs, (first[:, None] + np.arange(len(self.first))).ravel())
        if len(theirs) != len(ids) or (theirs != ids).any():
            each = np.split(ids, np.cumsum(size)[:-1])
            wrong = next(w for w, own, x in zip(words, each, given, strict=True) if self.first + own.tolist() != x)
            raise ValueError(f"the library gives other ids for {wrong[:100]!r}; is the vocabulary merge-type?")
        return ids, size

    def _encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of normalized texts; each distinct word is merged once."""
        cut = [self.word.findall(t) for t in texts]
        words = pa.array(chain.from_iterable(cut), pa.large_string()).dictionary_encode()
        ids, size = self._checked(words.dictionary.to_pylist())
        begin, no = np.cumsum(size) - size, words.indices.to_numpy()
        before = np.r_[0, np.cumsum(size[no])]
        flat = ids[np.repeat(begin[no] - before[:-1], size[no]) + np.arange(before[-1])]
        ends = before[np.cumsum([0, *map(len, cut)])].tolist()
        return (flat[a:b] for a, b in pairwise(ends))

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text, without special ones."""
        part, size = [], 0
        for text in texts:
            part.append(self.library.normalize(text or ""))
            size += len(part[-1])
            if size >= CHUNK_CHARS:
                yield from self._encode(part)
                part, size = [], 0
        yield from self._encode(part)


def _each_batch(docs: DataFrame, model: str, columns: Callable[[PieceEncoder, list[np.ndarray]], list[pa.Array]], schema: str) -> DataFrame:
    """``doc_id`` and what ``columns`` makes of the ids of a few texts at a time, end id included."""
    ship_package(docs.sparkSession)
    with open(model, "rb") as f:
        proto = docs.sparkSession.sparkContext.broadcast(f.read())  # of one size, whatever the documents
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(proto.value)
        end = np.array([encoder.library.eos_id()], ID_TYPE)
        for b in batches:
            ids = encoder.encode(b.column("text").to_pylist())
            for at in range(0, len(b), BATCH_ROWS):
                own = [np.r_[x, end] for x in islice(ids, BATCH_ROWS)]
                yield pa.RecordBatch.from_arrays([b.column("doc_id").slice(at, len(own)), *columns(encoder, own)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id, ids`` of every document, with an end id; ``model`` is a ``.model`` file."""

    def columns(encoder: PieceEncoder, ids: list[np.ndarray]) -> list[pa.Array]:
        offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        return [pa.ListArray.from_arrays(offsets, np.concatenate(ids).astype(np.int32))]

    return _each_batch(docs, model, columns, "doc_id long, ids array<int>")


def round_trip(docs: DataFrame, model: str) -> DataFrame:
    """Encode every document and decode its ids; number of ids and SHA-256 of both.

    Ids are summed up as decimal numbers with blanks between them.
    """

    def columns(encoder: PieceEncoder, ids: list[np.ndarray]) -> list[pa.Array]:
        lists = [x.tolist() for x in ids]
        listed = [" ".join([encoder.decimal[i] for i in x]) for x in lists]
        digests = [[sha256(t.encode()).hexdigest() for t in texts] for texts in (listed, encoder.library.decode(lists, num_threads=1))]
        return [pa.array(list(map(len, lists)), pa.int64()), *map(pa.array, digests)]

    return _each_batch(docs, model, columns, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
