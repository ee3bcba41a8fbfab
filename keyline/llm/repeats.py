"""Removal of long byte strings that occur more than once in a corpus, by suffix arrays.

A byte goes when a string of ``LENGTH`` bytes that covers it also starts anywhere
else, in the same document or another.  The search has four steps:

1. *Anchors.*  Among the next ``SPREAD`` positions from a place, the one whose
   eight bytes hash lowest is its anchor.  Equal strings have equal anchors, so a
   string can only repeat where the bytes after its anchor (the core) repeat.
   All places with one anchor form a fragment; anchors are about one byte in 130.
2. *Pre-aggregation.*  Equal fragments count as one with a number.  Fragments whose
   core occurs nowhere else are settled, as are those that meet only themselves.
3. *Suffix arrays.*  The other distinct fragments are dealt out by core into shards
   of bounded size.  Each shard's suffixes are sorted by doubling (Larsson and
   Sadakane) and neighbours compared by Kasai's rule.  Where fragments with one
   core fill several shards, each new shard is looked up in the earlier ones by
   binary search.  Cores of many fragments are first told apart by longer cores.
4. *Removal.*  Repeated places go back to every document that holds the fragment.

Defined results: a null text counts as empty; texts shorter than the length keep
all bytes; repeated rows are copies of each other; an empty table gives no rows;
other columns are ignored.  ``doc_id`` names one text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.session import materialize, ship_package

LENGTH = 400
#: Places that look for one anchor; a power of two.
SPREAD = 256
#: Distinct fragments from which a core is told apart further, and places for each longer core.
MANY_FRAGMENTS, FINE_SPREAD = 2000, 16
#: Bytes of the texts in one suffix array.
SHARD_BYTES = 2_000_000


def _encode(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one big-endian number, zeros after the end."""
    padded = np.r_[data, np.zeros(16, np.uint8)]
    out = np.empty(len(data) + 8, np.uint64)
    for i in range(8):
        part = padded[i : i + (len(padded) - i) // 8 * 8].view(">u8")
        out[i::8] = part[: len(out[i::8])]
    return out[: len(data)]


def anchors(data: bytes, length: int = LENGTH, spread: int = SPREAD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First place, last place and anchor of every fragment of a text."""
    places = len(data) - length + 1
    if places <= 0:
        return (np.empty(0, np.int64),) * 3
    h = _words(np.frombuffer(data, np.uint8)[: places + spread + 6]) * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    least = (h[: places + spread - 1] & np.uint64(0xFFFFFFFF00000000)) | np.arange(places + spread - 1, dtype=np.uint64)
    step = 1
    while step < spread:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    return first, np.r_[first[1:] - 1, places - 1], at[first]


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Order of all suffixes: sorted by eight bytes, then groups of equals by rank, doubling the depth."""
    n = len(data)
    key = _words(data)
    sa = np.argsort(key, kind="stable")
    new = np.r_[True, key[sa[1:]] != key[sa[:-1]]] if n else np.empty(0, bool)
    rank = np.zeros(n, np.int64)
    rank[sa] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    depth = 8
    slots = np.flatnonzero(~(new & np.r_[new[1:], True]))  # of suffixes that still have equals
    while len(slots):
        s = sa[slots]
        after = s + depth
        second = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, n - s - depth)  # beyond the end: shorter first
        key = rank[s] * (2 * n + depth) + second + depth
        order = np.argsort(key, kind="stable")
        s, key = s[order], key[order]
        sa[slots] = s
        new = np.r_[True, key[1:] != key[:-1]]
        rank[s] = np.maximum.accumulate(np.where(new, slots, 0))
        slots = slots[~(new & np.r_[new[1:], True])]
        depth *= 2
    return sa


def _equal_bytes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Leading bytes in which two arrays of big-endian words agree."""
    differ, same = a ^ b, np.zeros(len(a), np.int64)
    for bits in range(0, 64, 8):
        same += differ < np.uint64(1 << bits)
    return same


def common_prefixes(data: np.ndarray, sa: np.ndarray, most: int) -> np.ndarray:
    """Bytes (``most`` at most) that each suffix shares with the one before it in ``sa``.

    By Kasai's rule a suffix shares at least what the suffix one place earlier in the
    text does, less one.  Places are taken in strides that halve, so that all of one
    stride extend their known prefix together.
    """
    n = len(data)
    before = np.full(n, n)
    before[sa[1:]] = sa[:-1]
    words, shared = np.r_[_words(data), np.zeros(most + 8, np.uint64)], np.zeros(n, np.int64)
    for stride in (0, 256, 128, 64, 32, 16, 8, 4, 2, 1):
        i = np.arange(stride, n, 2 * stride or 512)
        known = np.maximum(shared[i - stride] - stride, 0) if stride else np.zeros(len(i), np.int64)
        going = np.flatnonzero((before[i] < n) & (known < most))
        while len(going):
            a, b = i[going] + known[going], before[i[going]] + known[going]
            same = np.minimum(_equal_bytes(words[a], words[b]), n - np.maximum(a, b))
            known[going] += same
            going = going[(same == 8) & (known[going] < most)]
        shared[i] = np.minimum(known, most)
    return shared[sa]


class Shard:
    """A suffix array over some fragments, and which of their places start a repeated string."""

    def __init__(self, fragments: list[bytes], length: int):
        sizes = np.array([len(f) for f in fragments])
        self.starts, self.length = np.cumsum(sizes) - sizes, length
        self.data = np.frombuffer(b"".join(fragments), np.uint8)
        inside = np.ones(len(self.data), bool)
        for end in (self.starts + sizes).tolist():  # a string must not run into the next fragment
            inside[end - length + 1 : end] = False
        sa = suffix_array(self.data)
        run = np.cumsum(common_prefixes(self.data, sa, length) < length)
        valid = inside[sa]
        self.places, run = sa[valid], run[valid]  # of whole strings, in order
        self.repeated = np.zeros(len(self.data), bool)
        self.repeated[self.places] = np.bincount(run)[run] > 1
        self.words = np.r_[_words(self.data), np.zeros(length, np.uint64)]

    def merge(self, other: Shard) -> None:
        """Mark the strings that both shards hold, found by binary search."""
        n = len(self.places)
        low, high, hit = np.zeros(n, np.int64), np.full(n, len(other.places)), np.full(n, -1)
        while len(left := np.flatnonzero((low < high) & (hit < 0))):
            middle = (low[left] + high[left]) // 2
            a, b = self.places[left], other.places[middle]
            shared, going = np.zeros(len(a), np.int64), np.arange(len(a))
            while len(going):
                same = _equal_bytes(self.words[a[going] + shared[going]], other.words[b[going] + shared[going]])
                shared[going] += same
                going = going[(same == 8) & (shared[going] < self.length)]
            equal, at = shared >= self.length, np.minimum(shared, self.length - 1)
            above = self.data[a + at] > other.data[b + at]
            hit[left[equal]] = middle[equal]
            low[left[above & ~equal]] = middle[above & ~equal] + 1
            high[left[~above & ~equal]] = middle[~above & ~equal]
        # Where the other shard holds a string several times, all of its places are marked already.
        self.repeated[self.places[hit >= 0]] = True
        other.repeated[other.places[hit[hit >= 0]]] = True

    def ranges(self) -> Iterator[tuple[int, int, int]]:
        """Fragment number, first and last repeated place within it."""
        edge = np.diff(np.r_[False, self.repeated, False].astype(np.int8))
        first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1
        number = np.searchsorted(self.starts, first, "right") - 1
        begin = self.starts[number]
        yield from zip(number.tolist(), (first - begin).tolist(), (last - begin).tolist(), strict=True)


def _hash(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data) - (1 << 63)


def _joined(frames: Iterator[pd.DataFrame], rows: int = 50_000) -> Iterator[pd.DataFrame]:
    """The same rows in fewer frames."""
    kept, n = [], 0
    for f in frames:
        kept.append(f)
        n += len(f)
        if n >= rows:
            yield pd.concat(kept, ignore_index=True)
            kept, n = [], 0
    if kept:
        yield pd.concat(kept, ignore_index=True)


def find_fragments(docs: DataFrame, length: int = LENGTH, spread: int = SPREAD) -> DataFrame:
    """Fragments of every document: ``doc_id, first, last, at`` and the hashes ``core, fragment``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for doc_id, text in zip(b["doc_id"], b["text"], strict=True):
                data = _encode(text)
                first, last, at = anchors(data, length, spread)
                if len(first):
                    core = [_hash(data[a : a + length - spread + 1]) for a in at.tolist()]
                    whole = [_hash(data[a : z + length]) for a, z in zip(first.tolist(), last.tolist(), strict=True)]
                    yield pd.DataFrame({"doc_id": doc_id, "first": first, "last": last, "at": at, "core": core, "fragment": whole})

    return docs.select("doc_id", "text").mapInPandas(
        lambda batches: _joined(run(batches)), "doc_id long, first int, last int, at int, core long, fragment long"
    )


def _cut(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Bytes of the wanted fragments: ``key`` (what they are dealt out by), ``core, fragment, skip, data``.

    Fragments of a core that many share are cut into pieces whose places lie within
    ``FINE_SPREAD`` of each other, so that their key covers nearly the whole string.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for text, places in zip(b["text"], b["places"], strict=True):
                data = _encode(text)
                for p in places:
                    first, last, at, ids = p["first"], p["last"], p["at"], (p["core"], p["fragment"])
                    if not p["many"]:
                        out.append((p["core"], *ids, 0, data[first : last + length]))
                        continue
                    for k in range((at - last) // FINE_SPREAD, (at - first) // FINE_SPREAD + 1):
                        high, low = at - FINE_SPREAD * k, at - FINE_SPREAD * (k + 1) + 1
                        a, z = max(first, low), min(last, high)
                        out.append((_hash(b"%d:" % k + data[high : low + length]), *ids, a - first, data[a : z + length]))
            yield pd.DataFrame(out, columns=["key", "core", "fragment", "skip", "data"])

    texts = docs.select("doc_id", "text").join(wanted.hint("shuffle_hash"), "doc_id").select("text", "places")
    return texts.mapInPandas(run, "key long, core long, fragment long, skip int, data binary")


def deal(rows: Iterator[tuple], shard_bytes: int) -> Iterator[list[list[tuple]]]:
    """Rows sorted by their first field, as lists of shards that must meet each other.

    Usually that is one shard with several whole keys; a key with more bytes than
    a shard takes gets several of its own.  A row alone with its key is left out.
    """
    shared, shared_size = [], 0
    for _, group in groupby(rows, key=itemgetter(0)):
        shards, size = [[]], 0
        for row in group:
            if size >= shard_bytes:
                shards.append([])
                size = 0
            shards[-1].append(row)
            size += len(row[-1])
        if len(shards) > 1:
            yield shards
        elif len(shards[0]) > 1:
            shared += shards[0]
            shared_size += size
            if shared_size >= shard_bytes:
                yield [shared]
                shared, shared_size = [], 0
    if shared:
        yield [shared]


def _compare(fragments: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Repeated places within the fragments, by suffix arrays: ``core, fragment, from, to``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for b in batches for row in b.itertuples(index=False, name=None))
        for lists in deal(rows, shard_bytes):
            shards: list[Shard] = []
            for part in lists:
                shard = Shard([r[-1] for r in part], length)
                for other in shards:
                    shard.merge(other)
                shards.append(shard)
            out = [
                (part[i][1], part[i][2], part[i][3] + a, part[i][3] + z)
                for part, shard in zip(lists, shards, strict=True)
                for i, a, z in shard.ranges()
            ]
            yield pd.DataFrame(out, columns=["core", "fragment", "from", "to"])

    return fragments.repartition("key").sortWithinPartitions("key").mapInPandas(run, "core long, fragment long, from int, to int")


def repeated_ranges(docs: DataFrame, length: int = LENGTH, spread: int = SPREAD, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Byte ranges that repeated strings cover: ``doc_id, ranges`` (from, to; exclusive, may overlap)."""
    ship_package(docs.sparkSession)
    found = materialize(find_fragments(docs, length, spread), "fragments")
    cores = found.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core")
    found = materialize(found.join(cores, "core"), "shared-fragments")
    place = F.struct("doc_id", "first", "last", "at")
    distinct = found.groupBy("core", "fragment").agg(F.count("*").alias("n"), F.min(place).alias("place"))
    kinds = distinct.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1")
    wanted = distinct.join(kinds, "core").groupBy("place.doc_id").agg(
        F.collect_list(F.struct("place.first", "place.last", "place.at", "core", "fragment", (F.col("kinds") > MANY_FRAGMENTS).alias("many"))).alias("places")
    )
    compared = _compare(_cut(docs, wanted, length), length, shard_bytes)
    copies = distinct.where("n > 1").select("core", "fragment", F.lit(0).alias("from"), (F.col("place.last") - F.col("place.first")).alias("to"))
    marks = materialize(compared.union(copies), "repeated-places")
    begin, end = F.col("first") + F.col("from"), F.col("first") + F.col("to") + length
    return found.join(marks, ["core", "fragment"]).groupBy("doc_id").agg(
        F.collect_set(F.struct(begin.alias("from"), end.alias("to"))).alias("ranges")
    )


def remove_repeats(docs: DataFrame, length: int = LENGTH, spread: int = SPREAD, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """What is left of every document: ``doc_id, n_bytes, n_removed, n_spans, kept`` (binary)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for doc_id, text, ranges in zip(b["doc_id"], b["text"], b["ranges"], strict=True):
                data, kept, at, spans = _encode(text), [], 0, 0
                for begin, end in sorted((r["from"], r["to"]) for r in (ranges if ranges is not None else ())):
                    if begin > at or not spans:
                        kept.append(data[at:begin])
                        spans += 1
                    at = max(at, end)
                kept = b"".join([*kept, data[at:]])
                out.append((doc_id, len(data), len(data) - len(kept), spans, kept))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    ranges = materialize(repeated_ranges(docs, length, spread, shard_bytes), "repeated-ranges")
    rows = docs.select("doc_id", "text").join(ranges.hint("shuffle_hash"), "doc_id", "left")
    return rows.mapInPandas(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
