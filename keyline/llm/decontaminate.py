"""Benchmark decontamination: documents that hold a benchmark item, up to some edits.

Texts are compared as sequences of words: what stands between white space, in lower
case and without anything but letters and digits.  An
item leaks into a document when some stretch of the document turns into the item with
at most ``MAX_EDITS`` edits per word of the item.  The search has three steps for
every item-sized window of every document:

1. *Count filter.*  Of an item's rarest words, as many as edits are allowed and
   ``HELD`` more, a matching window still holds ``HELD``.  Other windows are passed
   over.  Which words are rare is counted in the texts at hand; any choice is safe.
2. *Embedding and sampling.*  A random walk (after Chakraborty, Goldenberg and
   Koucky) copies words from the window, moving on or staying by a random bit per
   step and word.  Few edits between two texts become few differing places between
   their walks.  Each repetition takes a new walk and samples some of its places as
   a key; a window and an item with one key are candidates.  The repetitions are as
   many as edited copies of the items themselves need to reach ``RECALL``.  Long items
   may not get there in ``REPETITIONS``; all windows that hold enough of their words are
   candidates instead.
3. *Verification.*  Candidates are settled by their exact edit distance.

The benchmark goes through in blocks of ``BLOCK_ITEMS`` items, each of which reads the
documents once; only one block at a time is held in memory.

Defined results: a null or wordless text or item leaks nowhere; items and documents
that occur twice give a row each time they match; an empty table on either side gives no
rows; other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.session import ship_package

MAX_EDITS = 0.2
RECALL = 0.98
#: Places of a walk that make up a key, and the repetitions after which sampling is given up.
SAMPLED, REPETITIONS = 2, 64
BLOCK_ITEMS = 2000
#: Words of an item that a window must hold at least, out of the item's rarest ones.
HELD = 3
#: Characters of the texts that are searched at once, and tokens whose word is remembered.
CHUNK_CHARS, KNOWN_TOKENS = 32_000_000, 300_000
_NO_WORD = re.compile(r"[\W_]+")
SCHEMA = "doc_id long, item_id long, edits int, item_words int"
FOUND = pa.schema({"doc_id": pa.int64(), "item_id": pa.int64(), "edits": pa.int32(), "item_words": pa.int32()})


def words(text: str | None) -> list[str]:
    return [w for t in (text or "").lower().split() if (w := _NO_WORD.sub("", t))]


class Numbers(dict):
    """Number of the word in a token; -1 where there is none."""

    def __init__(self, ids: dict[str, int]):
        super().__init__(ids)
        self.ids, self.unknown = ids, len(ids)

    def __missing__(self, token: str) -> int:
        word = _NO_WORD.sub("", token)
        number = self.ids.get(word, self.unknown) if word else -1
        if len(self) < KNOWN_TOKENS:
            self[token] = number
        return number


def edits_within(item: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Least edits that turn some stretch of each row of ``texts`` into ``item``."""
    width = np.arange(texts.shape[1] + 1)
    row = np.zeros((len(texts), len(width)), np.int64)
    for i, word in enumerate(item, 1):
        new = np.empty_like(row)
        new[:, 0] = i
        new[:, 1:] = np.minimum(row[:, :-1] + (texts != word), row[:, 1:] + 1)
        row = np.minimum.accumulate(new - width, axis=1) + width
    return row.min(axis=1)


class Size:
    """Items of nearly one length, with the walks and sampled places for their windows."""

    def __init__(self, items: list[tuple[int, np.ndarray]], n_words: int, seed: int):
        self.items = items
        self.window = max(len(w) for _, w in items)
        self.edits = [int(MAX_EDITS * len(w)) for _, w in items]
        #: The most words of a matching stretch.
        self.longest = self.window + max(self.edits)
        self.rng = np.random.default_rng(seed)
        self.n_words, self.tables = n_words, []
        texts = np.full((len(items), self.window), n_words)
        for row, (_, w) in zip(texts, items, strict=True):
            row[: len(w)] = w
        missed = np.ones(8 * len(items), bool)
        copies = np.concatenate([self._edited(texts) for _ in range(8)])
        while len(self.tables) < REPETITIONS and missed.mean() > 1 - RECALL:
            steps = np.sort(self.rng.choice(2 * self.window, min(SAMPLED, 2 * self.window), replace=False))
            # A random hash of words for each step, whose first bit says whether the walk moves on.
            moves = self.rng.integers(0, 2**64, (steps[-1] + 1, 2), dtype=np.uint64)
            mix = self.rng.integers(1, 2**62, len(steps), dtype=np.uint64) | np.uint64(1)
            table = (steps, moves, mix)
            keys = self._keys(texts.ravel(), np.arange(len(items)) * self.window, table)
            missed &= self._keys(copies.ravel(), np.arange(len(copies)) * self.window, table) != np.tile(keys, 8)
            order = np.argsort(keys, kind="stable")
            self.tables.append((table, keys[order], order))
        #: Whether the walks find the items; if not, every window that passes the count filter is verified.
        self.sampled = missed.mean() <= 1 - RECALL

    def _edited(self, texts: np.ndarray) -> np.ndarray:
        """The items with as many random edits as are allowed."""
        out = np.full_like(texts, self.n_words)
        for row, (_, w), k in zip(out, self.items, self.edits, strict=True):
            new = w.tolist()
            for _ in range(k):
                at, kind = int(self.rng.integers(0, len(new))), int(self.rng.integers(0, 3))
                new[at : at + (kind > 0)] = [] if kind == 1 else [self.n_words - 1]
            row[: len(new)] = new[: len(row)]
        return out

    def _keys(self, text: np.ndarray, starts: np.ndarray, table: tuple) -> np.ndarray:
        """Sampled places of the walks that begin at ``starts``, hashed to one number each."""
        steps, moves, mix = table
        at, key, taken = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.uint64), 0
        for step in range(steps[-1] + 1):
            word = np.where(at < self.window, text[np.minimum(starts + at, len(text) - 1)], self.n_words)
            if step == steps[taken]:
                key = (key + word.astype(np.uint64) + np.uint64(1)) * mix[taken]
                key ^= key >> np.uint64(31)
                taken += 1
            at += ((word.astype(np.uint64) * moves[step, 0] + moves[step, 1]) >> np.uint64(63)).astype(np.int64)
        return key

    def windows(self, text: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Windows that hold enough of an item's rarest words, as start times number of items plus item."""
        chosen = [np.unique(w) for _, w in self.items]
        # Without walks to thin them out, windows have to hold more.
        held = [HELD if self.sampled else max(HELD, k) for k in self.edits]
        chosen = [w[np.argsort(counts[w], kind="stable")][: k + h] for w, k, h in zip(chosen, self.edits, held, strict=True)]
        least = np.array([len(w) - k for w, k in zip(chosen, self.edits, strict=True)])
        # An item of few different words: any window may match.
        anywhere = np.flatnonzero(least < 1)
        always = (np.arange(len(text) - self.longest)[:, None] * len(self.items) + anywhere).ravel()
        least = np.maximum(least, 1)
        word, item = np.concatenate(chosen), np.repeat(np.arange(len(chosen)), [len(w) for w in chosen])
        order = np.argsort(word, kind="stable")
        word, item = word[order], item[order]
        flags = np.zeros(self.n_words + 1, bool)
        flags[word] = True
        at = np.flatnonzero(flags[text])
        low, high = np.searchsorted(word, text[at]), np.searchsorted(word, text[at], "right")
        n = high - low
        at, item = np.repeat(at, n), item[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
        order = np.argsort(item, kind="stable")
        at, item = at[order], item[order]
        last = np.arange(len(at)) + least[item] - 1
        ok = np.flatnonzero(last < len(at))
        ok = ok[(item[last[ok]] == item[ok]) & (at[last[ok]] - at[ok] < self.longest)]
        first, end = np.maximum(at[last[ok]] - self.longest + 1, 0), at[ok] + 1
        n = end - first
        starts = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.unique(np.r_[always, starts * len(self.items) + np.repeat(item[ok], n)])

    def _alike(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Windows and items that share a key, numbered like :meth:`windows`."""
        found = []
        for table, keys, order in self.tables:
            own = self._keys(text, starts, table)
            low, high = np.searchsorted(keys, own), np.searchsorted(keys, own, "right")
            while len(hit := np.flatnonzero(low < high)):
                found.append(starts[hit] * len(self.items) + order[low[hit]])
                low[hit] += 1
        return np.unique(np.concatenate(found)) if found else starts[:0]

    def matches(self, text: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Place, item number and edits of the items found in ``text``, which ends in padding."""
        pairs = self.windows(text, counts)
        if self.sampled:
            pairs = self._alike(text, np.unique(pairs // len(self.items)))
        for no in np.unique(pairs % len(self.items)):
            at = pairs[pairs % len(self.items) == no] // len(self.items)
            item, k = self.items[no][1], self.edits[no]
            at = np.unique(at // (k + 1)) * (k + 1)  # one stretch of text for places next to each other
            around = at[:, None] + np.arange(-k, len(item) + 3 * k + 1)
            near = np.where(around >= 0, text[np.clip(around, 0, len(text) - 1)], self.n_words)
            edits = edits_within(item, near)
            yield from ((int(a), int(no), int(e)) for a, e in zip(at, edits, strict=True) if e <= k)


class Block:
    """The index of one block of items."""

    def __init__(self, items: list[tuple[int, str | None]], seed: int = 1):
        split = [(i, w) for i, t in items if (w := words(t))]
        seen = Counter(w for _, x in split for w in set(x))
        ids = {w: i for i, w in enumerate(seen)}
        self.numbers = Numbers(ids)
        self.unknown = len(seen)  # stands for all other words
        by_size: dict[int, list] = {}
        for i, x in split:  # lengths within an eighth of each other share their windows
            by_size.setdefault(int(np.log(len(x)) / np.log(1.125)), []).append((i, np.array([ids[w] for w in x])))
        self.sizes = [Size(x, self.unknown + 1, seed + n) for n, x in sorted(by_size.items())]

    def search(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, int]]:
        """Row, item id, edits and item words of every leak in ``texts``; the best one of each item and row."""
        gap = np.full(2 * max((s.longest for s in self.sizes), default=0), self.unknown + 1)
        parts, starts, at = [], [], 0
        for t in texts:
            tokens = (t or "").lower().split()
            own = np.fromiter(map(self.numbers.__getitem__, tokens), np.int64, len(tokens))
            parts += [own[own >= 0], gap]  # no stretch reaches from one text into the next
            starts.append(at)
            at += len(parts[-2]) + len(gap)
        text = np.concatenate(parts)
        counts = np.bincount(text, minlength=self.unknown + 2)
        best: dict[tuple[int, int, int], int] = {}
        for n, size in enumerate(self.sizes):
            for place, no, edits in size.matches(text, counts):
                key = (int(np.searchsorted(starts, place, "right")) - 1, n, no)
                best[key] = min(edits, best.get(key, edits))
        for (row, n, no), edits in best.items():
            item, x = self.sizes[n].items[no]
            yield row, item, edits, len(x)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items (``item_id, text``) found in documents (``doc_id, text``).

    Returns ``doc_id, item_id, edits, item_words``: one row per document and item.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def search(block: Block) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                size = np.cumsum(pc.fill_null(pc.utf8_length(b.column("text")), 0).to_numpy()) // CHUNK_CHARS
                for part in np.split(np.arange(b.num_rows), np.flatnonzero(np.diff(size)) + 1):
                    rows = b.take(pa.array(part))
                    ids = rows.column("doc_id").to_pylist()
                    found = [(ids[r], *x) for r, *x in block.search(rows.column("text").to_pylist())]
                    yield pa.RecordBatch.from_pylist([dict(zip(FOUND.names, x, strict=True)) for x in found], FOUND)

        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)

    items = ((r["item_id"], r["text"]) for r in benchmark.select("item_id", "text").toLocalIterator())
    found = []
    while block := list(islice(items, BLOCK_ITEMS)):
        found.append(search(Block(block)))
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], SCHEMA)
