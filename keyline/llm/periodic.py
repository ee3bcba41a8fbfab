"""Stretches of a text that repeat themselves with a fixed period, and the text without the repeats.

A *run* is a stretch of consecutive words in which words ``period`` apart are equal, at
least two periods and ``MIN_LENGTH`` words long, that no neighbouring word extends; its
period is the smallest one.  The words of a text are read once, in order.  Each word's
earlier occurrences carry on the match at their lag; a match that ends after enough
words is a run, which is noted at once.

What keeps the table of open matches small, without losing a run:

* Every run matches at least ``WINDOW`` words with those one period before, so only
  windows of that many words are looked up.  Texts without a repeated window end there.
* A match opens where the word before it differs, and only if the window where it would
  first be long enough agrees, too.  With a lag of a window or more, the window before
  the match comes again one period later, so places where it is unique open none.
* In a periodic stretch, multiples of the period match as long as the period itself.
  They are not opened.

Words are runs of anything but ASCII white space.  Defined results: a null text has no
words; every row gives one row, repeated rows and missing ids included; an empty table
gives no rows; other columns are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.session import ship_package

MIN_LENGTH = 12
#: The least match of a run: MIN_LENGTH less the period, or the period, whichever is more.
WINDOW = MIN_LENGTH // 2
RUN = "struct<start:long,length:long,period:long>"


def _numbered(keys: np.ndarray) -> np.ndarray:
    """The same number for equal keys, from 0."""
    return np.unique(keys, return_inverse=True)[1]


def _windows(ids: np.ndarray) -> np.ndarray | None:
    """A number for the ``WINDOW`` words from each place, equal for equal words; None if none repeats."""
    n = len(ids)
    pairs = _numbered(ids[:-1] * n + ids[1:])
    if pairs.max(initial=0) == len(pairs) - 1:
        return None
    fours = _numbered(pairs[:-2] * n + pairs[2:])
    sixes = _numbered(fours[:-2] * n + pairs[4:])
    return sixes if sixes.max(initial=0) < len(sixes) - 1 else None


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run, by start, then period."""
    n = len(words)
    if n < MIN_LENGTH:
        return []
    numbers: dict[bytes, int] = {}
    ids = [numbers.setdefault(w, len(numbers)) for w in words]
    windows = _windows(np.array(ids, np.int64))
    if windows is None:
        return []
    often = np.bincount(windows)[windows] > 1
    repeated = np.flatnonzero(often).tolist()
    at = windows.tolist()
    seen: dict[int, dict[int, list[int]]] = defaultdict(dict)  # places of a window, by the word before it
    opened: dict[int, int] = {}  # where the match at a lag began
    lags: dict[int, list[int]] = defaultdict(list)  # open lags by the start of their stretch
    found: dict[tuple[int, int], int] = {}

    def close(lag: int, i: int) -> None:
        """The match ends before the last word of the window at ``i``."""
        begin, end = opened.pop(lag), i + WINDOW - 1
        start = begin - lag
        lags[start].remove(lag)
        if end - begin >= lag and end - start >= MIN_LENGTH:
            found[start, end] = min(lag, found.get((start, end), lag))

    last = -1
    for i in repeated:
        if opened and i > last + 1:
            for lag in list(opened):
                close(lag, last + 1)
        window, last = at[i], i
        if opened:
            for lag in [lag for lag in opened if at[i - lag] != window]:
                close(lag, i)
        before = ids[i - 1] if i else -1
        places = seen[window]
        if i >= WINDOW and often[i - WINDOW]:  # where the word before is the same, the match is open already
            earlier = [j for word, own in places.items() if word != before for j in own]
        else:
            earlier = [j for j in range(max(0, i - WINDOW + 1), i) if at[j] == window and (not j or ids[j - 1] != before)]
        for j in earlier:
            lag = i - j
            enough = i + max(lag, MIN_LENGTH - lag) - WINDOW
            if enough < len(at) and at[enough] == at[enough - lag] and all(lag % x for x in lags[j]):
                opened[lag] = i
                lags[j].append(lag)
        places.setdefault(before, []).append(i)
    for lag in list(opened):
        close(lag, last + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run holds after its first period."""
    if not runs:
        return words
    drop = np.zeros(len(words), bool)
    for start, length, period in runs:
        drop[start + period : start + length] = True
    return [w for w, gone in zip(words, drop.tolist(), strict=True) if not gone]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` of every document: its runs by start, and its other words joined by blanks."""
    ship_package(docs.sparkSession)
    runs_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            runs, rest = [], []
            for text in b.column("text").to_pylist():
                words = (text or "").encode().split()
                found = find_runs(words)
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                rest.append(b" ".join(collapse(words, found)))
            columns = [b.column("doc_id"), pa.array(runs, runs_type), pa.array(rest, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, runs array<{RUN}>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest one, and digests of all runs and of the collapsed text, for every document."""
    found = periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("s"), (-r["period"]).alias("p"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    lines = F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise("")
    return found.withColumns({"longest": longest, "lines": lines}).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.s")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.p")).alias("period"),
        F.expr("longest.length * 1000 div -longest.p").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
