"""Near-duplicate documents by SimHash and a Gray-order hierarchical index.

A document's fingerprint takes, bit by bit, the majority of the 64-bit hashes of
its word shingles.  Documents whose fingerprints differ in few bits are linked,
and linked documents form groups.

The index finds all pairs of fingerprints within the distance:

* Only distinct fingerprints enter it, so copies cost nothing more.
* Upper nodes hold a masked bit pattern.  The 64 bits are cut into blocks, two
  more than may differ, so that fingerprints within the distance agree on two whole
  blocks; each fingerprint goes below one upper node for every choice of two.
  Upper nodes are what Spark shuffles by.
* Below an upper node, fingerprints are sorted by their rank in Gray order, in
  which neighbours share most bits.  Every eight of them form a node that
  keeps the bits they share, eight such nodes the next, and so on.
* The search walks down pairs of nodes and adds up the differences between shared
  bits.  A pair beyond the distance is dropped with everything below it.

Defined results: a text without words (or null) has fingerprint zero and is
linked like any other; repeated rows stay; an empty table gives no rows; other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.llm.components import connected_components
from keyline.session import materialize, ship_package

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
FANOUT = 8


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text over word shingles; words end at ASCII white space, A-Z count as a-z."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(words, len(tokens)) - 1
    pairs = zip(starts[: len(tokens) - last].tolist(), ends[last:].tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in pairs], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (a signed long) of every row."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:  # not through pandas, where one missing id turns the others into floats
            prints = pa.array([fingerprint(t, words) for t in b.column("text").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), prints], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def upper_masks(distance: int) -> list[int]:
    """Bit masks of the upper nodes, as signed longs: every choice of two blocks."""
    edges = [round(64 * i / (distance + 2)) for i in range(distance + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [x | y for x, y in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Position of each 64-bit value in Gray order (the prefix parity of its bits)."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_pairs(prints: np.ndarray, root: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs within ``distance`` below the same root.

    ``prints`` lie in Gray order below each root, and roots lie together.
    """
    if not len(prints):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    starts = np.flatnonzero(np.r_[True, root[1:] != root[:-1]])
    sizes = np.diff(np.r_[starts, len(root)])
    # Levels from the fingerprints up to one node per root: bits that are one in all, bits that are one in any, first child.
    levels = [(prints, prints, None)]
    while sizes.max() > 1:
        all_, any_, _ = levels[-1]
        above = -(-sizes // FANOUT)
        within = np.arange(above.sum()) - np.repeat(np.cumsum(above) - above, above)
        first = np.repeat(np.cumsum(sizes) - sizes, above) + FANOUT * within
        levels.append((np.bitwise_and.reduceat(all_, first), np.bitwise_or.reduceat(any_, first), np.r_[first, len(all_)]))
        sizes = above
    a = b = np.arange(len(starts))
    for (all_, any_, _), (_, _, first) in zip(levels[-2::-1], levels[:0:-1], strict=True):
        # Children of the pairs kept so far; a node paired with itself gives each pair of children once.
        wide, high = first[a + 1] - first[a], first[b + 1] - first[b]
        each = wide * high
        pair = np.repeat(np.arange(len(a)), each)
        k = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        a, b = first[a][pair] + k // high[pair], first[b][pair] + k % high[pair]
        keep = a <= b
        a, b = a[keep], b[keep]
        shared = ~(all_[a] ^ any_[a]) & ~(all_[b] ^ any_[b])
        keep = np.bitwise_count((all_[a] ^ all_[b]) & shared) <= distance
        a, b = a[keep], b[keep]
    return a[a < b], b[a < b]


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index that each of ``n`` nodes is connected with."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        if (label[a] == least).all() and (label[b] == least).all():
            return label
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]


def links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Edges ``a, b`` that connect the same nodes as all links of ``prints`` (``fingerprint, node``) do."""
    ship_package(prints.sparkSession)
    masks = F.array(*[F.struct(F.lit(i).alias("no"), F.lit(m).cast("long").alias("mask")) for i, m in enumerate(upper_masks(distance))])
    below = prints.select("fingerprint", "node", F.explode(masks).alias("m")).select(
        F.col("m.no").alias("no"), F.col("fingerprint").bitwiseAND(F.col("m.mask")).alias("pattern"), "fingerprint", "node"
    )

    def search(part: pd.DataFrame) -> pd.DataFrame:
        prints, node = part["fingerprint"].to_numpy().view(np.uint64), part["node"].to_numpy()
        root = np.unique(part[["no", "pattern"]].to_numpy(), axis=0, return_inverse=True)[1].ravel()
        order = np.lexsort((gray_rank(prints), root))
        a, b = close_pairs(prints[order], root[order], distance)
        label, node = _forest(len(node), a, b), node[order]
        moved = np.flatnonzero(label != np.arange(len(label)))
        return pd.DataFrame({"a": node[moved], "b": node[label[moved]]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for part in batches:  # a node's rows lie together, but a batch may end within them
            part = part if rest is None else pd.concat([rest, part], ignore_index=True)
            last = part.iloc[-1]
            open_ = (part["no"] == last["no"]) & (part["pattern"] == last["pattern"])
            rest = part[open_]
            yield search(part[~open_])
        if rest is not None:
            yield search(rest)

    sorted_ = below.repartition("no", "pattern").sortWithinPartitions("no", "pattern")
    return sorted_.mapInPandas(run, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Group of every document: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``.

    ``component_id`` is the smallest doc_id that links reach, itself included.
    """
    prints = materialize(fingerprints(docs, words), "fingerprints")
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    # Written first: each pass over the edges would search the index again.
    groups = connected_components(materialize(links(nodes, distance), "links"))
    named = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
