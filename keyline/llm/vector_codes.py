"""Short codes for vectors: product quantization with an equal-average search.

A vector is cut into equal consecutive parts.  Each part position has a codebook of
``ENTRIES`` entries, and a part is stored as the index of its nearest entry, so a vector
of 64 numbers becomes 16 bytes.  Codebooks start from the vectors with the smallest ids
and are moved to the means of their parts ``ROUNDS`` times.  Components are whole numbers
(``floor(256 * x)``), so that results do not depend on the order of additions.

The search for the nearest entry uses that ``(sum of x - sum of y)**2 / dimension`` never
exceeds the squared distance of x and y.  Entries are sorted by the sum of their components,
and each part looks outward from its own sum until that bound is beyond its best distance.

Only codebooks and their sums pass through the driver, ``PARTS * ENTRIES`` rows however
many vectors there are; tasks add up their own vectors first.

Defined results: vectors that are null, hold a null or non-finite component, or differ in
length from the one with the smallest id are left out; a length that the parts don't divide
is an error.  Components are held to +-2**22 by the length of a part, so that squares fit a long.
With fewer vectors than entries, codebooks are shorter.  Ties go to the lower index; repeated rows stay; rows
without an id are coded, but start no entry; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.session import materialize, ship_package

PARTS, ENTRIES, ROUNDS = 16, 64, 2
SCALE = 256
_FAR = np.iinfo(np.int64).max

#: Entries of each part position.
Codebooks = list[np.ndarray]


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry of ``book`` for each row of ``parts``, and the squared distance."""
    dims, sums = parts.shape[1], book.sum(axis=1)
    order = np.argsort(sums, kind="stable")
    sums = np.r_[-_FAR, sums[order], _FAR]  # ends that no search passes
    own = parts.sum(axis=1)
    best, index = np.full(len(parts), _FAR), np.full(len(parts), len(book))
    row, above = np.arange(len(parts)), np.searchsorted(sums, own)
    below = above - 1
    while True:
        at = own[row]
        down = (below > 0) & ((above > len(book)) | (at - sums[below] <= sums[above] - at))
        place = np.where(down, below, above)
        left = (place > 0) & (place <= len(book))
        gap = np.where(left, at - sums[np.where(left, place, 1)], 0)
        left &= gap * gap <= np.minimum(best[row], _FAR // dims) * dims
        if not left.any():
            return index, best
        row, place, down, below, above = row[left], place[left], down[left], below[left], above[left]
        entry = order[place - 1]
        distance = ((parts[row] - book[entry]) ** 2).sum(axis=1)
        better = (distance < best[row]) | ((distance == best[row]) & (entry < index[row]))
        best[row[better]], index[row[better]] = distance[better], entry[better]
        below, above = below - down, above + ~down


def _whole(vectors: pa.Array, parts: int) -> np.ndarray:
    """Whole components of an Arrow list column, by vector, part and position."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    most = 2**30 * len(vectors) * parts // max(len(flat), 1)
    return np.floor(np.clip(flat * SCALE, -most, most)).astype(np.int64).reshape(len(vectors), parts, -1)


def _usable(vectors: DataFrame, column: str) -> DataFrame:
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.where(F.col(column).isNotNull() & finite)


def _moved(vectors: DataFrame, column: str, books: Codebooks) -> Codebooks:
    """Every entry at the mean of the parts nearest to it, rounded down; unused entries stay."""
    dims = books[0].shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(books), len(books[0]), dims + 1), np.int64)
        for b in batches:
            whole = _whole(b.column(0), len(books))
            for p, book in enumerate(books):
                index, _ = nearest(whole[:, p], book)
                np.add.at(sums[p], index, np.c_[whole[:, p], np.ones(len(index), np.int64)])
        part, entry = np.nonzero(sums[:, :, dims])
        columns = [pa.array(x) for x in (part, entry, *sums[part, entry].T)]
        yield pa.RecordBatch.from_arrays(columns, names)

    names = ["part", "entry", *(f"s{i}" for i in range(dims)), "n"]
    sums = vectors.select(column).mapInArrow(add_up, ", ".join(f"{x} long" for x in names))
    books = [book.copy() for book in books]
    for r in sums.groupBy("part", "entry").agg(*(F.sum(x).alias(x) for x in names[2:])).collect():
        books[r["part"]][r["entry"]] = [r[f"s{i}"] // r["n"] for i in range(dims)]
    return books


def train_codebooks(
    vectors: DataFrame, column: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> Codebooks:
    """Codebooks for ``vectors`` (``vec_id`` and ``column``, an array of numbers); none for an empty table.

    ``entries`` is 256 at most, so that an index fits a byte.
    """
    ship_package(vectors.sparkSession)
    usable = _usable(vectors, column)
    first = usable.where("vec_id IS NOT NULL").select("vec_id", column).orderBy("vec_id", column).limit(entries).collect()
    if not first:
        return []
    length = len(first[0][column])
    if not length or length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    start = _whole(pa.array([r[column] for r in first if len(r[column]) == length], pa.list_(pa.float64())), parts)
    books = [start[:, p] for p in range(parts)]
    for _ in range(rounds):
        books = _moved(usable.where(F.size(column) == length), column, books)
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks, column: str = "embedding") -> DataFrame:
    """``vec_id, label, code, error`` of every usable vector.

    ``code`` (binary) holds the index of the nearest entry for each part, one byte each;
    ``error`` is the squared distance between the vector and its code.
    """
    ship_package(vectors.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            whole = _whole(b.column(2), len(books))
            found = [nearest(whole[:, p], book) for p, book in enumerate(books)]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            error = pa.array(sum(distance for _, distance in found))
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array([c.tobytes() for c in codes], pa.binary()), error], ["vec_id", "label", "code", "error"])

    rows = _usable(vectors, column).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), column)
    schema = "vec_id long, label long, code binary, error long"
    if not books:
        return vectors.sparkSession.createDataFrame([], schema)
    return rows.where(F.size(column) == len(books) * books[0].shape[1]).mapInArrow(encode, schema)


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """Train codebooks on ``vectors`` (``vec_id, embedding, label``) and encode them all.

    ``vec_id, code`` (hex), ``error``, ``label_error`` (errors of all vectors with the same label,
    or without one) and ``codebooks_sha256``, which tells readers which codebooks a code needs.
    """
    books = train_codebooks(vectors)
    coded = materialize(encode_vectors(vectors, books), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    numbers = ",".join(str(x) for book in books for x in book.ravel().tolist())
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.sha2(F.lit(numbers), 256).alias("codebooks_sha256")
    )
