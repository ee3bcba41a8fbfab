"""Vector codes against a search over all entries, on small made-up vectors."""

import hashlib

import numpy as np
import pytest

from keyline.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, part int"


def by_all_entries(parts, book):
    distance = ((parts[:, None] - book) ** 2).sum(axis=2)
    return distance.argmin(axis=1), distance.min(axis=1)


@pytest.mark.parametrize("spread", [2, 300, 2**28])
def test_nearest_entry_with_ties(spread):
    r = np.random.default_rng(spread)
    parts, book = r.integers(-spread, spread + 1, (3000, 4)), r.integers(-spread, spread + 1, (64, 4))
    for got, want in zip(vector_codes.nearest(parts, book), by_all_entries(parts, book), strict=True):
        assert (got == want).all()


def test_codes_match_plain_arithmetic(spark):
    r = np.random.default_rng(3)
    rows = [(int(i), [float(x) for x in r.normal(0, 0.1, 32).astype(np.float32)], int(i) % 3 or None, "clash", 1) for i in r.permutation(300)]
    rows += [(400, rows[0][1], 5, "", 1), (400, rows[0][1], 5, "", 1)]  # repeated rows
    odd = [(-1, None, 1, "", 1), (-2, [None, *rows[0][1][1:]], 1, "", 1), (-3, [float("nan"), *rows[0][1][1:]], 1, "", 1), (-4, [float("-inf"), *rows[0][1][1:]], 1, "", 1), (500, [0.5], 1, "", 1)]
    rows.append((None, rows[1][1], None, "", 1))
    got = vector_codes.compress_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(3)).collect()

    whole = np.floor(np.array([x[1] for x in rows], np.float32).astype(float) * 256).astype(np.int64).reshape(len(rows), 16, 2)
    seeds = [i for _, i in sorted((x[0], i) for i, x in enumerate(rows) if x[0] is not None)][:64]
    books = [whole[seeds, p] for p in range(16)]
    for _ in range(2):
        for p, book in enumerate(books):
            index, _ = by_all_entries(whole[:, p], book)
            books[p] = np.array([whole[index == k, p].sum(axis=0) // (index == k).sum() if (index == k).any() else e for k, e in enumerate(book)])
    found = [by_all_entries(whole[:, p], book) for p, book in enumerate(books)]
    errors = sum(d for _, d in found)
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    want = []
    for i, x in enumerate(rows):
        label_error = sum(int(e) for y, e in zip(rows, errors, strict=True) if y[2] == x[2])
        want.append((x[0], bytes(int(index[i]) for index, _ in found).hex(), int(errors[i]), label_error, digest))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_few_vectors_and_none(spark):
    one = spark.createDataFrame([(7, [0.25] * 16, None, "", 1), (7, [1e30] * 16, 2, "", 1)], SCHEMA)
    assert sorted((r["vec_id"], r["code"]) for r in vector_codes.compress_vectors(one).collect()) == [(7, "00" * 16), (7, "01" * 16)]
    assert not vector_codes.compress_vectors(one.limit(0)).collect()
    with pytest.raises(ValueError, match="15 components"):
        vector_codes.train_codebooks(spark.createDataFrame([(1, [0.5] * 15, 1, "", 1)], SCHEMA))
