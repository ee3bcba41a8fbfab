"""Periodic runs against a search over all periods, on made-up words."""

import random
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from keyline.llm import periodic

BIG = 2**60 + 1


def by_all_periods(words):
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = p
        while i < len(words):
            begin = i
            while i < len(words) and words[i] == words[i - p]:
                i += 1
            if i - begin + p >= max(12, 2 * p):
                found.setdefault((begin - p, i), p)
            i += 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.lists(st.sampled_from([b"a", b"b", b"c", b"d"]), min_size=1, max_size=9), st.integers(1, 6)), max_size=8))
def test_runs_of_repeated_pieces(pieces):
    words = [w for piece, n in pieces for w in piece * n]
    assert periodic.find_runs(words) == by_all_periods(words)


def test_runs_of_random_words():
    r = random.Random(4)
    for _ in range(3000):
        words = [b"%d" % r.randrange(r.choice([1, 2, 3, 50])) for _ in range(r.randint(0, 70))]
        for _ in range(r.randint(0, 3)):
            if words:
                start = r.randrange(len(words))
                for i in range(start + r.randint(1, 20), len(words)):
                    words[i] = words[i - r.randint(1, 2)] if r.random() < 0.02 else words[start + (i - start) % 7]
        assert periodic.find_runs(words) == by_all_periods(words)


def test_long_texts_take_time_in_proportion():
    line = [b"line%d" % i for i in range(10)]
    texts = [[b"x"] * 200_000, [b"a", b"b", b"c"] * 60_000, [w for i in range(10_000) for w in [*line, b"%d" % i]]]
    began = time.process_time()
    assert [periodic.find_runs(t) for t in texts] == [[(0, 200_000, 1)], [(0, 180_000, 3)], []]
    assert time.process_time() - began < 20


def test_every_row_has_its_runs_and_the_rest(spark):
    rows = [(1, "a b " * 10 + "end"), (1, "a b " * 10 + "end"), (None, "x\t" * 12), (BIG, "one  two\n"), (2, None), (3, ""), (4, " \n")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, runs int")
    got = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic.periodic_runs(docs).collect()]
    assert got == [(1, [(0, 20, 2)], "a b end")] * 2 + [(None, [(0, 12, 1)], "x"), (BIG, [], "one two"), (2, [], ""), (3, [], ""), (4, [], "")]
    digests = {r["doc_id"]: r for r in periodic.run_digests(docs).collect()}
    assert tuple(digests[1])[:6] == (1, 1, 0, 20, 2, 10_000) and tuple(digests[2])[:6] == (2, 0, None, None, None, None)
    assert digests[2]["runs_sha256"] == digests[2]["collapsed_sha256"] == digests[3]["runs_sha256"]
    assert not periodic.run_digests(docs.limit(0)).collect()
