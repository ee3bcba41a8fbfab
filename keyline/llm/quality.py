"""Quality rules for documents, run as a short-circuit cascade.

A document is rejected when any rule rejects it.  The order of the rules does
not change the verdict, only its cost.  A rule takes what it needs from the document's
:class:`Text`, which measures it when first asked, so a rule that comes too late to run
costs nothing.  :func:`plan_cascade` times each rule with its measures and counts its
rejections on documents from every partition; the cascade runs the rules with the most
rejections per second first and stops at the first that rejects.

Words are runs of anything but ASCII white space.  The two base rules reject fewer than 50
words, and more than half of the words lying in three-word windows that occur again in the
document.

Defined results: a null text has no words and is rejected; an empty table gives
no rows; repeated rows and rows without an id stay; :func:`judge` ignores other columns.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.session import ship_package

SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\x0b\f\r"
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
#: Documents of each partition that the order of the rules is estimated on.
SAMPLE_ROWS = 100

VERDICTS = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, failed_rule string"
)


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    counts, total, covered = Counter(windows), 0, 0
    for i, w in enumerate(windows):
        if counts[w] > 1:
            total += i + 3 - max(i, covered)
            covered = i + 3
    return total


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = text.split("\n")
    if len(set(lines)) == len(lines):
        return 0
    kept = [x for x in lines if x.strip(_SPACES)]
    return len(kept) - len(set(kept))


class Text:
    """A document as the rules see it; each measure is taken once, when first asked for."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode("utf-8", "surrogatepass").split()

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        return repeated_lines(self.text)

    @cached_property
    def n_repeat_words(self) -> int:
        return repeated_words(self.words)


def few_words(t: Text) -> bool:
    return len(t.words) < MIN_WORDS


def repeated_windows(t: Text) -> bool:
    """Too many words in three-word windows that occur again."""
    return 100 * t.n_repeat_words > MAX_REPEATED_PERCENT * len(t.words)


def many_symbols(t: Text) -> bool:
    """More than one symbol for every four words."""
    return 4 * t.n_symbols > len(t.words)


def many_repeated_lines(t: Text) -> bool:
    """More than half of the lines repeat an earlier one."""
    return 2 * t.n_dup_lines > t.text.count("\n") + 1


def shouting(t: Text) -> bool:
    """More than half of all characters are capitals."""
    return 2 * sum(map(str.isupper, t.text)) > len(t.text)


def long_words(t: Text) -> bool:
    """Words of over 40 bytes on average: encoded data, not prose."""
    return sum(map(len, t.words)) > 40 * len(t.words)


def few_letters(t: Text) -> bool:
    """Fewer than half of the characters outside white space are letters."""
    return 2 * sum(map(str.isalpha, t.text)) < len("".join(t.text.split()))


Rule = Callable[[Text], bool]
BASE: tuple[Rule, ...] = (few_words, repeated_windows)
RULES: tuple[Rule, ...] = (many_symbols, many_repeated_lines, shouting, long_words, few_letters)


def plan_cascade(docs: DataFrame, rules: tuple[Rule, ...] = RULES, rows: int = SAMPLE_ROWS) -> tuple[Rule, ...]:
    """The rules by rejections per second on the first ``rows`` documents of each partition, best first.

    Rules that reject none of them come last, the cheapest first.
    """

    def trial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = b.column("text").slice(0, rows).to_pylist()
            out = []
            for i, rule in enumerate(rules):
                began = time.perf_counter()
                rejected = sum(rule(Text(t)) for t in texts)
                out.append({"rule": i, "rejected": rejected, "seconds": time.perf_counter() - began})
            yield pa.RecordBatch.from_pylist(out, pa.schema({"rule": pa.int32(), "rejected": pa.int64(), "seconds": pa.float64()}))
            return  # one batch of each partition will do

    ship_package(docs.sparkSession)
    tried = docs.select("text").mapInArrow(trial, "rule int, rejected long, seconds double")
    sums = tried.groupBy("rule").agg(F.sum("rejected").alias("rejected"), F.sum("seconds").alias("seconds")).collect()
    worth = {r["rule"]: (-r["rejected"] / max(r["seconds"], 1e-9), r["seconds"]) for r in sums}
    return tuple(rules[i] for i in sorted(range(len(rules)), key=lambda i: worth.get(i, (0.0, 0.0))))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measures and verdict of every document (``doc_id, text``).

    ``failed_rule`` names what stopped the cascade, ``base`` for the base rules;
    where several rules reject a document, which one it names follows their order.
    """
    order = plan_cascade(docs, rules)

    def row(text: str | None) -> tuple:
        t = Text(text)
        base = any(r(t) for r in BASE)
        failed = "base" if base else next((r.__name__ for r in order if r(t)), None)
        chars = len(t.text) - sum(map(t.text.count, _SPACES))
        return len(t.words), chars, t.n_symbols, t.n_dup_lines, t.n_repeat_words, base, failed is None, failed

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                columns = zip(*map(row, b.column("text").to_pylist()), strict=True)
                arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays([b.column("doc_id"), *arrays], names)

    names = [c.split()[0] for c in VERDICTS.split(", ")]
    types = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.string()]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, VERDICTS)


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = BASE + RULES) -> DataFrame:
    """The documents that no rule rejects, with all their columns, in one pass."""
    order = plan_cascade(docs, rules)

    def good(text: str | None) -> bool:
        t = Text(text)
        return not any(r(t) for r in order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.filter(pa.array(map(good, b.column("text").to_pylist()), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
