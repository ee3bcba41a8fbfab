"""Secret scans over every version of every text, with a ledger of scanned blobs.

Each text is addressed by its SHA-256 (a blob).  The ledger remembers which
blobs a version of the rules has scanned and what was found, so a run scans
only the pairs it has not seen, once per distinct text, and then joins the
findings back to every path that holds the blob.

Rules (``assign``, ``access``, ``hex``) are regular expressions whose matches
are taken leftmost and without overlap; matches that are too short are dropped
after matching.  Spans are code-point offsets with an exclusive end.

Defined results: a null text counts as empty; a path that occurs more than once
gives one row per occurrence; an empty table gives no rows; other columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from keyline.session import materialize

#: Change it whenever a rule changes: every blob is then scanned again.
RULES_VERSION = 1

_NAME = r"(?:[Pp](?i:assword|asswd)|[Ss](?i:ecret)|[Tt](?i:oken)|[Aa](?i:pi_?key))"
_ASSIGN = _NAME + r"""["']?\x20*[:=]\x20*["']?"""
#: kind, pattern of a match, pattern that takes off what precedes the secret, least characters of the secret
RULES = (
    ("assign", _ASSIGN + r"[A-Za-z0-9+/_.=-]+", "^" + _ASSIGN, 12),
    ("access", r"AKIA[A-Z0-9]+", None, 18),
    ("hex", r"[0-9a-f]{16,}", None, 16),
)
#: Totals of so many numbers are taken at once.
BLOCK = 256
SPAN = "struct<start:int,kind_no:int,kind:string,end:int>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, although lambdas in it refer to it again and again."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array of ints by ``combine`` (a sum or a maximum of numbers from 0).

    An array that grows by one is copied each time.  Totals are therefore taken block by
    block, and those of the blocks before are added afterwards.
    """

    def totals(array: Column) -> Column:
        start = F.struct(F.lit(0).alias("last"), F.array().cast("array<int>").alias("all"))

        def step(acc: Column, x: Column) -> Column:
            new = combine(acc["last"], x)
            return F.struct(new.alias("last"), F.concat(acc["all"], F.array(new)).alias("all"))

        return F.aggregate(array, start, step, lambda acc: acc["all"])

    def blocks(v: Column) -> Column:
        last = F.floor((F.greatest(F.size(v), F.lit(1)) - 1) / BLOCK).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda b: totals(F.slice(v, b * BLOCK + 1, BLOCK)))

    def joined(whole: Column) -> Column:
        ends = totals(F.transform(whole, lambda x: F.coalesce(F.try_element_at(x, F.lit(-1)), F.lit(0))))
        before = F.concat(F.array(F.lit(0)), ends)
        return _once(before, lambda o: F.flatten(F.transform(whole, lambda x, i: F.transform(x, lambda y: combine(F.get(o, i), y)))))

    return _once(_once(values, blocks), joined)


def _found(text: Column, no: int, kind: str, pattern: str, prefix: str | None, least: int) -> Column:
    """Spans of one rule: the pieces between the matches give their places."""

    def spans(hits: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits))
        ends = _running(F.zip_with(gaps, hits, lambda gap, hit: F.length(gap) + F.length(hit)), lambda a, b: a + b)

        def span(end: Column, hit: Column) -> Column:
            secret = F.regexp_replace(hit, prefix, "") if prefix else hit
            place = F.struct((end - F.length(hit)).alias("start"), F.lit(no).alias("kind_no"), F.lit(kind).alias("kind"), end.alias("end"))
            return F.when(F.length(secret) >= least, place)

        return F.array_compact(_once(ends, lambda e: F.zip_with(e, hits, span)))

    none = F.array().cast(f"array<{SPAN}>")
    return F.when(text.rlike(pattern), _once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), spans)).otherwise(none)


def secret_spans(text: Column) -> Column:
    """All findings of a text, ordered by start, then by rule."""
    return F.array_sort(F.concat(*(_found(text, i, *rule) for i, rule in enumerate(RULES))))


def _ledger(spark, root: str) -> DataFrame:
    """Scanned blobs of the current rules; empty before the first run."""
    schema = f"blob string, spans array<{SPAN}>"
    try:
        return spark.read.schema(schema).parquet(f"{root}/rules={RULES_VERSION}")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def scan_versions(versions: DataFrame, ledger: str) -> DataFrame:
    """Findings of every row of ``versions`` (``path, text``): ``path, blob, spans``.

    ``ledger`` is a folder on shared storage that this function keeps between
    runs.  Texts move only to be scanned: hashing, the lookup in the ledger and
    the join back handle digests and spans alone.
    """
    spark = versions.sparkSession
    texts = versions.select("path", F.coalesce("text", F.lit("")).alias("text"))
    paths = materialize(texts.select("path", F.sha2("text", 256).alias("blob")), "blobs")
    unseen = (
        paths.groupBy("blob")
        .agg(F.min("path").alias("path"))
        .join(_ledger(spark, ledger).select("blob"), "blob", "left_anti")
    )
    # Read back from files, so that the planner knows how few they are when most blobs are old.
    unseen = materialize(unseen, "unseen-blobs")
    chosen = unseen.select(F.col("path").alias("chosen"), "blob").hint("shuffle_hash")
    # A path may hold many versions, and the same one in several rows.
    new = texts.withColumn("blob", F.sha2("text", 256)).join(chosen, "blob").where(F.col("path").eqNullSafe(F.col("chosen")))
    scanned = new.select("blob", secret_spans(F.col("text")).alias("spans")).groupBy("blob").agg(F.first("spans").alias("spans"))
    scanned.write.mode("append").parquet(f"{ledger}/rules={RULES_VERSION}")
    found = _ledger(spark, ledger).where(F.size("spans") > 0).groupBy("blob").agg(F.first("spans").alias("spans"))
    none = F.array().cast(f"array<{SPAN}>")
    return paths.join(found, "blob", "left").select("path", "blob", F.coalesce("spans", none).alias("spans"))


def mask_spans(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with every span (overlapping ones as one) replaced by ``mask``."""

    def masked(ends: Column, wide: Column) -> Column:
        """``ends``: where the spans up to each one end; ``wide``: the text with four bytes for each character."""

        def part(start: Column, end: Column) -> Column:
            return F.decode(F.substring(wide, start * 4 + 1, (end - start) * 4), "UTF-32")

        def piece(span: Column, i: Column) -> Column:
            at = F.when(i > 0, F.get(ends, i - 1)).otherwise(0)
            return F.when((span["start"] >= at) & (span["end"] > span["start"]), F.concat(part(at, span["start"]), F.lit(mask))).otherwise("")

        return F.concat(F.array_join(F.transform(spans, piece), ""), part(F.element_at(ends, -1), F.length(text)))

    # Finding the n-th character of a text takes time in proportion to n, that of a byte does not.
    wide, ends = F.encode(text, "UTF-32"), _running(F.transform(spans, lambda s: s["end"]), F.greatest)
    return F.when(F.size(spans) > 0, _once(ends, lambda e: _once(wide, lambda w: masked(e, w)))).otherwise(text)


def span_digests(scanned: DataFrame) -> DataFrame:
    """Counts by rule and the findings as text, ``kind:start:end`` joined by commas."""
    listed = F.array_join(
        F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    kinds = F.col("spans.kind")
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind, *_ in RULES
    ]
    return scanned.select("path", *counts, F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))
