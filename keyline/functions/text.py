"""Column expressions that turn a stored line into positional fields.

The separator is a per-row column (each landed file has its own), always
taken as a literal character.  It is escaped so that Java's ``String.split``
takes its single-character fast path instead of compiling a pattern per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII punctuation that has a meaning in a Java regex and is escaped with a
#: backslash when used as a separator.
_REGEX_META = r"\.[]{}()<>*+-=!?^$|/#&~,:;'\"%@`_"


def literal_pattern(sep: Column) -> Column:
    """A regex matching ``sep`` literally (escape ASCII punctuation)."""
    return F.when(F.lit(_REGEX_META).contains(sep), F.concat(F.lit("\\"), sep)).otherwise(sep)


def strip_final_cr(line: Column) -> Column:
    """The line without one final carriage return."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def is_blank(text: Column) -> Column:
    """True for an empty line or one made only of characters up to U+0020."""
    return text.rlike(r"^[\x00-\x20]*\z")


def split_delimited(text: Column, sep: Column, keep_trailing_empty: bool = False) -> Column:
    """Java ``String.split`` semantics: all tokens, trailing empty ones dropped.

    Leading and interior empty tokens are kept as ``''``.  A line made only
    of separators gives an empty array.  With ``keep_trailing_empty`` every
    separator parts two tokens.
    """
    if keep_trailing_empty:
        return F.split(text, literal_pattern(sep), -1)
    trimmed = F.rtrim(text, sep)
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, literal_pattern(sep), -1)
    )


def split_collapsed(text: Column, sep: Column) -> Column:
    """Tokens with every empty one dropped: separator runs count as one."""
    return F.array_remove(F.split(text, literal_pattern(sep), -1), "")


def count_tokens(text: Column, sep: Column) -> Column:
    """Number of non-empty tokens of ``text`` split on ``sep``."""
    return F.size(split_collapsed(text, sep))
