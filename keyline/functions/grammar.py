"""Strict number grammar and typed conversion of text tokens.

Tokens are converted the way the Java number parsers convert them:

* ``int``/``bigint``: an optional sign and ASCII digits, in range.  No
  surrounding space, no point, no exponent, no non-ASCII digits.
* ``double``/``float``: a Java floating-point literal: decimal or hexadecimal,
  optional exponent, optional ``d``/``D``/``f``/``F`` suffix, or ``NaN`` /
  ``Infinity`` with an optional sign in exactly that case.  Characters up to
  U+0020 around the literal are ignored.  ``float`` rounds the literal
  directly to 32 bits.
* ``text``: the token unchanged.

Spark's own cast accepts more (padded integers, ``nan``, ``inf``), so each
conversion is a regex guard in front of ``try_cast``; both are JVM-side
expressions that stay inside whole-stage code generation.  A token that does
not convert becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Integer literal accepted by Integer.parseInt / Long.parseLong, ASCII digits only.
INT_PATTERN = r"^[+-]?[0-9]+\z"

#: Floating-point literal accepted by Double.parseDouble / Float.parseFloat
#: after trimming: NaN, Infinity, decimal (digits with optional point and
#: exponent) or hexadecimal (0x mantissa with mandatory binary exponent),
#: each with an optional type suffix.
FLOAT_PATTERN = (
    r"^[+-]?(?:NaN|Infinity"
    r"|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?"
    r"|0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?)\z"
)

#: Characters String.trim() removes: U+0000 to U+0020.
JAVA_TRIM_CHARS = "".join(chr(c) for c in range(0x21))

#: Declared column types the loader can bind, by their catalog spelling.
CATALOG_TYPES: dict[str, T.DataType] = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "float": T.FloatType(),
    "text": T.StringType(),
    "varchar": T.StringType(),
    "ascii": T.StringType(),
}

#: Catalog types that may exist in a table but can never be bound.
UNBINDABLE_TYPES: dict[str, T.DataType] = {
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "blob": T.BinaryType(),
    "uuid": T.StringType(),
}

LOADABLE_CATALOG_TYPES = ("int", "bigint", "double", "float", "text")


def spark_type(catalog_type: str) -> T.DataType:
    """Spark type of a catalog type name (bindable or not)."""
    if catalog_type in CATALOG_TYPES:
        return CATALOG_TYPES[catalog_type]
    if catalog_type in UNBINDABLE_TYPES:
        return UNBINDABLE_TYPES[catalog_type]
    raise ValueError(f"unknown column type {catalog_type!r}")


def convertible(dtype: T.DataType) -> bool:
    """Whether tokens can be converted to ``dtype``."""
    return isinstance(
        dtype,
        (
            T.IntegerType,
            T.LongType,
            T.DoubleType,
            T.FloatType,
            T.StringType,
            T.TimestampNTZType,
            T.TimestampType,
        ),
    )


def convert_token(token: Column, dtype: T.DataType) -> Column:
    """Convert a text token to ``dtype`` under the strict grammar; null on failure."""
    if isinstance(dtype, T.StringType):
        return token
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return F.when(token.rlike(INT_PATTERN), token.try_cast(dtype))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        # Spark's cast parses with the Java parser and, when that fails, also
        # takes the spellings inf/infinity/nan in any case.  Only a NaN or an
        # infinite result can come from those, so only then is the token
        # checked against the grammar.
        value = token.try_cast(dtype)
        special = F.isnan(value) | (F.abs(value) == F.lit(float("inf")))
        trimmed = F.btrim(token, F.lit(JAVA_TRIM_CHARS))
        return F.when(~special, value).when(trimmed.rlike(FLOAT_PATTERN), value)
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return token.try_cast(dtype)
    raise TypeError(f"columns of type {dtype.simpleString()} cannot be bound")


def conversion_failed(token: Column, value: Column) -> Column:
    """True where a present token did not convert."""
    return token.isNotNull() & value.isNull()
