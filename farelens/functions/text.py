"""Text handling: event keys, route-code normalisation and UTF-8 scrubbing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def event_key(*parts: Column | str) -> Column:
    """Parts cast to text and joined with no separator; NULL if any part is NULL.

    This is the source system's event identifier. It is not unique: ``'1'`` +
    ``'23'`` equals ``'12'`` + ``'3'``.
    """
    cols = [(F.col(p) if isinstance(p, str) else p).cast("string") for p in parts]
    return F.concat(*cols)


def upper_code(c: Column | str) -> Column:
    """Route code as upper-case text, without trimming or padding; NULL stays NULL."""
    return F.upper((F.col(c) if isinstance(c, str) else c).cast("string"))


# Well-formed UTF-8 byte sequences (Unicode Standard, table 3-7), written over
# the upper-case hex text of the bytes, two hex digits per byte:
#   00-7F
#   C2-DF 80-BF
#   E0 A0-BF 80-BF | E1-EC 80-BF 80-BF | ED 80-9F 80-BF | EE-EF 80-BF 80-BF
#   F0 90-BF 80-BF 80-BF | F1-F3 80-BF 80-BF 80-BF | F4 80-8F 80-BF 80-BF
_CONT = "[89AB][0-9A-F]"
_WELL_FORMED_UTF8_HEX = "|".join([
    "[0-7][0-9A-F]",
    f"(?:C[2-9A-F]|D[0-9A-F]){_CONT}",
    f"E0[AB][0-9A-F]{_CONT}",
    f"(?:E[1-9ABC]|E[EF]){_CONT}{_CONT}",
    f"ED[89][0-9A-F]{_CONT}",
    f"F0(?:9[0-9A-F]|[AB][0-9A-F]){_CONT}{_CONT}",
    f"F[123]{_CONT}{_CONT}{_CONT}",
    f"F48[0-9A-F]{_CONT}{_CONT}",
])
# Keep a well-formed sequence, drop any other single byte. Every alternative
# consumes whole bytes, so matching stays aligned on byte boundaries. A match is one
# character, never a run of them: a repeated group overflows the stack on long cells.
_SCRUB_PATTERN = f"({_WELL_FORMED_UTF8_HEX})|[0-9A-F]{{2}}"


def scrub_utf8(c: Column | str) -> Column:
    """Remove every byte that is not part of a well-formed UTF-8 sequence.

    Valid text, including a genuine U+FFFD, is returned unchanged; only strings
    that fail validation are rewritten. Encoded surrogates (``ED A0 80``) are
    ill-formed and removed, so bytes ``61 ED A0 80 C3 B1`` become ``'añ'``.
    The rewrite runs on the hex text of the bytes, so it stays a built-in
    expression with no Python in the loop.
    """
    col = F.col(c) if isinstance(c, str) else c
    cleaned_hex = F.regexp_replace(F.hex(col.cast("binary")), _SCRUB_PATTERN, "$1")
    return F.when(F.is_valid_utf8(col) | col.isNull(), col).otherwise(
        F.unhex(cleaned_hex).cast("string"))


def map_string_columns(df: DataFrame, fn) -> DataFrame:
    """Apply a Column function to every string column; other columns are unchanged."""
    return df.select(*[fn(F.col(f"`{f.name}`")).alias(f.name)
                       if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
                       for f in df.schema.fields])


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name, keeping accents and blanks.

    Raises ``ValueError`` when two names become equal, since a table cannot hold
    both.
    """
    lowered = [name.lower() for name in df.columns]
    seen: dict[str, str] = {}
    for original, low in zip(df.columns, lowered):
        if low in seen:
            raise ValueError(f"columns {seen[low]!r} and {original!r} collide as {low!r}")
        seen[low] = original
    return df.toDF(*lowered)
