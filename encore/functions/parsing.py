"""Text-to-number rules for play lines, written as built-in Spark expressions.

Everything here stays inside the JVM (no Python UDFs), so the parsing steps
fuse into whole-stage code generation with the scan that feeds them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed decimal integer made of ASCII digits only.
INT_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(c: Column | str) -> Column:
    """INT when the text is an optionally signed decimal integer within 32 bits, else NULL.

    Surrounding spaces, decimals, exponents and non-ASCII digits all give NULL;
    ``try_cast`` turns values beyond 32 bits into NULL instead of failing.
    """
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


# White space removed around hand-parsed fields: space, tab, line feed,
# vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\x0b\f\r"


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def unquote(c: Column | str) -> Column:
    """Remove one pair of double quotes that surrounds the whole field.

    A plain conditional substring; it costs a fraction of a regex replace
    on every field of every line.
    """
    c = _col(c)
    quoted = c.startswith('"') & c.endswith('"') & (F.length(c) >= 2)
    return F.when(quoted, c.substr(F.lit(2), F.length(c) - 2)).otherwise(c)


def csv_fields(value: Column | str) -> tuple[Column, Column, Column]:
    """Typed CSV read of one play line: INT user, song and rating.

    Fields are split on commas; one pair of surrounding double quotes is
    removed; fields past the third are ignored; a missing field is NULL; a
    field that is not a plain optionally signed 32-bit integer is NULL.
    """
    return split_csv_fields(F.split(_col(value), ",", -1))


def split_csv_fields(parts: Column | str) -> tuple[Column, Column, Column]:
    """The same for a line that is already split on commas."""
    user, song, rating = (strict_int(unquote(F.get(_col(parts), F.lit(i)))) for i in range(3))
    return user, song, rating


def hand_fields(value: Column | str) -> tuple[Column, Column, Column]:
    """The hand line parser: (eligible, user, rating).

    A line is eligible when, after removing all trailing commas, it splits on
    ',' into exactly three fields.  User is field 1 and rating field 3, each
    trimmed of white space; the song field is never read.  User or rating is
    NULL when the trimmed text is not a 32-bit integer.
    """
    parts = F.split(F.rtrim(_col(value), F.lit(",")), ",", -1)
    eligible = F.size(parts) == 3
    user = strict_int(strip_whitespace(F.get(parts, 0)))
    rating = strict_int(strip_whitespace(F.get(parts, 2)))
    return eligible, user, rating


def md5_bucket(seed: int | str, *cols: Column | str, buckets: int = 100) -> Column:
    """Portable hash bucket: first 8 hex digits of md5('<seed>:<c1>:<c2>...') mod ``buckets``.

    The same expression is easy to state in any SQL engine, so a split made
    here can be reproduced elsewhere.  NULL inputs are skipped like
    ``concat_ws`` does.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[_col(c).cast("string") for c in cols])
    head = F.substring(F.md5(text), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % F.lit(buckets)).cast("int")


def md5_text(seed: int | str, *cols: Column | str) -> Column:
    """md5 hex string of '<seed>:<c1>:...', used to rank seeded draws."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[_col(c).cast("string") for c in cols]))
