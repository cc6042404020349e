"""Column expressions shared by the analyses.

Everything here is a built-in Spark expression, so it runs inside the JVM under whole-stage
code generation; no Python function is evaluated per row.  The session runs with ANSI mode
on, so every conversion of untrusted text uses a ``try_`` form that yields NULL instead of
failing the job.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- casts -----------------------------------------------------------------------------------

def lenient_cast(c: ColumnOrName, to: str) -> Column:
    """Cast that turns unreadable values into NULL (``try_cast``)."""
    return col(c).try_cast(to)


def strict_int(c: ColumnOrName) -> Column:
    """Integer from text made only of an optional sign and digits; anything else is NULL.

    Stricter than a cast: padding, decimals and exponents are rejected.  Values beyond the
    32-bit range are NULL too.
    """
    c = col(c)
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("int"))


def trimmed_int(c: ColumnOrName) -> Column:
    """Integer from text after removing edge spaces; NULL when the rest is not an integer."""
    return strict_int(F.trim(col(c)))


def blank_to_zero(c: ColumnOrName) -> Column:
    """Replace an empty string by ``'0'``; other text (and NULL) is unchanged."""
    c = col(c)
    return F.when(F.length(c) == 0, F.lit("0")).otherwise(c)


def count_or_zero(c: ColumnOrName) -> Column:
    """A count written as text: blank (NULL or empty) is 0, digits are read, else NULL."""
    c = col(c)
    return F.when(c.isNull() | (c == ""), F.lit(0)).otherwise(strict_int(c))


# --- strings ---------------------------------------------------------------------------------

def split_at(c: ColumnOrName, separator: str = " ") -> Column:
    """Split at every occurrence of a literal separator; empty pieces are kept."""
    return F.split(col(c), re.escape(separator), -1)


def field(c: ColumnOrName, index: int, separator: str = " ") -> Column:
    """The 0-based ``index``-th piece of a literal split, NULL when the line is shorter."""
    return F.get(split_at(c, separator), index)


def nth_field(c: ColumnOrName, index: int, separator: str = " ") -> Column:
    """The 0-based ``index``-th piece of a literal split, NULL when the line is shorter.

    Same result as :func:`field`, but the split stops after the piece it needs, so a long
    tail (a query string, a user agent) is never cut into pieces.
    """
    return F.get(F.split(col(c), re.escape(separator), index + 2), index)


def has_fields(c: ColumnOrName, n: int, separator: str = " ") -> Column:
    """True when a literal split gives at least ``n`` pieces (the split stops at ``n``)."""
    return F.size(F.split(col(c), re.escape(separator), n)) >= n


def unquote(c: ColumnOrName) -> Column:
    """Remove one pair of surrounding double quotes."""
    return F.regexp_replace(col(c), r'^"(.*)"$', "$1")


def tokens(c: ColumnOrName, separator_pattern: str) -> Column:
    """Split at every match of a regex and drop empty tokens."""
    return F.filter(F.split(col(c), separator_pattern, -1), lambda t: t != "")


def code_point_length(c: ColumnOrName) -> Column:
    """Length in Unicode code points (``length`` counts characters, not UTF-16 units)."""
    return F.length(col(c))


def second_part(path: ColumnOrName) -> Column:
    """The part of a path between its first and its second ``/``; NULL if it has fewer than two."""
    parts = F.split(col(path), "/", -1)
    return F.when(F.size(parts) > 2, F.get(parts, F.lit(1)))


# --- dates -----------------------------------------------------------------------------------

def parse_timestamp(c: ColumnOrName, fmt: str) -> Column:
    """Timestamp from text in ``fmt``; wrong shape or impossible dates give NULL."""
    return F.try_to_timestamp(col(c), F.lit(fmt))


def parse_date(c: ColumnOrName, fmt: str) -> Column:
    """Date from text in ``fmt``; wrong shape or impossible dates give NULL."""
    return F.try_to_date(col(c), fmt)


# --- arithmetic ------------------------------------------------------------------------------

def percent_of(part: ColumnOrName, total: ColumnOrName, scale: int = 2) -> Column:
    """``100 * part / total`` rounded half away from zero; NULL when total is 0 or NULL."""
    return F.round(F.try_divide(col(part) * F.lit(100.0), col(total)), scale)


# --- hashing ---------------------------------------------------------------------------------

def count_char(c: ColumnOrName, ch: str) -> Column:
    """How many times the single character ``ch`` occurs (no regex involved)."""
    c = col(c)
    return F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))


def iterated_md5(c: ColumnOrName, times: ColumnOrName) -> Column:
    """Apply MD5 (lower-case hex of the UTF-8 bytes) ``times`` times; zero returns the input."""
    reps = F.array_repeat(F.lit(0), col(times))
    return F.aggregate(reps, col(c), lambda acc, _: F.md5(acc))


def conditional_hash(order_id: ColumnOrName, text: ColumnOrName) -> Column:
    """Hash a bill text by its order id.

    Even id: start from the text and replace it by its MD5 digest once per capital ``A`` in
    the original text (none leaves the text as it is).  Odd id: the SHA-256 digest.  Digests
    are lower-case hex of UTF-8 bytes; NULL text (or id) gives NULL.
    """
    oid, txt = col(order_id), col(text)
    return (
        F.when(txt.isNull() | oid.isNull(), F.lit(None).cast("string"))
        .when(oid % 2 == 0, iterated_md5(txt, count_char(txt, "A")))
        .otherwise(F.sha2(txt, 256))
    )
