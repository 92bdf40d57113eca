"""Scalar column expressions.

All of them are built from Spark's own SQL functions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Article ids are ten characters, zero-padded on the left, as the image files are named.
ARTICLE_ID_WIDTH = 10

# Customer age bands, lower bound inclusive: (label, lowest age, highest age).
AGE_BANDS = [
    ("15-24", 15, 24),
    ("25-34", 25, 34),
    ("35-44", 35, 44),
    ("45-54", 45, 54),
    ("55-64", 55, 64),
    ("65-100", 65, 100),
]

# Membership label codes after normalisation; anything else is -1.
CLUB_STATUS_CODES = {"ACTIVE": 0, "PRE-CREATE": 1, "LEFT CLUB": 2}
# Newsletter frequency codes after normalisation; anything else is 0.
NEWS_FREQUENCY_CODES = {"NONE": 0, "NO": 0, "MONTHLY": 1, "REGULARLY": 2}


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(c: ColumnOrName) -> Column:
    """Read text strictly as ``yyyy-MM-dd``.

    Anything else - null, empty, other layouts, surrounding spaces, or an
    impossible calendar date such as 2022-02-30 - gives null instead of an
    error, whatever the session's ANSI setting.
    """
    c = _col(c)
    # A lenient cast, kept only when the text is exactly the date's canonical
    # form: cheaper per row than a pattern match plus a formatter parse.
    day = c.try_cast("date")
    return F.when((F.length(c) == 10) & (F.date_format(day, "yyyy-MM-dd") == c), day)


def pad_article_id(c: ColumnOrName, width: int = ARTICLE_ID_WIDTH) -> Column:
    """Left-pad an article id with ``0`` to ``width`` characters.

    Longer values keep their first ``width`` characters, so ``123456789012``
    becomes ``1234567890``; both spellings of one article (with and without
    the leading zero) meet on the same id.
    """
    return F.lpad(_col(c).cast("string"), width, "0")


def is_plain_article_id(c: ColumnOrName, width: int = ARTICLE_ID_WIDTH) -> Column:
    """True when the id is exactly ``width`` ASCII digits."""
    return _col(c).rlike(rf"^[0-9]{{{width}}}\z")


def normalize_label(c: ColumnOrName) -> Column:
    """Trim spaces (tabs stay) and upper-case; no other Unicode folding."""
    return F.upper(F.trim(_col(c)))


def club_status_code(normalized: ColumnOrName) -> Column:
    """Integer code of a normalised club membership status, -1 when unknown."""
    n = _col(normalized)
    expr = F.lit(-1)
    for label, code in reversed(list(CLUB_STATUS_CODES.items())):
        expr = F.when(n == label, F.lit(code)).otherwise(expr)
    return expr.cast("int")


def news_frequency_code(normalized: ColumnOrName) -> Column:
    """Integer code of a normalised newsletter frequency, 0 when unknown."""
    n = _col(normalized)
    expr = F.lit(0)
    for label, code in NEWS_FREQUENCY_CODES.items():
        if code:
            expr = F.when(n == label, F.lit(code)).otherwise(expr)
    return expr.cast("int")


def null_outside(c: ColumnOrName, lo: int, hi: int) -> Column:
    """The value when ``lo <= value <= hi``, else null; the row stays."""
    c = _col(c)
    return F.when(c.between(lo, hi), c)


def age_band(age: ColumnOrName, bands=AGE_BANDS) -> Column:
    """Band label of an age; ages outside every band and null ages give null."""
    a = _col(age)
    expr = F.lit(None).cast("string")
    for label, lo, hi in reversed(bands):
        expr = F.when(a.between(lo, hi), F.lit(label)).otherwise(expr)
    return expr


def week_start(day: ColumnOrName) -> Column:
    """The Monday on or before ``day``."""
    return F.date_trunc("week", _col(day)).cast("date")


def file_name(path: ColumnOrName) -> Column:
    """Last ``/``-separated part of a path."""
    return F.element_at(F.split(_col(path), "/"), -1)


def strip_jpg(name: ColumnOrName) -> Column:
    """Remove one trailing lower-case ``.jpg``; other names stay whole."""
    return F.regexp_replace(_col(name), r"\.jpg\z", "")
