"""Column helpers for delivered text: null tokens, numbers, file names and region slugs.

All helpers return native Spark ``Column`` expressions, so they stay inside
whole-stage code generation and never start a Python worker.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitelens.schema import NULL_TOKENS, REGION_SLUGS

# A decimal number in plain or exponent form, after surrounding white space is removed.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Characters a decimal number in plain or exponent form may contain.
DECIMAL_CHARACTERS = "0123456789.eE+-"

# The first decimal number in a text, with sign, fraction and exponent.
NUMBER_IN_TEXT_PATTERN = r"([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_null_token(c: Column | str) -> Column:
    """True when the text is NULL or equals one of the delivered null tokens exactly."""
    c = _col(c)
    return c.isNull() | c.isin(*NULL_TOKENS)


def present(c: Column | str) -> Column:
    """True when the text is neither NULL nor a null token.

    Written as ``IS NOT NULL AND NOT IN (...)`` so the predicate can reach a Parquet scan.
    """
    c = _col(c)
    return c.isNotNull() & ~c.isin(*NULL_TOKENS)


def null_tokens_to_null(c: Column | str) -> Column:
    """The text, or NULL when it is a null token.

    Written as ``CASE WHEN c IN (tokens) THEN NULL ELSE c END`` so that a later equality filter
    on the column simplifies to ``NOT c IN (tokens) AND c = value`` and reaches the scan.
    """
    c = _col(c)
    return F.when(c.isin(*NULL_TOKENS), F.lit(None)).otherwise(c)


# White space removed around delivered values: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def strip_space(c: Column | str) -> Column:
    """Removes surrounding white space (space, tab, line breaks, form feed)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def parse_decimal(c: Column | str) -> Column:
    """Reads text as a finite double: plain or exponent form after trimming.

    Null tokens, unreadable text (``127.0.1``, ``1.5d``), NaN and infinities give NULL.
    """
    raw = _col(c)
    text = strip_space(raw)
    value = text.try_cast("double")
    # Only digits, point, exponent and signs (a character filter, cheaper than a regular
    # expression); the cast rejects any misplaced one, so together they accept DECIMAL_PATTERN.
    readable = present(raw) & (F.translate(text, DECIMAL_CHARACTERS, "") == F.lit(""))
    finite = ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(readable & finite, value)


def parse_whole_number(c: Column | str) -> Column:
    """Reads text as a whole number and cuts off any fraction ('12.5' is 12); missing or unreadable text is NULL.

    Plain digit strings are read exactly as integers; other decimal forms (such as exponents) go through a double.
    """
    raw = _col(c)
    text = strip_space(raw)
    digits = F.regexp_extract(text, r"^([+-]?[0-9]+)(?:[.][0-9]*)?$", 1)
    exact = F.when(present(raw) & (digits != ""), digits.try_cast("long"))
    value = parse_decimal(raw)
    return F.coalesce(exact, F.when(F.abs(value) < F.lit(9.2e18), value.cast("long")))


def whole_number_or_zero(c: Column | str) -> Column:
    """Like :func:`parse_whole_number`, with 0 for anything missing or unreadable."""
    return F.coalesce(parse_whole_number(c), F.lit(0).cast("long"))


def file_base_name(path: Column | str) -> Column:
    """Base name of a path or URI, with ``%20`` style escapes decoded."""
    p = _col(path)
    name = F.regexp_extract(p, r"([^/\\]*)$", 1)
    return F.coalesce(F.try_url_decode(F.regexp_replace(name, r"\+", "%2B")), name)


def region_token(file_name: Column | str) -> Column:
    """Third ``_``-separated part of a file name; NULL when the name has fewer than three parts."""
    return F.get(F.split(_col(file_name), "_"), 2)


def snapshot_month(file_name: Column | str) -> Column:
    """Fourth ``_``-separated part of a file name without ``.csv`` (the ``yyyyMM`` delivery month)."""
    part = F.get(F.split(_col(file_name), "_"), 3)
    return F.regexp_replace(part, r"\.csv$", "")


def region_slug(token: Column | str) -> Column:
    """Latin slug of a region token; an unknown token passes through unchanged."""
    t = _col(token)
    slugs = F.create_map(*[F.lit(x) for x in chain.from_iterable(REGION_SLUGS.items())])
    return F.coalesce(F.try_element_at(slugs, t), t)


def is_known_region(token: Column | str) -> Column:
    """True when the token is one of the mapped region names."""
    return _col(token).isin(*REGION_SLUGS.keys())


def extract_number(c: Column | str) -> Column:
    """First decimal number in a text, with sign and exponent, as a double (NULL when none)."""
    found = F.regexp_extract(_col(c), NUMBER_IN_TEXT_PATTERN, 1)
    return F.when(found != "", found.try_cast("double"))


def collapse_spaces(c: Column | str) -> Column:
    """Collapses runs of white space to one space and trims the ends."""
    return strip_space(F.regexp_replace(_col(c), r"\s+", " "))
