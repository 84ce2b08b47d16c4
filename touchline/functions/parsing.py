"""Lenient value parsing shared by the cleaners and the feed audits.

Raw layers keep every value as text. These helpers turn that text into typed
values without ever failing a task: anything that does not parse becomes NULL,
so a single bad score cannot stop a job over billions of rows. All of them are
plain Catalyst expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that counts as a missing value when it is the whole field (exact match,
# no trimming). These are the tokens a CSV reader treats as NA by default.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "None", "<NA>", "#N/A", "#N/A N/A", "#NA",
    "-1.#IND", "-1.#QNAN", "1.#IND", "1.#QNAN",
)

# A plain decimal literal: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent. No thousands separators, no hex,
# no NaN/Infinity words.
DECIMAL_LITERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# An instant written as yyyy-MM-dd, 'T' or a space, HH:mm, optional :ss,
# then Z or a +-HH:mm offset.
INSTANT_LITERAL = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2})?(Z|[+-][0-9]{2}:[0-9]{2})$"

_PADDED_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

_WS_RUN = re.compile(r"\s+")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c: str | Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """NULL when the text is empty or exactly one of the missing tokens."""
    c = col_of(c)
    return F.when(~c.isin(*tokens), c)


def parse_whole_number(c: str | Column) -> Column:
    """BIGINT from trimmed decimal text with a whole value, else NULL.

    ``'24'``, ``' 24 '``, ``'24.0'``, ``'1e2'`` and ``'07'`` parse;
    ``'TBD'``, ``'1,000'``, ``'7d'``, ``'17.5'`` and out-of-range values do not.
    Plain integers take the cheap strict cast; only text that fails it (a
    fraction or an exponent) goes through the regex-guarded decimal path.
    """
    c = col_of(c)
    dec = c.try_cast("decimal(38,10)")
    dbl = c.try_cast("double")
    whole = (dec == F.floor(dec)) & (dbl == F.floor(dbl))
    slow = F.when(c.rlike(_PADDED_DECIMAL) & whole, dec.try_cast("bigint"))
    return F.coalesce(c.try_cast("bigint"), slow)


def parse_finite_double(c: str | Column) -> Column:
    """DOUBLE from trimmed decimal text, else NULL (no NaN or infinity)."""
    c = col_of(c)
    dbl = c.try_cast("double")
    finite = ~F.isnan(dbl) & (F.abs(dbl) < F.lit(float("inf")))
    return F.when(c.rlike(_PADDED_DECIMAL) & finite, dbl)


# Accepted spellings of the instant grammar, tried in order (all strict).
_INSTANT_PATTERNS = (
    "yyyy-MM-dd'T'HH:mmXXX",
    "yyyy-MM-dd'T'HH:mm:ssXXX",
    "yyyy-MM-dd HH:mmXXX",
    "yyyy-MM-dd HH:mm:ssXXX",
)


def parse_instant(c: str | Column) -> Column:
    """TIMESTAMP (UTC instant) from the accepted date-time shapes, else NULL.

    One regex decides whether the text has an accepted shape; the strict
    pattern parsers then also reject impossible dates such as February 30th.
    """
    c = col_of(c)
    parsed = F.coalesce(*[F.try_to_timestamp(c, F.lit(p)) for p in _INSTANT_PATTERNS])
    return F.when(c.rlike(INSTANT_LITERAL), parsed)


def standard_name(name: str) -> str:
    """Trim, lower-case and turn every inner white-space run into one underscore."""
    return _WS_RUN.sub("_", name.strip().lower())
