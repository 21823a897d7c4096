"""Column rules that standardize codes and values before two sides are compared.

Every rule is a function from Column to Column built only from Spark's
native expressions, so a whole standardization stays inside one projection
and whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of codes and values: space, tab, LF, CR,
# NUL and vertical tab.
OUTER_WHITESPACE = " \t\n\r\x00\x0b"

# ASCII letters only: accented letters keep their case when codes are folded.
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Values that count as an empty description: after trimming, NULL, '' or '0'.
BLANK_VALUES = ("", "0")

# The section sign stands for a space inside keys on the API side.
SPACE_ESCAPE = "§"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer(c: Column | str) -> Column:
    """Remove outer white space (see OUTER_WHITESPACE); NULL stays NULL."""
    return F.btrim(_col(c), F.lit(OUTER_WHITESPACE))


def ascii_lower(c: Column | str) -> Column:
    return F.translate(_col(c), ASCII_UPPER, ASCII_LOWER)


def ascii_upper(c: Column | str) -> Column:
    return F.translate(_col(c), ASCII_LOWER, ASCII_UPPER)


def normalize_key(c: Column | str) -> Column:
    """Match key of a code: NULL as '', outer white space removed, A-Z lower-cased.

    Leading zeros, inner spaces and non-ASCII letters are kept, so '001' and
    '1' stay different keys while 'AB' and ' ab\\t' meet.
    """
    return ascii_lower(strip_outer(F.coalesce(_col(c), F.lit(""))))


def fold(c: Column | str) -> Column:
    """Comparison form of a value: NULL as '', outer white space removed, a-z upper-cased.

    Folding is idempotent: fold(fold(v)) == fold(v).
    """
    return ascii_upper(strip_outer(F.coalesce(_col(c), F.lit(""))))


def truncate(c: Column | str, length: int = 2) -> Column:
    """First `length` characters (not bytes); NULL stays NULL, no trimming first."""
    return F.substring(_col(c), 1, length)


def keep_digits(c: Column | str) -> Column:
    """Only the digits 0-9, order kept: 'C24-1' gives '241'; NULL gives ''."""
    return F.regexp_replace(F.coalesce(_col(c), F.lit("")), r"[^0-9]", "")


_PARENTHESIZED = r"(?s)\((.*?)\)"


def extract_parenthesized(c: Column | str) -> Column:
    """Text inside the first '(' and the next ')' after it, else the value unchanged.

    'Acme (AC) (Z)' gives 'AC', 'x()' gives '', 'AC' stays 'AC', NULL stays NULL.
    """
    c = _col(c)
    return F.when(c.rlike(_PARENTHESIZED), F.regexp_extract(c, _PARENTHESIZED, 1)).otherwise(c)


def first_token(c: Column | str) -> Column:
    """First run of characters other than the space character; '' when there is none.

    Only U+0020 delimits, so a tab belongs to the token. NULL gives ''.
    """
    return F.coalesce(F.regexp_extract(_col(c), r"[^ ]+", 0), F.lit(""))


def first_number(c: Column | str) -> Column:
    """First run of digits, or the value unchanged when it holds no digit; NULL stays NULL."""
    c = _col(c)
    return F.coalesce(F.nullif(F.regexp_extract(c, r"[0-9]+", 0), F.lit("")), c)


def escape_spaces(c: Column | str) -> Column:
    """Every space (U+0020) becomes the section sign, as the API keys such codes."""
    return F.translate(_col(c), " ", SPACE_ESCAPE)


# Category prefixes folded into product-group keys.
CATEGORY_PREFIXES = {"PF": "", "KP": "1", "SL": "2", "SL_K": "3"}


def prefix_by_category(category: Column | str, code: Column | str) -> Column:
    """Fold (category, code) into one key: PF bare, KP '1', SL '2', SL_K '3', else NULL.

    A NULL code counts as '' once a prefix applies.
    """
    category, code = _col(category), _col(code)
    code_text = F.coalesce(code, F.lit(""))
    out = None
    for cat, prefix in CATEGORY_PREFIXES.items():
        value = F.concat(F.lit(prefix), code_text)
        out = F.when(category == F.lit(cat), value) if out is None else out.when(category == F.lit(cat), value)
    return out.otherwise(F.lit(None).cast("string"))


def is_blank(c: Column | str) -> Column:
    """True when the value, outer white space removed, is NULL, '' or '0'. Never NULL."""
    trimmed = strip_outer(_col(c))
    return trimmed.isNull() | trimmed.isin(*BLANK_VALUES)


def is_filled(c: Column | str) -> Column:
    """True when the stored value is neither NULL, '' nor '0' (no trimming). Never NULL."""
    c = _col(c)
    return c.isNotNull() & ~c.isin(*BLANK_VALUES)


def same_text(a: Column | str, b: Column | str) -> Column:
    """Two-valued equality of texts with NULL read as ''."""
    return F.coalesce(_col(a), F.lit("")) == F.coalesce(_col(b), F.lit(""))


def fallback_if_null(description: Column | str, code: Column | str) -> Column:
    """The code stands in for a NULL description."""
    return F.coalesce(_col(description), _col(code))


def fallback_if_empty(description: Column | str, code: Column | str) -> Column:
    """The code stands in for a description that is exactly ''; NULL stays NULL."""
    d = _col(description)
    return F.when(d == F.lit(""), _col(code)).otherwise(d)
