"""Column rules that turn stored values into text and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keysync.functions.text import OUTER_WHITESPACE, ascii_lower

# Texts that read as true for a free-text flag, after trimming and ASCII lower-casing.
TRUE_FLAGS = ("1", "true", "on", "yes")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def repair_encoding(b: Column | str) -> Column:
    """Bytes to text: valid UTF-8 as UTF-8, anything else as ISO-8859-1 (one character per byte)."""
    b = _col(b)
    as_utf8 = b.cast("string")
    return F.when(b.isNull(), F.lit(None).cast("string")).when(
        F.is_valid_utf8(as_utf8), as_utf8
    ).otherwise(F.decode(b, "ISO-8859-1"))


def is_legacy_encoded(b: Column | str) -> Column:
    """True when the bytes are not valid UTF-8; NULL for NULL."""
    b = _col(b)
    return ~F.is_valid_utf8(b.cast("string"))


def parse_flag(c: Column | str) -> Column:
    """Lenient boolean: '1', 'true', 'on', 'yes' (any ASCII case, outer white space) are true.

    Everything else is false, NULL stays NULL. Deliberately not a cast: a cast
    rejects '' and reads 'y' as true.
    """
    c = _col(c)
    return ascii_lower(F.btrim(c, F.lit(OUTER_WHITESPACE))).isin(*TRUE_FLAGS)


def flag_from_enabled(enabled: Column | str) -> Column:
    """A row is dropped exactly when its enabled column is 0; NULL counts as not dropped."""
    return _col(enabled).eqNullSafe(F.lit(0))


def as_text(c: Column | str) -> Column:
    """Plain text of any value: NULL as '', booleans as '1' and ''."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def bool_text(c: Column | str) -> Column:
    """A boolean as the API reads it: true is '1', false and NULL are ''."""
    return F.when(_col(c), F.lit("1")).otherwise(F.lit(""))


def timestamp_text(c: Column | str) -> Column:
    """'YYYY-MM-DD HH:MM:SS', fractions dropped; NULL as ''."""
    return F.coalesce(F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss"), F.lit(""))
