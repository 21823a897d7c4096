"""Native column rules: key normalization, value folding and text codecs."""

from keysync.functions.codec import (
    TRUE_FLAGS,
    as_text,
    bool_text,
    flag_from_enabled,
    is_legacy_encoded,
    parse_flag,
    repair_encoding,
    timestamp_text,
)
from keysync.functions.text import (
    CATEGORY_PREFIXES,
    OUTER_WHITESPACE,
    SPACE_ESCAPE,
    escape_spaces,
    extract_parenthesized,
    fallback_if_empty,
    fallback_if_null,
    first_number,
    first_token,
    fold,
    is_blank,
    is_filled,
    keep_digits,
    normalize_key,
    prefix_by_category,
    same_text,
    strip_outer,
    truncate,
)

__all__ = [
    "CATEGORY_PREFIXES",
    "OUTER_WHITESPACE",
    "SPACE_ESCAPE",
    "TRUE_FLAGS",
    "as_text",
    "bool_text",
    "escape_spaces",
    "extract_parenthesized",
    "fallback_if_empty",
    "fallback_if_null",
    "first_number",
    "first_token",
    "flag_from_enabled",
    "fold",
    "is_blank",
    "is_filled",
    "is_legacy_encoded",
    "keep_digits",
    "normalize_key",
    "parse_flag",
    "prefix_by_category",
    "repair_encoding",
    "same_text",
    "strip_outer",
    "timestamp_text",
    "truncate",
]
