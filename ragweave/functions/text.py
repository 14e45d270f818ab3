"""Text column functions: tokens, normal forms and hashes.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters or digits, compared lower-cased.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# White space as Python's str.isspace defines it (Java's \s alone misses
# the Unicode spaces); trim and collapse use this class.
_WS_CHARS = r"\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WS = f"[{_WS_CHARS}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def token_list(text) -> Column:
    """Lower-cased tokens in order, repeats kept; empty for null text."""
    t = _col(text)
    return F.coalesce(
        F.regexp_extract_all(F.lower(t), F.lit(TOKEN_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def token_set(text) -> Column:
    """Distinct lower-cased tokens, sorted; empty for null text."""
    return F.array_sort(F.array_distinct(token_list(text)))


def trim_ws(text) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(_col(text), rf"^{_WS}+|{_WS}+$", "")


def collapse_ws(text) -> Column:
    """Trim and collapse every white-space run to one space."""
    return F.regexp_replace(trim_ws(text), rf"{_WS}+", " ")


def normal_text(text) -> Column:
    """Trimmed, white space collapsed; case and Unicode form kept."""
    return collapse_ws(text)


def normal_question(text) -> Column:
    """Normal form of a question for matching repeats.

    Trimmed, lower-cased, white-space runs collapsed to one space, then
    trailing '?' characters and spaces removed.
    """
    return F.regexp_replace(F.lower(collapse_ws(text)), r"[? ]+$", "")


def is_blank(text) -> Column:
    """True when text is null or empty after trimming."""
    t = _col(text)
    # stops at the first other character
    return t.isNull() | ~t.rlike(f"[^{_WS_CHARS}]")


def hash32(s) -> Column:
    """First 8 hex digits of the MD5 of a string, as a non-negative bigint."""
    return F.conv(F.substring(F.md5(_col(s)), 1, 8), 16, 10).cast("bigint")


def content_hash(text) -> Column:
    """Digest of a text, equal exactly when the texts are equal (SHA-256)."""
    return F.sha2(_col(text), 256)
