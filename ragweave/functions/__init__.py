"""Column functions shared by the operators (all JVM-side expressions)."""

from ragweave.functions.text import (
    collapse_ws,
    content_hash,
    hash32,
    normal_question,
    normal_text,
    token_list,
    token_set,
)

__all__ = [
    "collapse_ws",
    "content_hash",
    "hash32",
    "normal_question",
    "normal_text",
    "token_list",
    "token_set",
]
