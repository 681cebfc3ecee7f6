"""Column expressions for text. A word is a run of characters other than ASCII whitespace."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtally.functions import ColumnOrName

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: ColumnOrName) -> Column:
    """Split text into words, preserving order. Returns an empty array for null."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def remove_chars(text: ColumnOrName, char_class: str) -> Column:
    """Remove the characters matching a regex character class, given without its brackets."""
    return F.regexp_replace(null_to_empty(text), f"[{char_class}]+", "")


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
