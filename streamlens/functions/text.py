"""Text expressions: search query cleaning, case mapping and reversal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace of the cleaning rule: space, tab, line feed, vertical tab,
# form feed and carriage return (Java's ASCII-only \s).
WHITESPACE = " \\t\\n\\x0B\\f\\r"
_NOT_KEPT = f"[^a-zA-Z0-9{WHITESPACE}]"
_BLANK_RUN = f"[{WHITESPACE}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_query(c: Column | str) -> Column:
    """Clean a search query.

    Deletes every character other than ASCII letters, digits and whitespace
    (so ``t-shirt`` becomes ``tshirt``), collapses whitespace runs to one
    space, trims, lower-cases, and keeps the first occurrence of each word in
    order. Null stays null; a query with nothing left becomes ``""``.
    """
    kept = F.regexp_replace(_col(c), _NOT_KEPT, "")
    spaced = F.trim(F.regexp_replace(kept, _BLANK_RUN, " "))
    return F.array_join(F.array_distinct(F.split(F.lower(spaced), " ")), " ")


def has_query_word(c: Column | str) -> Column:
    """True when a raw query cleans to a non-empty text.

    Cleaning keeps exactly the ASCII letters and digits, so a query cleans to
    something iff it holds one; this cheap test replaces comparing the cleaned
    text with ``""``.
    """
    return _col(c).rlike("[a-zA-Z0-9]")


def query_words(cleaned: Column | str) -> Column:
    """The words of a cleaned query, as an array (empty for ``""``)."""
    cleaned = _col(cleaned)
    return F.when(cleaned == "", F.array().cast("array<string>")).otherwise(F.split(cleaned, " "))


def upper_text(c: Column | str) -> Column:
    """Upper-case by Unicode full case mapping (``ß`` gives ``SS``), the same in every locale."""
    return F.collate(F.upper(F.collate(_col(c), "UNICODE")), "UTF8_BINARY")


def reverse_text(c: Column | str) -> Column:
    """Reverse by Unicode code point."""
    return F.reverse(_col(c))
