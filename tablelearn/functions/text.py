"""Column expressions over free text: tokens, words and characters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters, taken after lower-casing.
LETTER_RUN = r"\p{L}+"
# Unicode-aware white space (Java's UNICODE_CHARACTER_CLASS flag).
UNICODE_SPACE = r"(?U)\s+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def letter_tokens(text: str | Column) -> Column:
    """Lower-cased letter-run tokens of a text, in order.

    Lower case is taken letter by letter: a capital sigma or a dotted capital I
    does not depend on its neighbours and stays one letter.
    """
    return F.regexp_extract_all(F.lower(F.translate(_col(text), "İΣ", "iσ")), F.lit(LETTER_RUN), 0)


def strip_unicode_space(text: str | Column) -> Column:
    return F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", "")


def word_count(text: str | Column) -> Column:
    """Number of white-space separated words (Unicode white space, no empty words)."""
    t = strip_unicode_space(text)
    return F.when(t == "", F.lit(0)).otherwise(F.size(F.split(t, UNICODE_SPACE)))


def first_char(text: str | Column) -> Column:
    """First code point of a text; NULL for empty text."""
    t = _col(text)
    return F.when(F.length(t) > 0, F.substring(t, 1, 1))
