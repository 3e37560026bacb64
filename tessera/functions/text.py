"""Word counting that agrees with Python's ``str.split()``.

Java's ``\\s`` covers fewer characters than Python's notion of white space,
so the separator set is spelled out: the code points below are the ones
``str.split()`` with no argument splits on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.split() sees it: U+0009-U+000D,
# U+001C-U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029,
# U+202F, U+205F, U+3000.
WHITE_SPACE_CLASS = (r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                     r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")

# A word is a maximal run of characters outside that set.
WORD_PATTERN = f"[^{WHITE_SPACE_CLASS}]+"


def word_count(text: Column | str) -> Column:
    """Number of words in ``text`` as BIGINT; null text gives null, blank 0."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def has_more_words_than(text: Column | str, minimum: int) -> Column:
    """Non-null, non-empty text with strictly more than ``minimum`` words."""
    text = F.col(text) if isinstance(text, str) else text
    return text.isNotNull() & (text != F.lit("")) & (word_count(text) > F.lit(minimum))
