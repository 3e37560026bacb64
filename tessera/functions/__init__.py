"""Column functions: ISO time text, word counts, derived point ids."""

from tessera.functions.ids import point_id, row_key
from tessera.functions.text import WORD_PATTERN, has_more_words_than, word_count
from tessera.functions.times import iso_text, iso_text_of, utc_now

__all__ = ["WORD_PATTERN", "has_more_words_than", "iso_text", "iso_text_of", "point_id",
           "row_key", "utc_now", "word_count"]
