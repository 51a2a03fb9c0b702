"""Review-text expressions: lower-casing and tokenising into words.

A token is a maximal run of Unicode letters (general category L) in the lower-cased
text. Digits, apostrophes, hyphens, emoji, punctuation and white space separate tokens.
No Unicode normalisation is applied, so in decomposed (NFD) text a combining mark splits
a word. The whole text is tokenised, however long.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One token: a maximal run of Unicode letters.
LETTER_RUN = r"\p{L}+"


def words(sentence: Column) -> Column:
    """Array of the lower-cased letter runs of a sentence, in order, repeats kept.

    A null sentence gives null and an empty one an empty array; exploding either gives
    no rows.
    """
    return F.regexp_extract_all(F.lower(sentence), F.lit(LETTER_RUN), 0)


def tab_field(c: Column) -> Column:
    """A value as one field of a tab-separated line: null becomes empty, and tabs or
    line breaks inside the value become spaces so the layout cannot shift."""
    return F.coalesce(F.regexp_replace(c.cast("string"), r"[\t\r\n]", " "), F.lit(""))


def tsv_line(*cols: Column) -> Column:
    """Tab-joined fields, each made safe with :func:`tab_field`."""
    return F.concat_ws("\t", *[tab_field(c) for c in cols])


# Stepwise cleaning, equivalent to :func:`words` when followed by :func:`space_tokens`.
# White space here is the ASCII set: space, tab, line feed, vertical tab, form feed, CR.
_WHITE = r"\t\n\x0b\f\r "


def letters_only(text: Column) -> Column:
    """Each character that is neither a Unicode letter nor white space becomes a space."""
    return F.regexp_replace(text, rf"[^\p{{L}}{_WHITE}]", " ")


def collapse_spaces(text: Column) -> Column:
    """Each run of white space becomes one space; the ends are not trimmed."""
    return F.regexp_replace(text, rf"[{_WHITE}]+", " ")


def space_tokens(text: Column) -> Column:
    """The non-empty pieces of a text split at single spaces, repeats kept."""
    return F.array_remove(F.split(text, " ", -1), "")


def cleaned_words(sentence: Column) -> Column:
    """:func:`words` computed step by step: lower-case, letters only, collapsed spaces, split."""
    return space_tokens(collapse_spaces(letters_only(F.lower(sentence))))
