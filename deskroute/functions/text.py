"""Cleaning and tokenization rules that prepare raw complaint text for scoring."""

import re
import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    expr,
    lit,
    lower,
    regexp_replace,
    replace,
    size,
    split,
    trim,
)

# Matches a token after the cleaning rules have been applied.
PLAIN_WORD = "[a-z]+"

# Listing every letter in a pattern makes Java use a lookup table, which is several times faster
# than testing a character against two ranges.
_LETTERS = string.ascii_letters


def or_empty(text: Column | str) -> Column:
    """Replace null text with the empty string."""
    return coalesce(text, lit(""))


def lowercase(text: Column) -> Column:
    return lower(text)


def strip_quotes(text: Column) -> Column:
    return replace(text, lit('"'), lit(" "))


def strip_line_break_tags(text: Column) -> Column:
    """Replace exact matches of ``<br />`` with a space. Other tag names remain as tokens."""
    return replace(text, lit("<br />"), lit(" "))


def strip_symbols(text: Column) -> Column:
    """Replace everything except ASCII letters and digits with spaces.

    Accented letters and line breaks are also replaced.
    """
    return regexp_replace(text, f"[^{_LETTERS}{string.digits} ]", " ")


def strip_digits(text: Column) -> Column:
    return regexp_replace(text, "[0-9]", " ")


def drop_single_letters(text: Column) -> Column:
    """Drop a letter between two spaces. Matches don't overlap: ``x a b c y`` keeps its ``b``."""
    return regexp_replace(text, " [a-z] ", " ")


def collapse_spaces(text: Column) -> Column:
    return regexp_replace(text, " {2,}", " ")


def trim_text(text: Column) -> Column:
    return trim(text)


# Order matters. Stop-word removal follows these rules as the ninth and final step.
CLEANING_RULES: tuple[Callable[[Column], Column], ...] = (
    lowercase,
    strip_quotes,
    strip_line_break_tags,
    strip_symbols,
    strip_digits,
    drop_single_letters,
    collapse_spaces,
    trim_text,
)

# The only two non-ASCII characters whose lowercase form contains an ASCII letter, mapped to the
# output of the cleaning rules.
_UNICODE_TO_ASCII_LOWER = {
    "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}": "i ",
    "\N{KELVIN SIGN}": "k",
}

# Matches one non-letter or a whole line-break tag. A double quote may replace the tag's space.
_NON_LETTER_OR_TAG = f'[^{_LETTERS} ](?:(?<=<)[bB][rR][ "]/>)?'


def split_plain_words(text: Column) -> Column:
    """Split text into the same tokens as :data:`CLEANING_RULES`, possibly with empty strings.

    Scoring uses this version because it needs two regex passes instead of four. It lowercases only
    ASCII, so it is also locale-independent.
    """
    for char, replacement in _UNICODE_TO_ASCII_LOWER.items():
        text = replace(text, lit(char), lit(replacement))
    normalized = lower(regexp_replace(text, _NON_LETTER_OR_TAG, " "))
    return split(drop_single_letters(normalized), " ")


def filter_stop_words(tokens_col: str, stop_words: Iterable[str]) -> Column:
    """Remove empty strings and stop words from an array column of cleaned tokens.

    Order and duplicates are preserved. Stop words that don't match :data:`PLAIN_WORD` can never
    equal a token and are skipped, which also makes the rest safe to quote in SQL. Spark converts
    the ``IN`` list to a hash set.
    """
    excluded = {"", *(word for word in stop_words if re.fullmatch(PLAIN_WORD, word))}
    quoted = ", ".join(f"'{word}'" for word in sorted(excluded))
    return expr(f"filter(`{tokens_col}`, word -> word NOT IN ({quoted}))")


def word_count(text: Column) -> Column:
    """Count the non-empty tokens, splitting on the space character only."""
    return size(array_remove(split(text, " "), ""))
