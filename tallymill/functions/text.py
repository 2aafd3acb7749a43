"""Text normalization and tokenization."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, as_column

# The 18 characters treated as punctuation: ! " # $ % & ' ( ) * + , - . : ; ? ]
PUNCTUATION = r"\x21-\x2E:;?\]"
# Whitespace delimiters: space, tab, LF, CR and form feed, but not vertical tab.
WHITESPACE = " \t\n\r\f"


class Tokenizer(Enum):
    """Tokenization modes. They produce different tokens, so each job specifies which one it uses.

    For the line `[Exit] O'er 42!` they produce:

    - `RAW`: `[Exit]`, `O'er`, `42!`. Case-preserving, split on spaces and line breaks only.
    - `PUNCT`: `[exit`, `o`, `er`, `42`. Lowercased, split on whitespace and punctuation.
    - `ALPHA`: `exit`, `o`, `er`. Lowercased, split on any character outside a-z.
    """

    RAW = "raw"
    PUNCT = "punct"
    ALPHA = "alpha"


_WORD_PATTERNS = {
    Tokenizer.RAW: r"[^ \r\n]+",
    Tokenizer.PUNCT: rf"[^{PUNCTUATION} \t\n\r\f]+",
    Tokenizer.ALPHA: "[a-z]+",
}


def extract_words(text: ColumnOrName, tokenizer: Tokenizer = Tokenizer.ALPHA) -> Column:
    """Tokenize `text` into an ordered array of words in one regex pass. Null input returns null."""
    normalized = as_column(text) if tokenizer is Tokenizer.RAW else F.lower(text)
    return F.regexp_extract_all(normalized, F.lit(_WORD_PATTERNS[tokenizer]), 0)


def strip_punctuation(text: ColumnOrName) -> Column:
    """Replace each punctuation character with a space."""
    return F.regexp_replace(text, f"[{PUNCTUATION}]", " ")


def replace_non_letters(text: ColumnOrName) -> Column:
    """Replace each character outside a-z with a space."""
    return F.regexp_replace(text, "[^a-z]", " ")


def trim_whitespace(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def collapse_spaces(text: ColumnOrName) -> Column:
    """Collapse consecutive whitespace into a single space."""
    return F.regexp_replace(text, f"[{WHITESPACE}]+", " ")


def letters_only(text: ColumnOrName) -> Column:
    """Keep only the a-z sequences in `text`, separated by single spaces."""
    return trim_whitespace(collapse_spaces(replace_non_letters(text)))


def split_nonempty(text: ColumnOrName, separators: str) -> Column:
    """Split on any character in `separators` and drop empty tokens."""
    if separators in (" ", "\t"):
        # Java bypasses the regex engine when splitting on a single literal character.
        pattern = separators
    else:
        pattern = "[" + "".join(rf"\x{{{ord(char):X}}}" for char in separators) + "]"
    return F.array_remove(F.split(text, pattern), "")


def split_whitespace(text: ColumnOrName) -> Column:
    """Split on whitespace and drop empty tokens."""
    return split_nonempty(text, WHITESPACE)


def word_windows(words_col: str, window_size: int) -> Column:
    """Build a sliding window struct (`w0`, `w1`, ...) starting at each word of an array column.

    Fields past the end of the array are null.
    """
    return F.arrays_zip(
        *(
            F.slice(words_col, i + 1, F.size(words_col)).alias(f"w{i}")
            for i in range(window_size)
        )
    )
