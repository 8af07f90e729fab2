"""Text functions for decoding, trimming, and splitting into lines, sentences and tokens."""

import operator
import re
import string
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    split,
)

# Whitespace is Unicode's White_Space set plus the separators U+001C to U+001F. It is defined both as literal
# characters and as the body of a regex character class, which requires the (?U) flag.
_WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))
_WHITESPACE_CLASS = r"\s\x1c-\x1f"


def utf8_text(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(data.cast("string"))


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace from ``text``."""
    return btrim(text, lit(_WHITESPACE_CHARS))


def lines(text: Column) -> Column:
    """Split ``text`` into lines on LF, CRLF or CR. A trailing line terminator does not add an empty line."""
    return regexp_extract_all(text, lit(r"(?!\z)([^\r\n]*+)(?:\r\n|\r|\n|\z)"), 1)


def tokens(text: Column) -> Column:
    """Lowercase ``text`` and split it on whitespace. Punctuation stays attached and empty tokens are dropped."""
    return array_remove(split(lower(text), f"(?U)[{_WHITESPACE_CLASS}]+"), "")


def has_token(lowercase_text: Column, words: Iterable[str]) -> Column:
    """Check whether any of ``words`` appears as a whole token in ``lowercase_text``.

    A substring search rules out most rows before token boundaries are checked, which is several times cheaper
    than tokenizing every row.
    """
    conditions = (
        lowercase_text.contains(word)
        & lowercase_text.rlike(
            rf"(?U)\Q{word}\E(?<![^{_WHITESPACE_CLASS}]\Q{word}\E)(?![^{_WHITESPACE_CLASS}])"
        )
        for word in words
    )
    return reduce(operator.or_, conditions)


def find_keyword_tokens(text: Column, words: Iterable[str]) -> Column:
    """Return the lowercased tokens that match one of ``words``, allowing leading and trailing ASCII punctuation."""
    punctuation = f"[{re.escape(string.punctuation)}]*+"
    alternation = "|".join(map(re.escape, words))
    pattern = f"(?U)(?<![^{_WHITESPACE_CLASS}]){punctuation}(?:{alternation}){punctuation}(?![^{_WHITESPACE_CLASS}])"
    return regexp_extract_all(lower(text), lit(pattern), 0)


def strip_punctuation(token: Column) -> Column:
    """Remove leading and trailing ASCII punctuation and symbols from ``token``."""
    return btrim(token, lit(string.punctuation))


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is empty or contains only whitespace."""
    return ~text.rlike(f"(?U)[^{_WHITESPACE_CLASS}]")


def split_sentences(text: Column) -> Column:
    """Split ``text`` on whitespace that follows a period, exclamation mark or question mark."""
    return split(
        text,
        f"(?U)[{_WHITESPACE_CLASS}](?<=[.!?][{_WHITESPACE_CLASS}])[{_WHITESPACE_CLASS}]*",
    )


def tokenize_with_punctuation(text: Column) -> Column:
    """Split ``text`` into words, preserving case. Any other non-whitespace character becomes its own token."""
    return regexp_extract_all(
        text, lit(rf"(?U)[\p{{L}}\p{{M}}\p{{N}}']++|[^{_WHITESPACE_CLASS}]"), 0
    )


def distinct_words(text: Column) -> Column:
    """Return the distinct lowercased sequences of two or more letters in ``text``."""
    return array_distinct(regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}]{2,}+"), 0))
