"""Tokenizers and line predicates for word counting.

Two splitting rules exist:

* word tokens: lower-case the text, then split on runs of characters that
  are not ASCII letters, digits or ``_``.  Non-ASCII letters separate words,
  so ``Été`` yields ``t``.
* space tokens: split at every single U+0020 and keep everything else,
  case and punctuation included.

Both drop trailing empty tokens, keep a leading one, give ``['']`` for an
empty line and ``[]`` for a line made only of separators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words (everything except ASCII word characters).
WORD_SEPARATOR = r"[^a-z0-9_]+"
SPACE = " "
SPACE_RUN = " +"

# White space as a blank-line filter sees it: U+0009-U+000D, U+001C-U+001F,
# U+0020, U+1680, U+2000-U+2006, U+2008-U+200A, U+2028, U+2029, U+205F and
# U+3000.  The no-break spaces U+00A0, U+2007 and U+202F are not included.
WHITE_SPACE_CLASS = (
    "\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\u1680\\u2000-\\u2006\\u2008-\\u200A"
    "\\u2028\\u2029\\u205F\\u3000"
)


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_dropping_trailing(text: Column | str, separator: str, run: str | None = None) -> Column:
    """Split on a regex, dropping trailing empty tokens.

    ``run`` matches one or more separators in a row (defaults to
    ``separator``, for patterns that already match runs).  An empty string
    gives ``['']``; a string of only separators gives ``[]``.
    """
    t = _as_col(text)
    run = run or separator
    trimmed = F.regexp_replace(t, f"(?:{run})\\z", "")
    only_separators = t.rlike(f"\\A(?:{run})\\z")
    return F.when(only_separators, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, separator, -1))


def word_tokens(text: Column | str) -> Column:
    """Lower-cased word tokens, keeping a leading empty token."""
    return split_dropping_trailing(F.lower(_as_col(text)), WORD_SEPARATOR)


def space_tokens(text: Column | str) -> Column:
    """Tokens split at single spaces; case and punctuation are kept."""
    return split_dropping_trailing(_as_col(text), SPACE, SPACE_RUN)


def has_visible_character(text: Column | str) -> Column:
    """True when the text has a character that is not white space."""
    return _as_col(text).rlike(f"[^{WHITE_SPACE_CLASS}]")
