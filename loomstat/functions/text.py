"""Text column expressions, all evaluated inside the JVM.

White space is the 29 code points Python's ``str.split()`` splits on:
U+0009-U+000D, U+001C-U+001F, U+0085 and the Unicode separators (categories
Zs, Zl and Zp), so no-break and ideographic spaces split words.  Java's own
``\\s`` and ``\\w`` are ASCII-only, hence the explicit classes below.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of characters that are not white space (one raw token).
TOKEN = r"[^\t-\r\x1c-\x1f\x85\p{Z}]+"
# One character that is neither a letter, a number, '_' nor white space.
PUNCT = r"[^\p{L}\p{N}_\t-\r\x1c-\x1f\x85\p{Z}]"
# Characters kept by ``keep_allowed``: ASCII letters, digits and '!@#'.
NOT_ALLOWED = r"[^a-zA-Z0-9!@#]"

# Word returned when a page offers no word to pick.
FALLBACK_WORD = "słowo"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def raw_tokens(c) -> Column:
    """Array of white-space-separated tokens; case and punctuation kept; null stays null."""
    return F.regexp_extract_all(_col(c), F.lit(TOKEN), 0)


def normalize(c) -> Column:
    """Lower-case, then delete every character that is not a letter, number, '_' or white space."""
    return F.regexp_replace(F.lower(_col(c)), PUNCT, "")


def normalized_tokens(c) -> Column:
    """Array of normalised words: ``normalize`` then split on white space."""
    return raw_tokens(normalize(c))


def char_count(c) -> Column:
    """Length in code points, with null counting 0."""
    return F.coalesce(F.length(_col(c)).cast("bigint"), F.lit(0).cast("bigint"))


def keep_allowed(c, limit: int = 40) -> Column:
    """Keep ASCII letters, digits and '!@#', then the first ``limit`` characters."""
    return F.substring(F.regexp_replace(_col(c), NOT_ALLOWED, ""), 1, limit)


def nth_word(words, n, fallback: str = FALLBACK_WORD) -> Column:
    """The n-th word (from 1) of an array of words.

    n below 1 (0 included) or beyond the last word picks the last word; a null
    or empty array, or a null n, gives ``fallback``.
    """
    w = _col(words)
    n = _col(n)
    size = F.size(w)
    in_range = n.isNotNull() & (n >= 1) & (n <= size)
    idx = F.when(in_range, n.cast("int")).otherwise(size)
    usable = w.isNotNull() & (size > 0) & n.isNotNull()
    return F.when(usable, F.element_at(w, idx)).otherwise(F.lit(fallback))
