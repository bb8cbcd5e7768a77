"""Text cleaning and tokenizing expressions.

Cleaning (the landing step) works on each text value in four ordered steps:

1. delete every comma;
2. collapse each run of whitespace into one space and trim both ends;
3. delete every character that is not an ASCII letter, ASCII digit or whitespace;
4. replace backslash-n pairs, newlines and backslashes with a space.

Whitespace means U+0009..U+000D, U+001C..U+0020, U+0085 and every Unicode
space, line or paragraph separator (the characters Python's ``str.split``
splits on). Java's ``\\s`` is ASCII-only, hence the explicit class.

Tokenizing lower-cases the text and keeps each maximal run of Unicode letters,
numbers and underscores that holds no decimal digit, so ``python3`` yields no
word at all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Body of a regex character class matching the whitespace defined above.
WHITESPACE = r"\t-\r\x1c-\x20\x85\p{Z}"

# A word: a maximal run of letters, numbers or underscores without a decimal digit.
TOKEN = r"(?<![\p{L}\p{N}_])[\p{L}\p{Nl}\p{No}_]+(?![\p{L}\p{N}_])"

# The same rule on cleaned, lower-cased text, which holds only [a-z0-9 ].
CLEAN_TOKEN = r"(?<![a-z0-9])[a-z]+(?![a-z0-9])"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """The four cleaning steps, in order; null stays null."""
    c = _col(c)
    no_commas = F.replace(c, F.lit(","), F.lit(""))
    collapsed = F.trim(F.regexp_replace(no_commas, f"[{WHITESPACE}]+", " "))
    kept = F.regexp_replace(collapsed, f"[^a-zA-Z0-9{WHITESPACE}]", "")
    out = F.replace(kept, F.lit("\\n"), F.lit(" "))
    out = F.replace(out, F.lit("\n"), F.lit(" "))
    return F.replace(out, F.lit("\\"), F.lit(" "))


def joined_text(*cols) -> Column:
    """Title and body joined by a space, null read as empty."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(" "))
        parts.append(F.coalesce(_col(c), F.lit("")))
    return F.concat(*parts)


def tokens(c) -> Column:
    """Lower-cased words of raw text (no cleaning), in order, as an array."""
    return F.regexp_extract_all(F.lower(F.coalesce(_col(c), F.lit(""))), F.lit(TOKEN), 0)


def cleaned_words(*cols) -> Column:
    """Words of the cleaned text of ``cols`` joined by spaces, in order.

    Equal to tokenizing ``clean_text(c1) || ' ' || clean_text(c2) ...`` with
    null read as empty, but fused into two regex passes: deleting the
    characters cleaning would delete joins the same fragments, and the
    remaining whitespace separates the same words.
    """
    text = joined_text(*cols)
    kept = F.regexp_replace(text, f"[^a-zA-Z0-9{WHITESPACE}]+", "")
    return F.regexp_extract_all(F.lower(kept), F.lit(CLEAN_TOKEN), 0)


def cleaned_tokens(c) -> Column:
    """Words of ``clean_text(c)`` (null read as empty)."""
    return cleaned_words(c)
