"""White-space cleaning, content fingerprints and the placeholder scorer.

All of these are built-in Spark expressions, so they run inside whole-stage
codegen.  The regular expressions are written so that Java's engine (Spark)
and RE2 (DuckDB) read them the same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space: the Unicode White_Space characters plus the four information
# separators U+001C to U+001F, i.e. every character Python's str.isspace() accepts.
WHITE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
WHITE_SPACE_RUN = WHITE_SPACE_CLASS + "+"
EDGE_WHITE_SPACE = "^" + WHITE_SPACE_RUN + "|" + WHITE_SPACE_RUN + "$"

# Number of leading code points of the cleaned text that enter the fingerprint.
FINGERPRINT_TEXT_CHARS = 200
# Score given to an article with no text.
NEUTRAL_SCORE = 0.5


def strip_white_space(c: Column) -> Column:
    """Remove leading and trailing white space; inner white space stays."""
    return F.regexp_replace(c, EDGE_WHITE_SPACE, "")


def collapse_white_space(c: Column) -> Column:
    """Turn every white-space run into one space, then strip the ends."""
    return F.trim(F.regexp_replace(c, WHITE_SPACE_RUN, " "))


def fingerprint(title: Column, text: Column) -> Column:
    """SHA-256 hex of the title followed by the first 200 code points of the text.

    Both arguments should already be cleaned; a null counts as ''.  There is
    no separator and case matters.
    """
    head = F.substring(F.coalesce(text, F.lit("")), 1, FINGERPRINT_TEXT_CHARS)
    return F.sha2(F.concat(F.coalesce(title, F.lit("")), head), 256)


def placeholder_score(text: Column) -> Column:
    """A repeatable score in [0, 1): the first 32 bits of SHA-256 of the text over 2^32.

    It carries no sentiment meaning; it stands in for a real scorer.  Null or
    empty text gets the neutral 0.5.
    """
    top32 = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.when(text.isNull() | (text == ""), F.lit(NEUTRAL_SCORE)).otherwise(top32 / 4294967296.0)


def has_edge_white_space(c: Column) -> Column:
    """Whether a string starts or ends with white space."""
    return c.rlike("^" + WHITE_SPACE_CLASS) | c.rlike(WHITE_SPACE_CLASS + "$")
