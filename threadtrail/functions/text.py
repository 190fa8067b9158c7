"""Column expressions for formatting and tokenizing comment text.

The patterns use Java's named character classes, which are ASCII-only and up to ten times faster
than the equivalent explicit ranges.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_WIDTH = 60
# Characters of a comment body that are allowed in a graph label.
LABEL_CHARACTERS = r"\w \n+():./\[\]"


def null_to_empty(value: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(value, F.lit(""))


def ascii_only(text: Column | str) -> Column:
    """Remove non-ASCII characters (above U+007F)."""
    return F.regexp_replace(text, r"\P{ASCII}", "")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def replace_newlines(text: Column | str) -> Column:
    """Replace each carriage return and line feed with a space. Returns ``''`` for null."""
    return F.regexp_replace(null_to_empty(text), r"[\r\n]", " ")


def wrap(text: Column, width: int) -> Column:
    """Wrap text to at most `width` characters per line, breaking at spaces and splitting longer words."""
    normalized_text = F.trim(F.regexp_replace(text, r"[\t-\r]", " "))
    wrapped_text = F.regexp_replace(
        normalized_text, rf"(?s)(.{{1,{width}}})(?: +|\z)|(.{{{width}}})", "$1$2\n"
    )
    return F.rtrim(wrapped_text, F.lit("\n"))


def comment_label(
    author_col: str = "author", score_col: str = "score", body_col: str = "body"
) -> Column:
    """Build a newline-separated label from the author, score and wrapped, sanitized body."""
    wrapped_body = wrap(ascii_only(null_to_empty(body_col)), LABEL_WIDTH)
    return F.concat_ws(
        "\n",
        ascii_only(null_to_empty(author_col)),
        null_to_empty(F.col(score_col).cast("string")),
        F.regexp_replace(wrapped_body, f"[^{LABEL_CHARACTERS}]", ""),
    )


def dot_string(*parts: Column | str) -> Column:
    """Concatenate the parts into an escaped, double-quoted DOT string literal."""
    escaped = F.regexp_replace(F.concat(*parts), r'(["\\])', r"\\$1")
    return F.concat(F.lit('"'), escaped, F.lit('"'))


def terms(text: Column | str, min_length: int = 3) -> Column:
    """Tokenize text into lowercase runs of at least `min_length` ASCII letters, preserving order."""
    tokens = F.regexp_extract_all(text, F.lit(rf"\p{{Alpha}}{{{min_length},}}"), 0)
    return F.transform(tokens, F.lower)
