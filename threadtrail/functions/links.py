"""Extraction of community links from comment text."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# In Java regexes, this matches ASCII letters, digits and the underscore.
NAME_CHARACTER = r"\w"


@dataclass(frozen=True)
class LinkRule:
    """A link extraction rule: a Java regex and the group that captures the community name.

    Text without the literal `marker` is skipped. Few comments contain a link, so prefiltering on a
    substring present in every link makes extraction several times faster.
    """

    pattern: str
    group: int = 1
    fold_case: bool = False
    marker: str = ""

    def _searched(self, body_col: str) -> Column:
        return F.when(~F.col(body_col).contains(self.marker), "").otherwise(
            F.col(body_col)
        )

    def first(self, body_col: str = "body") -> Column:
        """Extract the first linked name. Returns ``''`` if there is no link, and null for null input."""
        name = F.regexp_extract(self._searched(body_col), self.pattern, self.group)
        return F.lower(name) if self.fold_case else name

    def every(self, body_col: str = "body") -> Column:
        """Extract the distinct linked names in order of first appearance."""
        names = F.regexp_extract_all(
            self._searched(body_col), F.lit(self.pattern), self.group
        )
        return F.array_distinct(
            F.transform(names, F.lower) if self.fold_case else names
        )


_NAME = f"({NAME_CHARACTER}+)"
_NOT_INSIDE_WORD = f"(?<!{NAME_CHARACTER})"

# In Java, `$` also matches before a single trailing line break. This is intentionally allowed.
WHOLE_BODY = LinkRule(f"^/?r/{_NAME}$")
MENTION = LinkRule(f"{_NOT_INSIDE_WORD}r/{_NAME}", marker="r/")
MENTION_ANY_CASE = LinkRule(
    f"{_NOT_INSIDE_WORD}[rR]/{_NAME}", fold_case=True, marker="/"
)

LINK_RULES = {
    "whole-body": WHOLE_BODY,
    "mention": MENTION,
    "mention-any-case": MENTION_ANY_CASE,
}


def has_link(match_col: str = "match") -> Column:
    """Check whether a rule matched a link. Returns false for null."""
    return F.col(match_col).isNotNull() & (F.col(match_col) != "")


def is_valid_name(name_col: str) -> Column:
    """Check whether the entire value is a valid community name. Returns false for null."""
    return F.col(name_col).isNotNull() & F.col(name_col).rlike(
        rf"\A{NAME_CHARACTER}+\z"
    )
