"""Column expressions for parsing raw comment fields: type-prefixed ids, timestamps and authors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The forum's id prefixes for comments and posts, and its placeholder for deleted accounts.
COMMENT_PREFIX = "t1_"
POST_PREFIX = "t3_"
REMOVED_AUTHOR = "[deleted]"

SECONDS_PER_DAY = 86_400


def is_post_id(parent_id_col: str) -> Column:
    """Check whether a raw parent id refers to a post, meaning the comment is top-level."""
    return F.col(parent_id_col).startswith(POST_PREFIX)


def is_comment_or_post_id(parent_id_col: str) -> Column:
    """Check whether a raw parent id refers to a comment or a post. Returns false for null."""
    has_known_prefix = F.col(parent_id_col).startswith(COMMENT_PREFIX) | is_post_id(
        parent_id_col
    )
    return F.col(parent_id_col).isNotNull() & has_known_prefix


def parent_comment_id(parent_id_col: str) -> Column:
    """Return the parent comment's id without its prefix, or null if the parent is not a comment."""
    raw_id = F.col(parent_id_col)
    return F.when(
        raw_id.startswith(COMMENT_PREFIX),
        F.substr(raw_id, F.lit(len(COMMENT_PREFIX) + 1)),
    )


def strip_comment_prefix(parent_id_col: str) -> Column:
    """Strip one leading comment prefix from a raw parent id so it can be joined to ``id``."""
    return F.coalesce(parent_comment_id(parent_id_col), parent_id_col)


def epoch_seconds(created_utc_col: str) -> Column:
    """Parse a string of 1 to 10 digits as epoch seconds. Returns null for any other value."""
    text = F.col(created_utc_col)
    return F.when(text.rlike(r"\A[0-9]{1,10}\z"), text.try_cast("long"))


def utc_day(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def format_month(day: Column) -> Column:
    """Format a date as ``YYYY-MM``."""
    return F.substring(day.cast("string"), 1, 7)


def utc_month(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC month formatted as ``YYYY-MM``."""
    return format_month(utc_day(seconds))


def author_or_null(author_col: str = "author") -> Column:
    """Return the author, or null for the placeholder shared by all deleted accounts."""
    return F.when(F.col(author_col) != REMOVED_AUTHOR, F.col(author_col))


def signed_log(score: Column) -> Column:
    """Apply a sign-preserving log transform to a score so that outliers don't dominate."""
    return F.signum(score) * F.log1p(F.abs(score.cast("double")))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))
