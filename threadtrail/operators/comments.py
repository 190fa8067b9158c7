"""Deduplicate and annotate fetched comment versions to get one current row per comment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtrail.functions import fields
from threadtrail.functions.links import MENTION, WHOLE_BODY, LinkRule, has_link
from threadtrail.operators.skew import top_n_per_group
from threadtrail.schema import CLEAN_COLUMNS


def deduplicate_comments(
    versions: DataFrame, scope: Sequence[str] = (), break_ties: bool = False
) -> DataFrame:
    """Return the most recently fetched version for each combination of `scope` columns and id.

    Versions are reduced map-side, and columns the caller doesn't use are pruned before the shuffle.
    Set `break_ties` if versions with the same fetch time may differ. Ties are then broken by a
    content hash, which is deterministic but requires reading all columns.
    """
    newest_first = [F.desc_nulls_last("retrieved_on")]
    if break_ties:
        # xxhash64 skips nulls, so also hash a null flag for each column.
        newest_first.append(
            F.xxhash64(*versions.columns, *map(F.isnull, versions.columns))
        )
    return top_n_per_group(versions, [*scope, "id"], newest_first, 1).drop("rank")


def project_comments(raw: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select the seven clean columns used to build conversations, plus any `extra_columns`."""
    return raw.withColumnRenamed("link_id", "post_id").select(
        *CLEAN_COLUMNS, *extra_columns
    )


def filter_parent_kind(raw: DataFrame) -> DataFrame:
    """Keep rows whose raw parent id refers to a comment or a post."""
    return raw.filter(fields.is_comment_or_post_id("parent_id"))


def normalize_parent_id(raw: DataFrame) -> DataFrame:
    """Strip the comment prefix from ``parent_id`` so it joins to ``id``. Post ids keep their prefix."""
    return raw.withColumn("parent_id", fields.strip_comment_prefix("parent_id"))


def annotate(
    raw: DataFrame, rule: LinkRule = WHOLE_BODY, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert raw rows to the schema that the other operators expect.

    The output has the seven clean columns, ``retrieved_on``, the `keep` columns and:

    - ``match``: the community linked under `rule`, ``''`` if none, or null for a null body;
    - ``reply_to``: the parent comment's id, or null;
    - ``in_thread``: whether the parent is a comment or a post, rather than an unknown type;
    - ``time``: the creation time in epoch seconds, or null.
    """
    projected = project_comments(
        raw,
        rule.first("body").alias("match"),
        fields.parent_comment_id("parent_id").alias("reply_to"),
        fields.is_comment_or_post_id("parent_id").alias("in_thread"),
        fields.epoch_seconds("created_utc").alias("time"),
        "retrieved_on",
        *keep,
    )
    return normalize_parent_id(projected)


def get_current_comments(
    raw: DataFrame, rule: LinkRule = WHOLE_BODY, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the latest annotated row for each comment.

    Links are extracted before deduplication, so queries that need only the link don't shuffle the body.
    """
    return deduplicate_comments(annotate(raw, rule, keep))


def get_thread_comments(raw: DataFrame, rule: LinkRule = WHOLE_BODY) -> DataFrame:
    """Return comments whose latest version belongs to a thread, with no fallback to older versions."""
    return get_current_comments(raw, rule).filter("in_thread")


def get_current_links(raw: DataFrame, rule: LinkRule = MENTION) -> DataFrame:
    """Return one row per comment whose latest version has a link, with its ``source`` and ``target``.

    ``author`` is null for removed accounts. Versions without a link are needed only to supersede
    older ones, so only their id and fetch time are shuffled.
    """
    link = F.struct(
        F.col("subreddit").alias("source"),
        F.col("match").alias("target"),
        fields.author_or_null().alias("author"),
        "post_id",
        "score",
        "time",
    )
    versions = annotate(raw, rule).select(
        "id", "retrieved_on", F.when(has_link(), link).alias("link")
    )
    return (
        deduplicate_comments(versions)
        .filter(F.col("link").isNotNull())
        .select("id", "link.*")
    )


def extract_links(
    raw: DataFrame, strict: LinkRule = WHOLE_BODY, loose: LinkRule = MENTION
) -> DataFrame:
    """Extract each thread comment's `strict` link, first `loose` link and comma-separated `loose` links."""
    mention_columns = {
        "mention": loose.first(),
        "all_mentions": F.array_join(loose.every(), ","),
    }
    current = get_current_comments(
        raw.withColumns(mention_columns), strict, keep=list(mention_columns)
    )
    return current.filter("in_thread").select("id", "match", *mention_columns)


def filter_linking(comments: DataFrame, target: str | None = None) -> DataFrame:
    """Keep comments that link to `target`, or to any community if `target` is None."""
    return comments.filter(has_link() if target is None else F.col("match") == target)


def filter_top_level(comments: DataFrame) -> DataFrame:
    """Keep comments that reply directly to a post."""
    return comments.filter(F.col("in_thread") & F.col("reply_to").isNull())
