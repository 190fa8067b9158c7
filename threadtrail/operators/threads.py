"""Operators on complete threads: the unpruned reply graph, including side branches.

`comments` is the output of `threadtrail.operators.comments.get_thread_comments`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtrail.functions import fields
from threadtrail.functions.links import has_link
from threadtrail.operators.conversations import with_comment_columns
from threadtrail.operators.forest import LOOP, ROOTED, Forest
from threadtrail.operators.groups import join_by_target, keep_matched_components
from threadtrail.operators.skew import salted_join, with_group_totals
from threadtrail.operators.subtrees import Subtrees
from threadtrail.schema import CONVERSATION_COLUMNS, LINKED_COLUMNS
from threadtrail.scratch import materialize


def build_reply_graph(
    df: DataFrame, id_col: str = "id", src_col: str = "id", dst_col: str = "parent_id"
) -> tuple[DataFrame, DataFrame]:
    """Convert a DataFrame to vertices (its rows, keyed by ``id``) and edges (``src``, ``dst``; one per row).

    This is the default input format of `threadtrail.network.components.connected_components`.
    """
    edges = df.select(F.col(src_col).alias("src"), F.col(dst_col).alias("dst"))
    return df.withColumnRenamed(id_col, "id"), edges


def build_reply_edges(
    comments: DataFrame,
    id_col: str = "id",
    src_col: str = "id",
    dst_col: str = "parent_id",
) -> DataFrame:
    """Build an edge from each comment to its parent, classified as ``post``, ``comment`` or ``absent``."""
    projected = comments.select(
        id_col, src_col, dst_col, F.col("reply_to").isNull(), "post_id"
    )
    edges = materialize(projected.toDF("id", "src", "dst", "to_post", "post_id"))
    vertices = edges.select(
        F.col("id").alias("dst"), F.struct("post_id").alias("parent")
    )
    post_edges = edges.filter("to_post").select(
        "src", "dst", F.lit("post"), F.lit(False)
    )
    dst_kind = F.when(F.col("parent").isNotNull(), "comment").otherwise("absent")
    crosses_post = F.coalesce(F.col("post_id") != F.col("parent.post_id"), F.lit(False))
    joined = salted_join(edges.filter(~F.col("to_post")), vertices, ["dst"], "left")
    reply_edges = joined.select(
        "src", "dst", dst_kind.alias("dst_kind"), crosses_post.alias("crosses_post")
    )
    return reply_edges.union(post_edges)


def _compute_ancestry(comments: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    return Forest(comments, "reply_to", keep_cols, near=["post_id"]).ancestry()


def compute_comment_ancestry(comments: DataFrame) -> DataFrame:
    """Return each comment's root and depth, or the missing parent or cycle that disconnects it."""
    ancestry = _compute_ancestry(comments)
    return ancestry.withColumn(
        "top_id", F.when(F.col("status") != LOOP, F.col("top_id"))
    )


def _assign_components(comments: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    ancestry = _compute_ancestry(comments, keep_cols)
    return ancestry.select("id", F.col("top_id").alias("component"), *keep_cols)


def _label_by_smallest_id(members: DataFrame) -> DataFrame:
    labelled = with_group_totals(
        members, ["component"], label=F.min("id"), count=F.count("*")
    )
    return labelled.withColumn("component", F.col("label")).drop("label")


def connected_components(comments: DataFrame) -> DataFrame:
    """Label each comment with the smallest id (``component``) and size of its connected component."""
    return _label_by_smallest_id(_assign_components(comments))


def _get_matched_members(comments: DataFrame) -> DataFrame:
    matched = materialize(
        keep_matched_components(_assign_components(comments, ["match"]))
    )
    return materialize(_label_by_smallest_id(matched))


def find_matched_components(comments: DataFrame) -> DataFrame:
    """Return all comments in components that contain a link and more than one comment."""
    members = _get_matched_members(comments).filter(F.col("count") > 1)
    return with_comment_columns(members, comments).select(*CONVERSATION_COLUMNS)


def group_threads_by_target(comments: DataFrame) -> DataFrame:
    """Return each component's comments once per target (``match_group``) that the component links to."""
    members = _get_matched_members(comments)
    member_comments = with_comment_columns(members, comments).select(
        "component", *LINKED_COLUMNS
    )
    return join_by_target(member_comments, members).select(
        "match_group", *member_comments.columns
    )


def compute_thread_stats(comments: DataFrame) -> DataFrame:
    """Compute size, depth, width, author and link statistics for each top-level comment's thread."""
    ancestry = _compute_ancestry(comments, ["reply_to", "author", "subreddit", "match"])
    rooted = ancestry.filter(F.col("status") == ROOTED).withColumnRenamed(
        "top_id", "root_id"
    )
    level_stats = rooted.groupBy("root_id", "depth").agg(
        F.count("*").alias("width"),
        F.count_distinct("reply_to").alias("n_answered"),
        F.count_if(has_link()).alias("links"),
    )
    tree_stats = level_stats.groupBy("root_id").agg(
        F.sum("width").alias("n_comments"),
        F.sum(F.col("width") - F.col("n_answered")).alias("n_leaves"),
        F.max("depth").alias("max_depth"),
        F.max("width").alias("max_width"),
        F.sum("links").alias("n_links"),
        F.min(F.when(F.col("links") > 0, F.col("depth"))).alias("first_link_depth"),
    )
    author_counts = rooted.groupBy("root_id").agg(
        F.count_distinct(fields.author_or_null()).alias("n_authors")
    )
    roots = rooted.filter(F.col("depth") == 0).select("root_id", "subreddit")
    return (
        roots.join(tree_stats, "root_id")
        .join(author_counts, "root_id")
        .select(
            "root_id",
            "subreddit",
            "n_comments",
            "n_leaves",
            "n_authors",
            "max_depth",
            "max_width",
            "n_links",
            "first_link_depth",
        )
    )


def find_nearest_linking_ancestors(
    comments: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Find each comment's nearest linking ancestor (``previous_id``) and the distance to it (``hops``).

    ``previous_id`` is null if the root is reached without finding a link, and is the missing parent's
    id if the chain is broken. Comments whose ancestry cycles without reaching a link are dropped.
    """
    # Give links an id prefix that no reply references, so that each traversal stops at the first link.
    id_prefix = F.when(has_link(), "L").otherwise("C")
    prefixed = comments.withColumns(
        {"id": F.concat(id_prefix, "id"), "reply_to": F.concat(F.lit("C"), "reply_to")}
    )
    ancestry = _compute_ancestry(prefixed, ["match", *keep_cols])
    return ancestry.filter(F.col("status") != LOOP).select(
        F.substr("id", F.lit(2)).alias("id"),
        F.substr("missing_id", F.lit(2)).alias("previous_id"),
        (F.col("depth") + 1).alias("hops"),
        "match",
        *keep_cols,
    )


def recommendation_cascades(comments: DataFrame) -> DataFrame:
    """Return each link that descends from another link, with its nearest and topmost linking ancestors."""
    links = materialize(
        find_nearest_linking_ancestors(comments, ["post_id"]).filter(has_link())
    )
    forest = Forest(
        links, "previous_id", ["match", "previous_id", "hops"], near=["post_id"]
    )
    nested_links = forest.ancestry().filter(
        (F.col("status") == ROOTED) & (F.col("depth") > 0)
    )
    for key, target_col in (
        ("previous_id", "previous_target"),
        ("top_id", "first_target"),
    ):
        nested_links = salted_join(
            nested_links, links.select("id", "match").toDF(key, target_col), [key]
        )
    return nested_links.select(
        "id",
        F.col("match").alias("target"),
        "previous_id",
        "previous_target",
        "hops",
        "first_target",
        F.col("depth").cast("long").alias("n_before"),
    )


def recommendation_follow_ups(comments: DataFrame) -> DataFrame:
    """Compute the count, depth, score and distinct authors of replies under each link in a complete thread.

    Replies are pre-aggregated by nearest link and author, then rolled up through the forest of links,
    so no table has more rows than there are comments, however deeply links are nested.
    """
    with_ancestors = find_nearest_linking_ancestors(
        comments, ["post_id", "author", "score"]
    )
    linking_comments = with_ancestors.filter(has_link())
    forest = Forest(
        linking_comments,
        "previous_id",
        ["match", "previous_id", "hops"],
        near=["post_id"],
    )
    rooted = forest.ancestry().filter(F.col("status") == ROOTED)
    links = materialize(
        rooted.withColumnsRenamed({"previous_id": "parent", "match": "target"})
    )
    partial_totals = materialize(
        with_ancestors.filter(F.col("previous_id").isNotNull())
        .groupBy(
            F.col("previous_id").alias("id"), fields.author_or_null().alias("author")
        )
        .agg(
            F.count_if(F.col("hops") == 1).alias("n_replies"),
            F.count("*").alias("n_descendants"),
            F.max("hops").alias("height"),
            F.sum("score").alias("score_sum"),
        )
    )
    subtrees = Subtrees(links)
    common_ancestors = subtrees.meeting_points(
        partial_totals.select("id", "author").dropna(), "author"
    )
    values = partial_totals.withColumn(
        "n_authors", F.isnotnull("author").cast("int")
    ).unionByName(
        common_ancestors.withColumn("n_authors", F.lit(-1)), allowMissingColumns=True
    )
    subtree_totals = subtrees.totals(
        values, ["n_descendants", "score_sum", "n_authors"], "height"
    )
    direct_reply_counts = partial_totals.groupBy("id").agg(
        F.sum("n_replies").alias("n_replies")
    )
    joined = (
        links.join(direct_reply_counts, "id", "left")
        .join(subtree_totals, "id", "left")
        .fillna(0)
    )
    return joined.select(
        "id", "target", "n_replies", "n_descendants", "height", "score_sum", "n_authors"
    )
