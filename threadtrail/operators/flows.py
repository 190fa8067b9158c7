"""Community recommendation metrics: link flows, trends, top recommenders, conversions and revisions.

`links` is the result of `threadtrail.operators.comments.get_current_links`, and `comments` is the
result of `get_current_comments`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadtrail.functions import fields
from threadtrail.functions.links import has_link
from threadtrail.operators.ordering import with_row_number
from threadtrail.operators.skew import salted_join, top_n_per_group
from threadtrail.scratch import materialize

CONVERSION_WINDOW_SECONDS = 30 * fields.SECONDS_PER_DAY


def aggregate_link_flows(links: DataFrame) -> DataFrame:
    """Compute link, author, post and reverse-link counts per source and target, and each source's share."""
    flows = materialize(
        links.filter(F.col("source").isNotNull())
        .groupBy("source", "target")
        .agg(
            F.count("*").alias("n_links"),
            F.count_distinct("author").alias("n_authors"),
            F.count_distinct("post_id").alias("n_posts"),
            fields.total("score").alias("score_sum"),
        )
    )
    ranked = with_row_number(
        flows, ["target"], [F.desc("n_links"), "source"], "source_rank"
    )
    totals = flows.groupBy("target").agg(
        F.sum("n_links").alias("n_all"), F.count("*").alias("load")
    )
    reverse_flows = flows.select("target", "source", "n_links").toDF(
        "source", "target", "n_back"
    )
    return (
        salted_join(ranked, totals, ["target"], load=totals)
        .join(reverse_flows, ["source", "target"], "left")
        .select(
            *flows.columns,
            (F.col("n_links") / F.col("n_all")).alias("share"),
            F.coalesce("n_back", F.lit(0)).alias("n_back"),
            "source_rank",
        )
    )


def compute_monthly_trends(links: DataFrame) -> DataFrame:
    """Compute each target's monthly links, sources, new sources, prior-month links, running total and rank."""
    month_start = F.trunc(fields.utc_day(F.col("time")), "month").alias("first_day")
    source_window = Window.partitionBy("target", "source").orderBy("first_day")
    is_new_source = F.col("source").isNotNull() & (
        F.row_number().over(source_window) == 1
    )
    monthly = materialize(
        links.filter(F.col("time").isNotNull())
        .groupBy("target", "source", month_start)
        .count()
        .withColumn("is_new", is_new_source)
        .groupBy("target", "first_day")
        .agg(
            F.sum("count").alias("n_links"),
            F.count("source").alias("n_sources"),
            F.count_if("is_new").alias("n_new_sources"),
        )
    )
    # Rank each month's few distinct link counts to avoid a window over all its targets.
    tie_counts = monthly.groupBy("first_day", "n_links").agg(F.count("*").alias("load"))
    cumulative_count = F.sum("load").over(
        Window.partitionBy("first_day").orderBy(F.desc("n_links"))
    )
    ranks = tie_counts.withColumn(
        "rank", (cumulative_count - F.col("load") + 1).cast("int")
    )

    target_window = Window.partitionBy("target").orderBy("first_day")
    has_previous_month = F.lag("first_day").over(target_window) == F.add_months(
        "first_day", -1
    )
    return salted_join(
        monthly, ranks, ["first_day", "n_links"], load=tie_counts
    ).select(
        "target",
        fields.format_month(F.col("first_day")).alias("month"),
        "n_links",
        "n_sources",
        "n_new_sources",
        F.when(has_previous_month, F.lag("n_links").over(target_window))
        .otherwise(0)
        .alias("n_previous"),
        F.sum("n_links").over(target_window).alias("n_total"),
        "rank",
    )


def get_top_recommenders(comments: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` authors per target by link count, flagging those who also comment there."""
    activity = materialize(
        comments.filter(fields.author_or_null().isNotNull())
        .groupBy("author", "subreddit", "match")
        .agg(F.count("*").alias("n"), F.sum("score").alias("score"))
    )
    recommenders = (
        activity.filter(has_link())
        .groupBy(F.col("match").alias("target"), "author")
        .agg(
            F.sum("n").alias("n_links"),
            F.count("subreddit").alias("n_sources"),
            fields.total("score").alias("score_sum"),
        )
    )
    rank_order = [F.desc("n_links"), F.desc("score_sum"), "author"]
    top_recommenders = top_n_per_group(recommenders, ["target"], rank_order, n)
    members = activity.select(F.col("subreddit").alias("target"), "author").distinct()
    return (
        top_recommenders.join(
            members.withColumn("is_member", F.lit(True)), ["target", "author"], "left"
        )
        .fillna({"is_member": False})
        .select(
            "target", "rank", "author", "n_links", "n_sources", "score_sum", "is_member"
        )
    )


def count_conversions(
    comments: DataFrame, within_seconds: int = CONVERSION_WINDOW_SECONDS
) -> DataFrame:
    """Count, per target, the authors who received a reply linking to it and then commented there.

    Only each author's earliest referral is used. They count toward ``n_already`` if their first comment
    in the target is at or before it, and toward ``n_converted`` if it is up to `within_seconds` later.
    """
    comments = materialize(
        comments.select(
            "id",
            fields.author_or_null().alias("author"),
            "subreddit",
            "time",
            F.col("match").alias("target"),
            F.when(has_link() & F.col("time").isNotNull(), F.col("reply_to")).alias(
                "refers"
            ),
        )
    )
    authored_comments = comments.filter(F.col("author").isNotNull())
    link_replies = comments.filter(F.col("refers").isNotNull()).select(
        F.col("refers").alias("id"), F.col("author").alias("referrer"), "target", "time"
    )
    referrals = (
        salted_join(link_replies, authored_comments.select("id", "author"), ["id"])
        .filter(~F.col("author").eqNullSafe(F.col("referrer")))
        .groupBy("author", "target")
        .agg(F.min("time").alias("referred_at"))
    )
    visits = authored_comments.groupBy("author", F.col("subreddit").alias("target"))
    first_visits = visits.agg(F.min("time").alias("visited_at"))
    delay = F.col("visited_at") - F.col("referred_at")
    return (
        referrals.join(first_visits, ["author", "target"], "left")
        .groupBy("target")
        .agg(
            F.count("*").alias("n_referred"),
            F.count_if(delay <= 0).alias("n_already"),
            F.count_if(delay.between(1, within_seconds)).alias("n_converted"),
        )
        .withColumn(
            "rate",
            F.try_divide("n_converted", F.col("n_referred") - F.col("n_already")),
        )
    )


def link_revisions(versions: DataFrame) -> DataFrame:
    """Count, per target, the links kept, added or withdrawn between fetches of a comment.

    `versions` is the result of `annotate`. Each comment's first version is compared with its latest,
    and comments fetched only once are ignored. A retargeted link counts as withdrawn from the old
    target and added to the new one. The more links change, the sooner a published group goes stale.
    """
    version = F.struct(
        "retrieved_on", F.when(has_link(), F.col("match")).alias("target")
    )
    first_and_latest = versions.groupBy("id").agg(
        F.min(version).alias("first"), F.max(version).alias("latest")
    )
    old_target = F.col("first.target")
    new_target = F.col("latest.target")
    target = F.col("target")
    return (
        first_and_latest.filter(F.col("first") != F.col("latest"))
        .withColumn(
            "target",
            F.explode(
                F.array_distinct(F.array_compact(F.array(old_target, new_target)))
            ),
        )
        .groupBy("target")
        .agg(
            F.count_if(old_target == new_target).alias("n_kept"),
            F.count_if(~old_target.eqNullSafe(target)).alias("n_added"),
            F.count_if(~new_target.eqNullSafe(target)).alias("n_withdrawn"),
        )
    )
