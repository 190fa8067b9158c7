"""Referral networks of authors who recommend communities to each other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtrail.functions import fields
from threadtrail.functions.links import has_link
from threadtrail.network.components import connected_components
from threadtrail.operators.skew import salted_join, with_group_totals
from threadtrail.scratch import materialize


def referral_networks(comments: DataFrame) -> DataFrame:
    """Return each author's ``network``, labelled by its first member by name, with member and referral counts.

    A referral is a reply that contains a link and answers another author's comment. Networks are the
    connected components of the referral graph.
    `comments` is the result of `threadtrail.operators.comments.get_current_comments`.
    """
    referral_parent_id = F.when(has_link(), F.col("reply_to")).alias("answered")
    authored = materialize(
        comments.filter(fields.author_or_null().isNotNull()).select(
            "id", "author", referral_parent_id
        )
    )
    parent_authors = authored.select("id", "author").toDF("answered", "asker")
    replies = salted_join(authored.dropna(), parent_authors, ["answered"]).filter(
        F.col("author") != F.col("asker")
    )
    referrals = materialize(replies.groupBy("author", "asker").count())

    all_authors = authored.select("author").unionByName(
        referrals, allowMissingColumns=True
    )
    vertices = materialize(
        all_authors.groupBy("author").agg(fields.total("count").alias("n_given"))
    )
    labelled = connected_components(
        vertices, referrals, "author", "author", "asker", "network"
    )
    agg_exprs = {"n_members": F.count("*"), "n_referrals": F.sum("n_given")}
    return with_group_totals(materialize(labelled), ["network"], **agg_exprs).drop(
        "n_given"
    )
