"""Stance of each community's users toward the communities they link to."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtrail.functions import fields
from threadtrail.functions.links import MENTION, has_link
from threadtrail.operators.comments import get_current_comments
from threadtrail.operators.conversations import with_comment_columns
from threadtrail.operators.skew import filter_by_keys, salted_join
from threadtrail.scratch import materialize

# Weights for a link's own sentiment, its reply sentiment and its vote score. Null signals are skipped.
SIGNAL_WEIGHTS = {"wording": 2.0, "reception": 1.0, "approval": 1.0}
# Smooth each source-target pair with this many neutral authors, so one comment can't decide its stance.
NEUTRAL_PRIOR_WEIGHT = 2
# Minimum absolute stance to be classified as favourable or unfavourable.
STANCE_THRESHOLD = 0.2


@dataclass(frozen=True)
class Lexicon:
    """Lower-case positive and negative words, plus negations that flip polarity within two words."""

    praise: Sequence[str]
    blame: Sequence[str]
    negations: Sequence[str]

    def signs(self, text: Column) -> Column:
        """Encode each token as one character: ``+`` positive, ``-`` negative, ``!`` negation, else ``.``."""

        def encode_token(token: Column) -> Column:
            polarity = F.when(token.isin(*self.praise), "+").when(
                token.isin(*self.blame), "-"
            )
            return polarity.when(token.isin(*self.negations), "!").otherwise(".")

        # Treat a link as a single token, so a name such as r/awesome isn't scored as sentiment.
        tokens = F.regexp_extract_all(F.lower(text), F.lit(r"r/\w+|[\p{L}']+"), 0)
        return F.array_join(F.transform(tokens, encode_token), "")


def score_sentiment(signs: Column) -> Column:
    """Score `Lexicon.signs` output from -1 (negative) to 1 (positive), or null without sentiment words."""

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(signs, F.lit(pattern))

    n_positive = count_matches(r"(?<!!\.?)\+|(?<=!\.?)-")
    return F.try_divide(2 * n_positive, count_matches("[+-]")) - 1


def leaning(stance: Column) -> Column:
    label = F.when(stance >= STANCE_THRESHOLD, "favourable").when(
        stance <= -STANCE_THRESHOLD, "unfavourable"
    )
    return label.otherwise("neutral")


# Common English sentiment words that forum users apply to communities.
ENGLISH = Lexicon(
    praise=(
        "amazing awesome best better brilliant cool enjoy excellent fantastic favorite favourite "
        "friendly fun good great helpful hilarious interesting love nice perfect recommend "
        "subscribed thank thanks useful welcoming wonderful"
    ).split(),
    blame=(
        "annoying avoid awful bad boring cesspool circlejerk creepy dead disgusting garbage hate "
        "horrible idiots spam stupid sucks terrible toxic trash trolls unsubscribed useless worse "
        "worst"
    ).split(),
    negations="aren't can't didn't doesn't don't hardly isn't never no not wasn't wouldn't".split(),
)


def _compute_link_signals(current_comments: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each link with ``wording``, ``reception`` and ``approval`` signals in [-1, 1], or null."""
    derived_cols = {
        "author": fields.author_or_null(),
        "source": F.col("subreddit"),
        "votes": fields.signed_log(F.col("score")),
    }
    projected = current_comments.withColumns(derived_cols).select(
        "id", "reply_to", "match", "controversiality", *derived_cols
    )
    comments = materialize(projected)
    vote_stats = comments.groupBy("source").agg(
        F.avg("votes").alias("usual"), F.stddev_pop("votes").alias("spread")
    )
    links = materialize(
        comments.filter(has_link() & (F.col("match") != F.col("source")))
    )
    replies = filter_by_keys(
        comments, links.select(F.col("id").alias("reply_to")), ["reply_to"]
    )
    # Only tokenize linking comments and their direct replies.
    ids_to_score = materialize(
        links.select("id").union(replies.select("id")).distinct()
    )
    encoded = with_comment_columns(ids_to_score, current_comments).withColumn(
        "signs", lexicon.signs(F.col("body"))
    )
    sentiment = materialize(
        encoded.select(
            "id", "reply_to", score_sentiment(F.col("signs")).alias("wording")
        )
    )
    reply_sentiment = sentiment.groupBy(F.col("reply_to").alias("id")).agg(
        F.avg("wording").alias("reception")
    )
    scored_links = links.join(sentiment.drop("reply_to"), "id", "left").join(
        reply_sentiment, "id", "left"
    )
    approval = F.tanh(
        F.try_divide(F.col("votes") - F.col("usual"), F.round("spread", 9))
    )
    return salted_join(scored_links, vote_stats, ["source"]).withColumn(
        "approval", approval
    )


def stance_toward_targets(raw: DataFrame, lexicon: Lexicon = ENGLISH) -> DataFrame:
    """Compute a ``stance`` in [-1, 1] and supporting metrics per source and target, excluding self-links.

    Each link provides up to three signals: its own sentiment (``wording``), the sentiment of its direct
    replies (``reception``), and its vote score normalized within the source community (``approval``),
    which is language-independent. Each author counts once regardless of how many links they post, and
    all removed accounts count as a single author. ``n_disputed`` counts the links that the forum
    marked as controversial, and ``basis`` lists the signals that contributed to ``leaning``.
    """
    current_comments = get_current_comments(raw, MENTION, keep=["controversiality"])
    mean_signals = [F.avg(name).alias(name) for name in SIGNAL_WEIGHTS]
    author_signals = (
        _compute_link_signals(current_comments, lexicon)
        .groupBy("source", F.col("match").alias("target"), "author")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("controversiality") > 0).alias("disputed"),
            *mean_signals,
        )
    )
    weighted_sum = sum(
        F.coalesce(name, F.lit(0)) * weight for name, weight in SIGNAL_WEIGHTS.items()
    )
    total_weight = sum(
        F.isnotnull(name).cast("int") * weight
        for name, weight in SIGNAL_WEIGHTS.items()
    )
    author_score = F.try_divide(weighted_sum, total_weight)
    stance = F.round(
        fields.total(author_score) / (F.count(author_score) + NEUTRAL_PRIOR_WEIGHT), 6
    )
    return author_signals.groupBy("source", "target").agg(
        F.sum("n").alias("n_links"),
        F.count("*").alias("n_voices"),
        F.sum("disputed").alias("n_disputed"),
        *(F.round(F.avg(name), 6).alias(name) for name in SIGNAL_WEIGHTS),
        stance.alias("stance"),
        leaning(stance).alias("leaning"),
        F.concat_ws(
            ",", *(F.when(F.count(name) > 0, name) for name in SIGNAL_WEIGHTS)
        ).alias("basis"),
    )
