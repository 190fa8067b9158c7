"""Classify attitudes towards linked communities, using human ratings as training labels.

An attitude is -1 (hostile), 0 (neutral) or 1 (friendly) and applies to the first community that a comment
links to. The schemas of `opinions` and `ratings` are defined in `threadtrail.schema`.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtrail.functions import fields
from threadtrail.functions.links import MENTION, has_link
from threadtrail.models.fitting import MAX_ITERATIONS, warn_if_not_converged
from threadtrail.models.stance import ENGLISH, NEUTRAL_PRIOR_WEIGHT, leaning
from threadtrail.operators.skew import salted_join, top_n_per_group
from threadtrail.scratch import release_materialized, materialize, materialize_measured

ATTITUDES = {"hostile": -1, "neutral": 0, "friendly": 1}
# Each rater's accuracy has a prior of PRIOR_ACCURACY, with a pseudo-count of PRIOR_RATINGS.
PRIOR_ACCURACY = 0.7
PRIOR_RATINGS = 10
N_FEATURES = 1 << 15
REGULARIZATION = 0.0002


def _get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating per comment and rater. Null raters are treated as one rater, ``''``."""
    valid = ratings.filter(F.col("rating").isin(*ATTITUDES.values())).fillna(
        {"rater": ""}
    )
    latest = top_n_per_group(
        valid, ["comment_id", "rater"], [F.desc("rated_at"), F.desc("rating_id")], 1
    )
    return materialize(latest.select("comment_id", "rater", "rating"))


def _compute_posteriors(ratings: DataFrame, raters: DataFrame) -> DataFrame:
    """Compute ``n_ratings`` and the posterior probabilities (``chances``) of the three attitudes per comment."""
    weight = F.log(2 * F.col("accuracy") / (1 - F.col("accuracy"))).cast(
        "decimal(18, 9)"
    )
    logits = F.array(
        *(
            fields.total(F.when(F.col("rating") == a, weight))
            for a in ATTITUDES.values()
        )
    )
    by_comment = salted_join(ratings, raters, ["rater"]).groupBy("comment_id")
    with_logits = by_comment.agg(
        F.count("*").alias("n_ratings"), logits.alias("support")
    )
    exp_logits = [
        F.exp(F.col("support")[i] - F.array_max("support"))
        for i in range(len(ATTITUDES))
    ]
    return with_logits.withColumn(
        "chances", F.array(*(x / sum(exp_logits) for x in exp_logits))
    ).drop("support")


def _fit_dawid_skene(
    ratings: DataFrame, tolerance: float, max_iterations: int
) -> DataFrame:
    """Estimate rater accuracies by expectation-maximization of the one-coin model (Dawid and Skene, 1979)."""
    raters = materialize(
        ratings.select("rater").distinct().withColumn("accuracy", F.lit(PRIOR_ACCURACY))
    )
    n_correct = (
        F.sum(F.col("chances")[F.col("rating") + 1]) + PRIOR_ACCURACY * PRIOR_RATINGS
    )
    accuracy = F.round(n_correct / (F.count("*") + PRIOR_RATINGS), 9).alias("accuracy")
    for n_iterations in range(1, max_iterations + 1):
        updated = (
            salted_join(ratings, _compute_posteriors(ratings, raters), ["comment_id"])
            .groupBy("rater")
            .agg(accuracy)
        )
        with_previous = updated.join(
            raters.select("rater", F.col("accuracy").alias("before")), "rater"
        )
        previous_raters = raters
        max_change = F.max(F.abs(F.col("accuracy") - F.col("before")))
        raters, metrics = materialize_measured(with_previous, change=max_change)
        release_materialized(previous_raters)
        if (metrics["change"] or 0) <= tolerance:
            break
        warn_if_not_converged(n_iterations, max_iterations)
    return raters.drop("before")


def estimate_rater_accuracy(
    ratings: DataFrame, tolerance: float = 0.005, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Return the number of comments rated and the estimated accuracy per ``rater``. Chance level is 1/3.

    Iteration stops when no ``accuracy`` changes by more than `tolerance`.
    """
    latest_ratings = _get_latest_ratings(ratings)
    counts = latest_ratings.groupBy("rater").agg(F.count("*").alias("n_comments"))
    return counts.join(
        _fit_dawid_skene(latest_ratings, tolerance, max_iterations), "rater"
    )


def compute_rating_consensus(
    ratings: DataFrame, tolerance: float = 0.005, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Return each rated comment's most likely ``attitude`` and its ``confidence``, weighting raters by accuracy.

    Ties resolve to neutral first, then to hostile.
    """
    latest_ratings = _get_latest_ratings(ratings)
    confidence = F.array_max("chances")
    most_likely = F.array_position("chances", confidence).cast("int") - 2
    attitude = (
        F.when(F.col("chances")[1] == confidence, 0)
        .otherwise(most_likely)
        .alias("attitude")
    )
    posteriors = _compute_posteriors(
        latest_ratings, _fit_dawid_skene(latest_ratings, tolerance, max_iterations)
    )
    return posteriors.select(
        "comment_id", "n_ratings", attitude, F.round(confidence, 6).alias("confidence")
    )


def _tokenize_clauses() -> Column:
    """Split the body into one word array per clause, replacing the first link with ``@`` and others with ``#``."""
    masked_body = F.regexp_replace(
        F.translate(F.lower("body"), "@#", "  "), r"(?<!\w)r/\w+", " # "
    )
    clauses = F.split(
        F.regexp_replace(masked_body, r"\A([^#]*+)#", "$1@"), r"[.!?,;\n]+"
    )
    return F.transform(
        clauses,
        lambda clause: F.regexp_extract_all(clause, F.lit(r"[@#]|[\p{L}']+"), 0),
    )


def _tokens(clauses: Column) -> Column:
    """Hash each word with flags for whether its clause has a link, is negated, or is next to the first link's."""

    def hash_with_context(words: Column, index: Column) -> Column:
        context_window = (F.get(clauses, index + offset) for offset in (-1, 0, 1))
        link_flags = [
            *(
                F.coalesce(F.array_contains(clause, "@"), F.lit(False))
                for clause in context_window
            ),
            F.array_contains(words, "#"),
        ]
        is_negated = F.arrays_overlap(words, F.lit(list(ENGLISH.negations)))
        contexts = F.array(F.xxhash64(is_negated), F.xxhash64(is_negated, *link_flags))
        hashes = F.transform(
            contexts,
            lambda context: F.transform(words, lambda w: F.xxhash64(context, w)),
        )
        return F.flatten(hashes)

    return F.array_distinct(F.flatten(F.transform(clauses, hash_with_context)))


def classify_link_attitudes(
    opinions: DataFrame,
    ratings: DataFrame,
    tolerance: float = 1e-4,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return each linking comment's ``predicted`` attitude, its ``probability``, and the ``rated`` attitude if any.

    Trains a logistic regression on the words of the rated comments, weighting each comment by its confidence
    from `compute_rating_consensus`. This captures forum-specific slang that lexicons do not cover.
    """
    link_comments = opinions.withColumn("target", MENTION.first()).filter(
        has_link("target")
    )
    links = link_comments.distinct().withColumn("clauses", _tokenize_clauses())
    examples = links.join(
        compute_rating_consensus(ratings), "comment_id", "left"
    ).select(
        "comment_id",
        F.col("subreddit").alias("source"),
        "target",
        fields.author_or_null().alias("author"),
        F.col("attitude").alias("rated"),
        (F.col("attitude") + 1).alias("label"),
        "confidence",
        _tokens(F.col("clauses")).alias("tokens"),
    )
    examples, metrics = materialize_measured(
        examples, lowest=F.min("rated"), highest=F.max("rated")
    )
    scored = examples
    predicted = F.lit(metrics["lowest"] or 0)
    probability = F.lit(None).cast("double")
    if metrics["lowest"] != metrics["highest"]:
        hashing_tf = HashingTF(
            inputCol="tokens", outputCol="features", numFeatures=N_FEATURES
        )
        classifier = LogisticRegression(
            regParam=REGULARIZATION,
            tol=tolerance,
            maxIter=max_iterations,
            weightCol="confidence",
            standardization=False,
        )
        model = Pipeline(stages=[hashing_tf, classifier]).fit(
            examples.dropna(subset="rated")
        )
        warn_if_not_converged(model.stages[-1].summary.totalIterations, max_iterations)
        scored = model.transform(examples)
        predicted = F.col("prediction").cast("int") - 1
        probability = F.round(F.array_max(vector_to_array("probability")), 4)
    passthrough_cols = ["comment_id", "source", "target", "author", "rated"]
    return scored.select(
        *passthrough_cols,
        predicted.alias("predicted"),
        probability.alias("probability"),
    )


def aggregate_community_attitudes(links: DataFrame) -> DataFrame:
    """Aggregate `classify_link_attitudes` output into attitude counts and a ``stance`` per source and target.

    Self-links are excluded, and ratings take precedence over predictions. Authors are weighted equally,
    and all removed accounts count as a single author.
    """
    attitude = F.coalesce("rated", "predicted")
    counts = {
        f"n_{name}": F.count_if(attitude == value) for name, value in ATTITUDES.items()
    }
    by_author = links.filter(F.col("source") != F.col("target")).groupBy(
        "source", "target", "author"
    )
    author_stats = by_author.agg(
        F.avg(attitude).alias("voice"), *(n.alias(name) for name, n in counts.items())
    )
    stance = F.round(F.sum("voice") / (F.count("*") + NEUTRAL_PRIOR_WEIGHT), 6)
    return author_stats.groupBy("source", "target").agg(
        *(F.sum(name).alias(name) for name in counts),
        F.count("*").alias("n_voices"),
        stance.alias("stance"),
        leaning(stance).alias("leaning"),
    )
