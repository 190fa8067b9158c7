"""Predict which comments will receive a reply with a recommendation."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtrail.functions import fields
from threadtrail.functions.links import has_link
from threadtrail.functions.text import null_to_empty, terms
from threadtrail.models.fitting import MAX_ITERATIONS, warn_if_not_converged
from threadtrail.operators.sizing import repartition_if_few_splits
from threadtrail.scratch import materialize_measured

N_FEATURES = 1 << 15
# Metadata tokens are repeated this many times so that regularization penalizes them less than words.
METADATA_WEIGHT = 5
REGULARIZATION = 0.01


def _build_metadata_tokens() -> Column:
    """Encode a comment's metadata features as ``name=value`` tokens."""
    body = null_to_empty("body")
    features = {
        "asks": body.contains("?"),
        "links": has_link(),
        "top-level": F.col("reply_to").isNull(),
        "anonymous": fields.author_or_null().isNull(),
        "length": F.round(F.log1p(F.length(body))),
        "votes": F.round(fields.signed_log(F.col("score"))),
    }
    tokens = [
        F.concat_ws("=", F.lit(name), value.cast("string"))
        for name, value in features.items()
    ]
    return F.array(*tokens)


def _with_tokens(examples: DataFrame) -> DataFrame:
    metadata_tokens = F.flatten(F.array_repeat("traits", METADATA_WEIGHT))
    return examples.withColumn("tokens", F.concat("words", metadata_tokens))


def predict_link_replies(
    comments: DataFrame,
    cutoff: int,
    tolerance: float = 1e-3,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return whether each comment at or after `cutoff` received a link reply, and the predicted ``probability``.

    Trains a logistic regression on the comments before `cutoff` (epoch seconds), labelled by the replies
    received by then. Features come only from the comment's own fields. Training stops when the relative loss
    improvement over the last few iterations is below `tolerance`, or with a warning after `max_iterations`.
    """
    link_replies = comments.filter(has_link() & F.col("reply_to").isNotNull())
    answered = link_replies.groupBy(F.col("reply_to").alias("id")).agg(
        F.max(F.coalesce(F.col("time") < cutoff, F.lit(True))).alias("answered_in_time")
    )
    examples = (
        comments.filter(F.col("time").isNotNull())
        .join(answered, "id", "left")
        .select(
            "id",
            (F.col("time") < cutoff).alias("is_past"),
            F.col("answered_in_time").isNotNull().alias("drew_link"),
            F.col("answered_in_time").eqNullSafe(True).cast("double").alias("label"),
            F.array_distinct(terms(null_to_empty("body"))).alias("words"),
            _build_metadata_tokens().alias("traits"),
        )
    )
    base_rate = F.avg(F.when(F.col("is_past"), F.col("label")))
    examples, metrics = materialize_measured(
        examples, rate=F.coalesce(base_rate, F.lit(0.0))
    )

    scored = examples.filter(~F.col("is_past"))
    probability = F.lit(metrics["rate"])
    if 0 < metrics["rate"] < 1:
        training = repartition_if_few_splits(examples.filter("is_past"), "id")
        hashing_tf = HashingTF(
            inputCol="tokens", outputCol="features", numFeatures=N_FEATURES
        )
        classifier = LogisticRegression(
            regParam=REGULARIZATION,
            tol=tolerance,
            maxIter=max_iterations,
            standardization=False,
        )
        model = Pipeline(stages=[hashing_tf, classifier]).fit(_with_tokens(training))
        warn_if_not_converged(model.stages[-1].summary.totalIterations, max_iterations)
        scored = model.transform(_with_tokens(scored))
        probability = vector_to_array("probability")[1]
    return scored.select("id", "drew_link", probability.alias("probability"))
