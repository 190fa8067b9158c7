"""Predict which community will be recommended next in a conversation."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtrail.functions.binding import let
from threadtrail.functions.links import has_link
from threadtrail.functions.text import null_to_empty, terms
from threadtrail.operators.conversations import build_reply_forest, with_comment_columns
from threadtrail.operators.forest import LOOP, Forest
from threadtrail.operators.skew import salted_join
from threadtrail.scratch import materialize, materialize_measured

N_WORD_HASHES = 1 << 20
N_FEATURES = 1 << 16
# Kept small because it is added to every hashed feature, most of which never occur in a given class.
SMOOTHING = 0.02
_ORIGIN_BITS = 42


def _merge_entries(left: Column, right: Column) -> Column:
    """Return the sorted union of two entry arrays, keeping at most two origins per word.

    Two are enough to tell whether a word also occurs outside any given comment.
    """

    def limit_origins(entries: Column) -> Column:
        def should_keep(entry: Column, index: Column) -> Column:
            word, lagged_word = (
                F.shiftright(e, _ORIGIN_BITS)
                for e in (entry, F.get(entries, index - 2))
            )
            return ~word.eqNullSafe(lagged_word)

        return F.filter(entries, should_keep)

    return let(F.sort_array(F.array_union(left, right)), limit_origins)


def _accumulate_ancestor_entries(nodes: DataFrame) -> DataFrame:
    """Merge the ``entries`` of all ancestors into each node using pointer doubling.

    ``up`` is the nearest ancestor not yet merged. It never becomes null in a cycle, so iteration also
    stops when a pass changes no node's entries.
    """
    nodes = materialize(nodes)
    while True:
        ancestors = nodes.select("id", "up", "entries").toDF("up", "beyond", "more")
        joined = salted_join(
            nodes.filter(F.col("up").isNotNull()), ancestors, ["up"], "left"
        )
        merged = joined.withColumn(
            "merged",
            F.coalesce(_merge_entries(F.col("entries"), F.col("more")), "entries"),
        )
        updated = merged.select(
            "id", "beyond", "merged", F.col("merged") != F.col("entries")
        )
        updated, metrics = materialize_measured(
            updated.toDF("id", "up", "entries", "grew"), grew=F.max("grew")
        )
        if not metrics["grew"]:
            return nodes
        nodes = nodes.filter(F.col("up").isNull()).unionByName(updated.drop("grew"))


def _collect_ancestor_words(comments: DataFrame, forest: Forest) -> DataFrame:
    """Return the hashed ``words`` of the ancestors of each linking reply (``id``).

    An entry packs a word's hash with, for nodes in or below a cycle, a hash of the originating comment's
    id. This lets a reply that is its own ancestor exclude words that occur only in its own text.
    """
    cycle_nodes = forest.ancestry().filter(F.col("status") == LOOP)
    node_cols = ["id", "match", "reply_to", "status"]
    nodes = materialize(
        forest.above_marks().select(node_cols).union(cycle_nodes.select(node_cols))
    )
    id_hash = F.shiftrightunsigned(F.xxhash64("id"), 64 - _ORIGIN_BITS).bitwiseOR(1)
    origin = F.when(F.col("status") == LOOP, id_hash).otherwise(0)

    def pack_entry(term: Column) -> Column:
        return (
            F.shiftleft(F.pmod(F.xxhash64(term), F.lit(N_WORD_HASHES)), _ORIGIN_BITS)
            + origin
        )

    entries = F.sort_array(
        F.array_distinct(F.transform(terms(null_to_empty("body")), pack_entry))
    ).alias("entries")
    node_entries = with_comment_columns(nodes, comments).select(
        "id", F.col("reply_to").alias("up"), entries
    )
    parents = _accumulate_ancestor_entries(node_entries).select(
        F.col("id").alias("reply_to"), "entries"
    )
    non_self_entries = F.filter(
        "entries", lambda e: F.pmod(e, F.lit(1 << _ORIGIN_BITS)) != id_hash
    )
    words = F.array_distinct(
        F.transform(non_self_entries, lambda e: F.shiftright(e, _ORIGIN_BITS))
    )
    link_replies = nodes.filter(has_link() & F.col("reply_to").isNotNull())
    return salted_join(link_replies, parents, ["reply_to"]).select(
        "id", words.alias("words")
    )


def predict_targets(comments: DataFrame, cutoff: int, n_classes: int = 20) -> DataFrame:
    """Return the ``actual`` and ``predicted`` target of each linking reply at or after `cutoff`.

    The classes are the most frequent targets of the replies before `cutoff` (epoch seconds); links to
    other targets are excluded. Trains Naive Bayes on the reply's community and the words of its ancestor
    comments. The reply's own text is never used, even when a cycle makes it its own ancestor.
    """
    forest = build_reply_forest(comments, ["time", "subreddit", "reply_to"])
    has_parent = (F.col("status") == LOOP) | (F.col("depth") > 0)
    is_example = (
        has_link()
        & F.col("time").isNotNull()
        & has_parent
        & (F.col("reply_to") != F.col("id"))
    )
    is_training = F.col("time") < cutoff
    examples = forest.ancestry().filter(is_example)

    target_counts = examples.filter(is_training).groupBy("match").count()
    classes = [
        row.match
        for row in target_counts.orderBy(F.desc("count"), "match").take(n_classes)
    ]
    class_names = F.lit(classes).cast("array<string>")
    is_known_class = F.col("match").isin(classes)

    community_token = F.array(F.xxhash64("subreddit"))
    featurized = materialize(
        examples.filter(is_known_class)
        .join(_collect_ancestor_words(comments, forest), "id", "left")
        .select(
            "id",
            "time",
            F.col("match").alias("actual"),
            (F.array_position(class_names, F.col("match")) - 1).alias("label"),
            F.coalesce(F.concat("words", community_token), community_token).alias(
                "tokens"
            ),
        )
    )
    scored = featurized.filter(~is_training)
    if len(classes) > 1:
        hashing_tf = HashingTF(
            inputCol="tokens", outputCol="features", numFeatures=N_FEATURES
        )
        pipeline = Pipeline(stages=[hashing_tf, NaiveBayes(smoothing=SMOOTHING)])
        scored = pipeline.fit(featurized.filter(is_training)).transform(scored)
    else:
        scored = scored.withColumn("prediction", F.lit(0))
    return scored.select(
        "id",
        "actual",
        F.get(class_names, F.col("prediction").cast("int")).alias("predicted"),
    )
