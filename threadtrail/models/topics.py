"""Topic clustering of conversations using TF-IDF features."""

import math

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtrail.models.fitting import MAX_ITERATIONS, warn_if_not_converged
from threadtrail.operators.associations import count_conversation_terms
from threadtrail.operators.conversations import get_conversation_members
from threadtrail.scratch import materialize_measured

N_WORD_HASHES = 1 << 20
N_FEATURES = 1 << 15
CONVERSATIONS_PER_TASK = 50_000
MIN_TASKS = 4


def _compute_tfidf_features(documents: DataFrame, min_conversations: int) -> DataFrame:
    """Compute TF-IDF ``features``, dropping documents whose vector is all zeros."""
    hashing_tf = HashingTF(
        inputCol="words", outputCol="present", numFeatures=N_FEATURES, binary=True
    )
    idf = IDF(inputCol="present", outputCol="features", minDocFreq=min_conversations)
    tfidf = Pipeline(stages=[hashing_tf, idf]).fit(documents).transform(documents)
    is_nonzero = F.array_max(F.unwrap_udt("features")["values"]) > 0
    return tfidf.select("component", "features").filter(is_nonzero)


def _cluster_texts(
    documents: DataFrame, n_documents: int, k_means: KMeans, min_conversations: int
) -> DataFrame:
    vectors = (
        _compute_tfidf_features(documents, min_conversations)
        if n_documents
        else documents
    )
    if vectors.isEmpty():
        return documents.select("component", F.lit(0).alias("topic"))
    # K-means samples its initial centroids per partition, so partitioning must depend only on the data.
    n_partitions = max(MIN_TASKS, math.ceil(n_documents / CONVERSATIONS_PER_TASK))
    repartitioned = (
        vectors.repartition(n_partitions, "component")
        .sortWithinPartitions("component")
        .persist()
    )
    try:
        model = k_means.fit(repartitioned)
    finally:
        repartitioned.unpersist()
    warn_if_not_converged(model.summary.numIter, k_means.getMaxIter())
    return model.transform(vectors).select(
        "component", F.col("prediction").alias("topic")
    )


def cluster_conversation_topics(
    comments: DataFrame,
    n_topics: int = 12,
    seed: int = 0,
    min_conversations: int = 3,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return each conversation's size and ``topic``, using spherical k-means on its non-link terms.

    Terms in fewer than `min_conversations` conversations get zero weight, and conversations with no other
    terms get topic 0. Fitting stops when the centroids converge, or with a warning after `max_iterations`.
    Terms are hashed before aggregation, which bounds the row size even for the largest conversation.
    """
    members = get_conversation_members(comments)
    term_hashes = F.collect_set(F.pmod(F.xxhash64("term"), F.lit(N_WORD_HASHES))).alias(
        "words"
    )
    documents = (
        count_conversation_terms(comments, members)
        .groupBy("component")
        .agg(term_hashes)
    )
    documents, metrics = materialize_measured(documents, n=F.count("*"))

    sizes = members.groupBy("component").agg(F.count("*").alias("n_comments"))
    k_means = KMeans(
        k=n_topics, seed=seed, maxIter=max_iterations, distanceMeasure="cosine"
    )
    topics = _cluster_texts(documents, metrics["n"], k_means, min_conversations)
    return sizes.join(topics, "component", "left").fillna({"topic": 0})
