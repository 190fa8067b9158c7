"""Author migration and audience overlap between communities.

`comments` is the result of `threadtrail.operators.comments.get_current_comments`. All operators
exclude removed accounts and comments without a community.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadtrail.functions import fields
from threadtrail.operators.cooccurrence import count_cooccurrences
from threadtrail.operators.ordering import with_previous_row
from threadtrail.operators.sizing import estimate_task_count
from threadtrail.operators.skew import salted_join, top_n_per_group, with_group_totals
from threadtrail.scratch import materialize

# For authors in more communities than this, a lookup is cheaper than generating community pairs.
WIDE_REACH = 100

# Two audiences collide in at least one band with probability 0.99 at similarity 0.3, and 0.001 at 0.02.
MINHASH_BANDS = 170
MINHASH_ROWS = 3
# Theta sketches are exact up to 2^11 authors, and accurate to about 0.01 beyond that.
THETA_LOG_SIZE = 11


def get_community_visits(comments: DataFrame) -> DataFrame:
    """Return comments with a known author and subreddit, renaming ``subreddit`` to ``community``."""
    has_author_and_community = (
        fields.author_or_null().isNotNull() & F.col("subreddit").isNotNull()
    )
    return comments.filter(has_author_and_community).withColumnRenamed(
        "subreddit", "community"
    )


def author_migrations(comments: DataFrame) -> DataFrame:
    """Aggregate moves (an author's consecutive comments in two communities) by source and destination."""
    visits = get_community_visits(comments).filter(F.col("time").isNotNull())
    visits = materialize(visits.select("author", "time", "id", "community"))
    source = F.col("previous.community")
    # Keep each author's first comment (null source) so that a later return isn't counted as a first visit.
    transitions = (
        with_previous_row(visits, ["author"], ["time", "id"], "community", "time")
        .filter(~source.eqNullSafe(F.col("community")))
        .groupBy(
            "author", source.alias("source"), F.col("community").alias("destination")
        )
        .agg(
            F.count("*").alias("n"),
            F.sum(F.col("time") - F.col("previous.time")).alias("gaps"),
            F.min(F.struct("time", "id")).alias("earliest"),
        )
    )
    visit_rank = F.row_number().over(
        Window.partitionBy("author", "destination").orderBy("earliest")
    )
    return (
        transitions.withColumn("is_first", visit_rank == 1)
        .filter(F.col("source").isNotNull())
        .groupBy("source", "destination")
        .agg(
            F.sum("n").alias("n_moves"),
            F.count("*").alias("n_authors"),
            F.count_if("is_first").alias("n_first_visits"),
            (F.sum("gaps") / F.sum("n")).alias("mean_gap_seconds"),
        )
    )


def _build_audiences(comments: DataFrame, min_size: int) -> DataFrame:
    """Return ``community``, ``author`` and audience ``size`` for audiences of at least `min_size`."""
    members = materialize(
        get_community_visits(comments).select("community", "author").distinct()
    )
    members_with_size = with_group_totals(members, ["community"], size=F.count("*"))
    return materialize(members_with_size.filter(F.col("size") >= min_size))


def _with_profiles(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the profiles of communities ``a`` and ``b`` as the structs ``of_a`` and ``of_b``."""
    profile = F.struct(*profiles.drop("community").columns)
    joined = pairs
    for side in ("a", "b"):
        side_profiles = profiles.select(
            F.col("community").alias(side), profile.alias(f"of_{side}")
        )
        key_counts = pairs.groupBy(side).agg(F.count("*").alias("load"))
        joined = salted_join(joined, side_profiles, [side], load=key_counts)
    return joined


def compute_audience_overlap(comments: DataFrame, min_shared: int = 5) -> DataFrame:
    """Compute the exact overlap for all community pairs that share at least `min_shared` authors.

    A bot that posts everywhere would generate every possible pair. To avoid this, each community
    excludes up to ``min_shared - 1`` of its highest-reach authors, and candidates are generated from
    the rest (prefix filtering: Chaudhuri, Ganti and Kaushik, ICDE 2006). Any uncounted shared authors
    were all excluded by the community whose exclusions extend further down the global ordering. No
    pair is lost, and looking up those authors in the other community gives the exact count.
    """
    members = with_group_totals(
        _build_audiences(comments, min_shared), ["author"], reach=F.count("*")
    )
    members = materialize(members.filter(F.col("reach") > 1))
    high_reach = members.filter(F.col("reach") > WIDE_REACH)
    reach_order = [F.desc("reach"), F.desc("author")]
    excluded = materialize(
        top_n_per_group(high_reach, ["community"], reach_order, min_shared - 1)
    )

    prefix_members = members.filter(F.col("reach") <= WIDE_REACH).unionByName(
        high_reach.join(excluded, ["community", "author"], "left_anti")
    )
    pairs = materialize(count_cooccurrences(prefix_members, ["author"], "community"))

    authors_by_reach = F.sort_array(F.collect_list(F.struct("reach", "author")))
    excluded_lists = excluded.groupBy("community").agg(authors_by_reach.alias("aside"))
    profiles = (
        members.select("community", "size")
        .distinct()
        .join(excluded_lists, "community", "left")
    )
    excluded_a = F.col("of_a.aside")
    excluded_b = F.col("of_b.aside")
    use_a = excluded_b.isNull() | (excluded_a[0] <= excluded_b[0])
    candidates = _with_profiles(pairs, materialize(profiles)).select(
        F.col("a").alias("community_a"),
        F.col("b").alias("community_b"),
        F.col("of_a.size").alias("n_a"),
        F.col("of_b.size").alias("n_b"),
        "n_shared",
        F.when(use_a, excluded_a).otherwise(excluded_b)["author"].alias("authors"),
        F.when(use_a, F.col("b")).otherwise(F.col("a")).alias("community"),
    )
    shared_upper_bound = F.col("n_shared") + F.coalesce(
        F.array_size("authors"), F.lit(0)
    )
    return (
        candidates.filter(shared_upper_bound >= min_shared)
        .withColumn("author", F.explode_outer("authors"))
        .join(high_reach, ["community", "author"], "left")
        .groupBy("community_a", "community_b", "n_a", "n_b")
        .agg((F.max("n_shared") + F.count("reach")).alias("n_shared"))
        .filter(F.col("n_shared") >= min_shared)
        .withColumn("jaccard", F.expr("n_shared / (n_a + n_b - n_shared)"))
    )


def _compute_minhash_buckets(members: DataFrame) -> DataFrame:
    """Hash each band of each community's MinHash signature into an LSH ``bucket``."""
    hashed = members.select("community", F.xxhash64("author").alias("author"))
    # Repartition before exploding to one row per band, keeping each community's rows together.
    repartitioned = hashed.repartitionByRange(
        estimate_task_count(hashed), "community", "author"
    )
    banded = repartitioned.withColumn(
        "band", F.explode(F.sequence(F.lit(1), F.lit(MINHASH_BANDS)))
    )
    min_hashes = [
        F.min(F.xxhash64("author", "band", F.lit(row))) for row in range(MINHASH_ROWS)
    ]
    buckets = banded.groupBy("community", "band").agg(
        F.xxhash64(*min_hashes).alias("bucket")
    )
    return materialize(buckets)


def find_similar_audiences(
    comments: DataFrame, min_similarity: float = 0.3, min_size: int = 5
) -> DataFrame:
    """Find community pairs whose audiences have a Jaccard similarity of about `min_similarity` or more.

    Locality-sensitive hashing generates candidate pairs, and per-community theta sketches estimate
    their similarity. The bands are tuned for a threshold of 0.3, so recall drops at lower thresholds.
    """
    members = _build_audiences(comments, min_size)
    pairs = materialize(
        count_cooccurrences(
            _compute_minhash_buckets(members), ["band", "bucket"], "community"
        )
    )
    sketch = F.theta_sketch_agg(F.xxhash64("author"), THETA_LOG_SIZE)
    sketches = materialize(members.groupBy("community").agg(sketch.alias("sketch")))
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("of_a.sketch", "of_b.sketch")
    )
    union_size = F.theta_sketch_estimate(F.theta_union("of_a.sketch", "of_b.sketch"))
    scored_pairs = _with_profiles(pairs, sketches).select(
        F.col("a").alias("community_a"),
        F.col("b").alias("community_b"),
        F.least(intersection_size / union_size, F.lit(1.0)).alias("similarity"),
    )
    # Allow a 10% tolerance to keep borderline pairs that the sketches underestimate.
    return scored_pairs.filter(F.col("similarity") >= 0.9 * min_similarity)
