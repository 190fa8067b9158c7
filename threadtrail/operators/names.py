"""Fuzzy matching of user-entered names against known names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtrail.functions.links import has_link
from threadtrail.functions.text import ascii_lower
from threadtrail.operators.ordering import with_row_number
from threadtrail.operators.sizing import estimate_task_count
from threadtrail.operators.skew import salted_join
from threadtrail.scratch import materialize

_MATCH_TIERS = ["exact", "case", "typo"]


def _build_match_keys(
    df: DataFrame, name_col: str, tag: Column, max_length: int
) -> DataFrame:
    """Return each name's ``tag`` with its blocking keys (``tier``, ``key``) for every match tier.

    A typo-tier key hashes the lowercased name with a wildcard substituted or inserted at one position,
    so names that are one edit apart share a key. The output omits the name itself, which keeps the
    total size of a name's keys linear in its length.
    """
    normalized = df.repartition(estimate_task_count(df), name_col).withColumns(
        {"folded": ascii_lower(name_col), "tag": tag}
    )
    full_name_keys = normalized.select(
        "tag", F.posexplode(F.array(F.xxhash64(name_col), F.xxhash64("folded")))
    )
    gap = F.col("gap")
    deletion = F.concat(F.left("folded", gap), F.substr("folded", gap + 2))
    typo_keys = (
        normalized.filter(F.length("folded") <= max_length)
        .withColumn("gap", F.explode(F.sequence(F.lit(0), F.length("folded"))))
        .select(
            "tag",
            F.lit(2),
            F.explode(F.array(F.xxhash64(gap, "folded"), F.xxhash64(gap, deletion))),
        )
    )
    return full_name_keys.union(typo_keys).toDF("tag", "tier", "key")


def match_closest_names(
    df: DataFrame, name_col: str, known_names: DataFrame, output_col: str
) -> DataFrame:
    """Match `name_col` in each of the distinct rows of `df` to the closest known name.

    `known_names` has two columns: distinct names and a weight. Ties go to the highest weight. The best
    match is added as `output_col`, after a ``status``: ``exact``, ``case`` (equal ignoring ASCII case),
    ``typo`` (one edit apart ignoring ASCII case) or ``unknown``. Known names are reduced to the best
    candidate per key before the join, which avoids a many-to-many join between similar names.
    """
    df = materialize(df)
    known_names = materialize(known_names.toDF("name", "weight"))
    # A name of n characters has 2n typo keys, so skip them for names too long to match any known name.
    max_length = (known_names.agg(F.max(F.length("name"))).first()[0] or 0) + 1
    ranked = with_row_number(
        known_names.withColumn("all", F.lit(0)),
        ["all"],
        [F.desc("weight"), "name"],
        "place",
    )
    ranked = materialize(ranked.select("place", F.col("name").alias(output_col)))
    by_key = _build_match_keys(ranked, output_col, F.col("place"), max_length).groupBy(
        "tier", "key"
    )
    best_per_key = materialize(by_key.agg(F.min("tag").alias("place")))

    digest = F.sha2(name_col, 256)
    candidates = salted_join(
        _build_match_keys(df, name_col, digest, max_length),
        best_per_key,
        ["tier", "key"],
    )
    best_matches = materialize(
        candidates.groupBy("tag").agg(F.min(F.struct("tier", "place")).alias("best"))
    )
    resolved_names = salted_join(
        best_matches.select("tag", "best.*"), ranked, ["place"]
    )
    # Check the edit distance of the actual names to guard against hash collisions.
    is_close = F.levenshtein(ascii_lower(name_col), ascii_lower(output_col), 1) >= 0
    status = F.coalesce(
        F.get(F.lit(_MATCH_TIERS), F.col("tier")), F.lit("unknown")
    ).alias("status")
    matched = df.join(resolved_names, (digest == F.col("tag")) & is_close, "left")
    return matched.select(*df.columns, status, output_col)


def resolve_target_names(comments: DataFrame) -> DataFrame:
    """Resolve each linked name to a ``community``, breaking ties by highest comment count."""
    counts = materialize(comments.groupBy("subreddit", "match").count())
    by_target = counts.filter(has_link()).groupBy(F.col("match").alias("target"))
    targets = by_target.agg(F.sum("count").alias("n_links"))
    communities = (
        counts.filter(F.col("subreddit").isNotNull()).groupBy("subreddit").sum("count")
    )
    return match_closest_names(targets, "target", communities, "community")
