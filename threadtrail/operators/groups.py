"""Grouping operators for any comments DataFrame with ``component`` and ``match`` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtrail.functions.links import has_link
from threadtrail.operators.sizing import materialize_for_size_stats
from threadtrail.operators.skew import fan_out_join, filter_by_keys, with_group_totals


def count_rows_per_group(df: DataFrame, *keys: str) -> DataFrame:
    """Return the row count (``count``) for each combination of `keys`."""
    return df.groupBy(*keys).count()


def drop_singleton_groups(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose non-null `key` occurs more than once, adding the group's ``count``."""
    return with_group_totals(df, [key], count=F.count("*")).filter(F.col("count") > 1)


def keep_matched_components(df: DataFrame) -> DataFrame:
    """Keep all rows of the components that contain at least one link."""
    return filter_by_keys(df, df.filter(has_link()), ["component"])


def get_component_targets(df: DataFrame) -> DataFrame:
    """Return the distinct targets (``match_group``) that each component links to."""
    links = df.filter(has_link())
    return links.select("component", F.col("match").alias("match_group")).distinct()


def join_by_target(df: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Replicate each component's rows once per distinct target (``match_group``) that it links to.

    A component is split across tasks by its output row count: its size times its number of targets.
    If `df` is wide or expensive to compute, pass the same comments' ``component`` and ``match``
    columns as `members` so that `df` is read only once.
    """
    members = df if members is None else members
    return fan_out_join(
        df,
        materialize_for_size_stats(get_component_targets(members)),
        ["component"],
        narrow=members,
    )


def get_distinct_targets(groups: DataFrame) -> DataFrame:
    """Return the distinct target names (``match_group``) in `groups`."""
    return groups.select("match_group").distinct()
