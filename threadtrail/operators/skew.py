"""Skew-resistant joins and per-group aggregations for data with hot keys."""

import warnings
from collections.abc import Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadtrail.operators.sizing import (
    get_max_tasks,
    estimate_task_count,
    will_broadcast,
    materialize_for_size_stats,
)

# A key that would send more rows than this to one task is considered hot and is salted.
TASK_ROWS = 250_000
# Cap the hot key list because it is broadcast. Any key past the cap has under 0.01% of the rows.
MAX_HOT_KEYS = 10_000


class SkewedTable:
    """A DataFrame and its hot keys, which are detected once at construction.

    `load` contains the key columns and a ``load`` column with the number of rows each key will produce.
    If omitted, it defaults to the row count per key in `df`.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], load: DataFrame | None = None
    ):
        self._rows = df
        self._keys = list(keys)
        # Hash the keys so that null keys are salted too and the hot key list has a fixed width.
        self._hash = F.xxhash64(*keys)
        if load is None:
            load = df.groupBy(*keys).agg(F.count("*").alias("load"))
        n_salts = F.least(
            F.ceil(F.col("load") / TASK_ROWS), F.lit(4 * get_max_tasks(df))
        )
        hot_keys = (
            load.filter(F.col("load") > TASK_ROWS)
            .orderBy(F.desc("load"))
            .limit(MAX_HOT_KEYS)
        )
        self._salts = dict(hot_keys.select(self._hash, n_salts).collect())
        if len(self._salts) == MAX_HOT_KEYS:
            warnings.warn(
                f"only the {MAX_HOT_KEYS} hottest values of {self._keys} are split",
                stacklevel=2,
            )

    @property
    def is_skewed(self) -> bool:
        return bool(self._salts)

    @cached_property
    def _hot_keys(self) -> DataFrame:
        salt_counts = pa.table(
            {"_hash": list(self._salts), "_n_salts": list(self._salts.values())}
        )
        return F.broadcast(self._rows.sparkSession.createDataFrame(salt_counts))

    def _with_salt_count(self, df: DataFrame) -> DataFrame:
        joined = df.join(self._hot_keys, self._hash == F.col("_hash"), "left")
        return joined.drop("_hash").fillna({"_n_salts": 1})

    def split(self) -> tuple[DataFrame, DataFrame]:
        """Split the table into rows with hot keys and the remaining rows."""
        df = self._with_salt_count(self._rows)
        is_hot = F.col("_n_salts") > 1
        return df.filter(is_hot).drop("_n_salts"), df.filter(~is_hot).drop("_n_salts")

    def join(
        self, other: DataFrame, how: str = "inner", may_broadcast: bool = True
    ) -> DataFrame:
        """Equi-join with `other`, salting each hot key in proportion to its load.

        Only the rows of `other` with hot keys are replicated. The salt is a hash of the whole row,
        so it is deterministic across task retries, but identical rows land in the same partition.
        If `may_broadcast` is False, both sides are shuffled regardless of size and neither is collected.
        """

        def apply_join_hint(df: DataFrame) -> DataFrame:
            return df if may_broadcast else df.hint("merge")

        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a {how} join can't be salted")
        if not self.is_skewed:
            return self._rows.join(apply_join_hint(other), self._keys, how)
        row_salt = F.pmod(F.xxhash64(*self._rows.columns), "_n_salts")
        exploded_salts = F.explode(F.sequence(F.lit(0), F.col("_n_salts") - 1))
        left = self._with_salt_count(self._rows).select(
            *self._rows.columns, row_salt.alias("_salt")
        )
        right = self._with_salt_count(other).select(
            *other.columns, exploded_salts.alias("_salt")
        )
        return left.join(apply_join_hint(right), [*self._keys, "_salt"], how).drop(
            "_salt"
        )


def salted_join(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    load: DataFrame | None = None,
) -> DataFrame:
    """Equi-join a possibly skewed `df`, using a broadcast join if `other` is small and salting otherwise.

    Adaptive query execution (AQE) alone isn't enough. It doesn't split skewed partitions when joining
    against an aggregate on the same keys, or when the skew is in the join's output rather than its input.
    """
    if will_broadcast(other):
        return df.join(other, list(keys), how)
    return SkewedTable(df, keys, load).join(other, how)


def fan_out_join(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    narrow: DataFrame | None = None,
    load: DataFrame | None = None,
) -> DataFrame:
    """Run an inner join with many matches per row of `df`, balancing tasks by output size.

    `narrow` has the same keys and key frequencies as `df`, and is counted instead when `df` is expensive.
    Counting is skipped if the caller provides the per-key `load` (see `SkewedTable`).
    """
    keys = list(keys)
    narrow = df if narrow is None else narrow
    if will_broadcast(other):
        return df.repartition(estimate_task_count(narrow), *df.columns).join(
            F.broadcast(other), keys
        )
    if load is None:
        match_counts = other.groupBy(keys).agg(F.count("*").alias("n_partners"))
        key_counts = narrow.groupBy(keys).count().join(match_counts, keys)
        load = key_counts.withColumn("load", F.col("count") * F.col("n_partners"))
    return SkewedTable(df, keys, load).join(other)


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, avoiding a window's shuffle of each group into one partition.

    Rows with a null key belong to no group and are dropped.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    group_totals = materialize_for_size_stats(
        df.groupBy(*keys).agg(*agg_exprs, F.count("*").alias("load"))
    )
    return salted_join(df, group_totals.drop("load"), keys, load=group_totals).select(
        *df.columns, *aggregates
    )


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], keep_listed: bool = True
) -> DataFrame:
    """Semi-join `df` with `keys_df`, or anti-join if `keep_listed` is False. Both sides may be skewed."""
    keys_df = keys_df.select(*keys)
    if not will_broadcast(keys_df):
        keys_df = materialize_for_size_stats(keys_df.distinct())
    return salted_join(df, keys_df, keys, "left_semi" if keep_listed else "left_anti")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with a 1-based ``rank`` column.

    For limits up to 1000, Spark applies the limit within each input partition before the shuffle, so a
    hot group shuffles only `n` rows per partition.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)
