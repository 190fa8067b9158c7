"""Ordered window functions for skewed groups that may be too large for one task.

A hot group is range-partitioned into consecutive *slices*. The window runs per slice, and a summary
table with one row per slice supplies the state carried over from earlier slices. `df` is read more
than once, so it should be cheap to compute. `order` must have no ties within a group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadtrail.operators.skew import SkewedTable
from threadtrail.scratch import materialize

RUN_ROWS = 4096

SortOrder = Sequence[Column | str]


def _assign_ordered_slices(
    df: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add each row's range partition (``_slice``) and an id (``_place``) that increases with `order`."""
    partitioned = df.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    position_columns = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    return materialize(partitioned.withColumns(position_columns))


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: SortOrder, name: str
) -> DataFrame:
    """Add a 1-based row number within each group. Keys must be non-null."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    table = SkewedTable(df, keys)
    if not table.is_skewed:
        return df.withColumn(name, row_number)

    hot_df, regular_df = table.split()
    sliced = _assign_ordered_slices(hot_df, keys, order)
    slice_stats = sliced.groupBy(*keys, "_slice").agg(
        F.count("*").alias("n"), F.min("_place").alias("at")
    )
    preceding_count = F.sum("n").over(
        Window.partitionBy(*keys).orderBy("_slice")
    ) - F.col("n")
    offsets = slice_stats.select(
        *keys, "_slice", (preceding_count + 1 - F.col("at")).alias("_shift")
    )
    hot_result = sliced.join(offsets, [*keys, "_slice"]).select(
        *df.columns, (F.col("_place") + F.col("_shift")).cast("int").alias(name)
    )
    return regular_df.withColumn(name, row_number).unionByName(hot_result)


def with_running_total(
    df: DataFrame, keys: Sequence[str], order: SortOrder, value: Column, name: str
) -> DataFrame:
    """Add the inclusive cumulative sum of `value` within each group. Keys must be non-null."""

    def running_sum_over(*partition_keys: str) -> Column:
        window = Window.partitionBy(*partition_keys).orderBy(*order)
        return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0))

    table = SkewedTable(df, keys)
    if not table.is_skewed:
        return df.withColumn(name, running_sum_over(*keys))

    hot_df, regular_df = table.split()
    sliced = _assign_ordered_slices(hot_df, keys, order)
    slice_sums = sliced.groupBy(*keys, "_slice").agg(F.sum(value).alias("sum"))
    preceding_sum = F.sum("sum").over(
        Window.partitionBy(*keys).orderBy("_slice")
    ) - F.col("sum")
    offsets = slice_sums.select(*keys, "_slice", preceding_sum.alias("_carried"))
    hot_result = sliced.join(offsets, [*keys, "_slice"]).select(
        *df.columns, (running_sum_over(*keys, "_slice") + F.col("_carried")).alias(name)
    )
    return regular_df.withColumn(name, running_sum_over(*keys)).unionByName(hot_result)


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order: SortOrder, *columns: str
) -> DataFrame:
    """Add ``previous``, a struct of `columns` from the group's preceding row (null for the first row)."""
    value = F.struct(*columns)

    def lag_over(*partition_keys: str) -> Column:
        return F.lag(value).over(Window.partitionBy(*partition_keys).orderBy(*order))

    table = SkewedTable(df, keys)
    if not table.is_skewed:
        return df.withColumn("previous", lag_over(*keys))

    hot_df, regular_df = table.split()
    sliced = _assign_ordered_slices(hot_df, keys, order)
    slice_ends = sliced.groupBy(*keys, "_slice").agg(
        F.max_by(value, "_place").alias("end")
    )
    previous_end = F.lag("end").over(Window.partitionBy(*keys).orderBy("_slice"))
    boundary_values = slice_ends.select(*keys, "_slice", previous_end.alias("_carried"))
    hot_result = sliced.join(boundary_values, [*keys, "_slice"]).select(
        *df.columns, F.coalesce(lag_over(*keys, "_slice"), "_carried").alias("previous")
    )
    return regular_df.withColumn("previous", lag_over(*keys)).unionByName(hot_result)


def concat_text_by_group(
    df: DataFrame,
    keys: Sequence[str],
    text: str,
    separator: str,
    order: Sequence[str] = (),
    **sums: Column,
) -> DataFrame:
    """Concatenate the `text` column per group, sorted by `order` and then by the text itself.

    `sums` are totaled in the same aggregation. A hot group is sorted and concatenated in runs across
    many tasks, and the final task only concatenates the runs. The value must still fit in that task
    and within Spark's 2 GB string limit, so use this only when the result must be a single string.
    """

    def concat_sorted(
        parts: DataFrame, group_keys: Sequence[str], sort_keys: Sequence[str]
    ) -> DataFrame:
        sorted_texts = F.sort_array(F.collect_list(F.struct(*sort_keys, text)))[text]
        totals = [F.sum(name).alias(name) for name in sums]
        return parts.groupBy(*group_keys).agg(
            *totals, F.array_join(sorted_texts, separator).alias(text)
        )

    parts = df.withColumns(sums).select(*keys, *order, text, *sums)
    table = SkewedTable(parts, keys)
    if not table.is_skewed:
        return concat_sorted(parts, keys, order)

    hot_df, regular_df = table.split()
    sliced = _assign_ordered_slices(hot_df, keys, [*order, text])
    runs = concat_sorted(
        sliced.withColumn("_run", F.expr(f"_place div {RUN_ROWS}")),
        [*keys, "_run"],
        order,
    )
    return concat_sorted(
        regular_df.unionByName(runs, allowMissingColumns=True), keys, ["_run", *order]
    )
