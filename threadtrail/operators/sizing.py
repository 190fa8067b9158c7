"""Broadcast and partitioning decisions based on the query planner's size statistics."""

import math

from pyspark.sql import DataFrame

from threadtrail.scratch import materialize

LARGE_TASK_BYTES = 128 << 20


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def get_input_bytes(df: DataFrame) -> int:
    """Return the size of the inputs of `df`, where known. Unlike a plan estimate, joins don't inflate it."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    default_size = _get_sql_conf(df).defaultSizeInBytes()
    return sum({size for size in sizes if size < default_size})


def will_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is within the auto-broadcast threshold, so joining it needs no shuffle."""
    return _estimate_size_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def materialize_for_size_stats(aggregated: DataFrame) -> DataFrame:
    """Materialize an aggregate estimated as too large to broadcast, so the planner sees its actual size.

    The planner estimates an aggregate to be about as large as its input. Adaptive query execution
    corrects this only after it has shuffled the other side of the join.
    """
    return aggregated if will_broadcast(aggregated) else materialize(aggregated)


def get_core_count(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def get_max_tasks(df: DataFrame) -> int:
    """Return the session's shuffle partition count or its core count, whichever is larger."""
    return max(get_core_count(df), _get_sql_conf(df).numShufflePartitions())


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count for work that is far more expensive than reading `df`.

    Adaptive query execution sizes partitions by bytes read, which gives such work too few tasks.
    """
    split_bytes = _get_sql_conf(df).filesMaxPartitionBytes()
    max_tasks = get_max_tasks(df)
    n_splits = math.ceil(
        min(_estimate_size_bytes(df), max_tasks * split_bytes) / split_bytes
    )
    return max(get_core_count(df), n_splits)


def coalesce_small_splits(df: DataFrame) -> DataFrame:
    """Coalesce small splits to amortize per-task costs, keeping at least one task per core."""
    n_tasks = min(_estimate_size_bytes(df) // LARGE_TASK_BYTES + 1, 2**31 - 1)
    return df.coalesce(max(get_core_count(df), n_tasks))


def repartition_if_few_splits(df: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition a scan that is too small to use all cores. Call before expensive per-row work."""
    is_small = (
        _estimate_size_bytes(df)
        < get_core_count(df) * _get_sql_conf(df).filesMaxPartitionBytes()
    )
    return df.repartition(get_core_count(df), *columns) if is_small else df
