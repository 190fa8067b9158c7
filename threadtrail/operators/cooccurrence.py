"""Count item co-occurrences across groups as a sparse matrix product of a table with itself."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtrail.operators.sizing import estimate_task_count
from threadtrail.operators.skew import with_group_totals

TILE_ITEMS = 256


def count_cooccurrences(
    memberships: DataFrame, group: Sequence[str], item: str
) -> DataFrame:
    """Count the groups (``n_shared``) that contain each co-occurring item pair ``a`` < ``b``.

    `memberships` must have distinct rows and is read more than once. Every pair within a group appears
    in the result, so callers that need only some pairs must filter the memberships first.

    The product is computed in tiles. Large groups are split into blocks of about `TILE_ITEMS` items,
    and each pair of blocks is processed independently, so no task has to hold or expand a whole group.
    Counts are aggregated map-side before the shuffle.
    """
    members_with_size = with_group_totals(
        memberships.select(*group, item), group, _size=F.count("*")
    )
    n_blocks = F.ceil(F.col("_size") / TILE_ITEMS)
    replicated = members_with_size.filter(F.col("_size") > 1).select(
        *group,
        item,
        F.pmod(F.xxhash64(item), n_blocks).alias("_strip"),
        F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("_partner"),
    )
    tile_keys = {
        "_low": F.least("_strip", "_partner"),
        "_high": F.greatest("_strip", "_partner"),
    }
    in_low_block = F.col("_strip") == F.col("_low")
    # Tiles are small to read but expensive to explode, so their partitions must not be coalesced.
    tiles = (
        replicated.withColumns(tile_keys)
        .repartition(estimate_task_count(memberships), *group, *tile_keys)
        .groupBy(*group, *tile_keys)
        .agg(
            F.collect_list(F.when(in_low_block, F.col(item))).alias("low"),
            F.collect_list(F.when(~in_low_block, F.col(item))).alias("high"),
        )
    )
    on_diagonal = F.col("_low") == F.col("_high")
    paired_items = F.when(on_diagonal, F.slice("low", 1, F.col("place"))).otherwise(
        F.col("high")
    )
    return (
        tiles.select("*", F.posexplode("low").alias("place", "one"))
        .select("one", F.explode(paired_items).alias("other"))
        .groupBy(
            F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")
        )
        .agg(F.count("*").alias("n_shared"))
    )
