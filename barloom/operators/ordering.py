"""Row numbers and running aggregates without shuffling a whole group or table to a single task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barloom.workspace import materialize

# Number of low bits in which monotonically_increasing_id stores the row index within a partition.
_ROW_BITS = 33

AggregateSpec = tuple[Callable[[Column], Column], Column]


def _combine_aggregates(
    agg_func: Callable[[Column], Column], left: Column, right: Column
) -> Column:
    if agg_func is F.sum:
        return F.coalesce(left + right, left, right)
    return {F.min: F.least, F.max: F.greatest}[agg_func](left, right)


def with_running_aggregates(
    rows: DataFrame,
    aggregates: Mapping[str, AggregateSpec],
    keys: Sequence[str],
    block: Column | None,
    order: Sequence[Column | str],
    inclusive: bool = True,
    blocks_at_once: int | None = None,
    is_cut: Column | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add running sums, minima or maxima, such as ``{"low": (F.min, price)}``, within each group.

    Each group is ordered by ``block``, then by ``order``, which must leave no ties. Blocks are
    aggregated independently, and only their totals are combined across the group. Groups known to
    be small need no block. If there are very many numbered blocks, ``blocks_at_once`` groups their
    totals into second-level blocks of that size. The current row is excluded unless ``inclusive``.

    ``is_cut`` flags the groups that may span several blocks; the others need no totals. If
    ``partitions`` is given, the totals are repartitioned into that many partitions.
    """

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {
            name: agg_func(name).over(window)
            for name, (agg_func, _) in aggregates.items()
        }

    frame = Window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    rows = rows.withColumns({name: value for name, (_, value) in aggregates.items()})
    if block is None:
        return rows.withColumns(aggregate_over(frame.partitionBy(*keys)))

    rows = rows.withColumn("_block", block)
    block_keys = [*keys, "_block"]
    split_rows = rows if is_cut is None else rows.filter(is_cut)
    totals = split_rows.groupBy(*keys, F.col("_block").alias("_part")).agg(
        *[agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items()]
    )
    if partitions:
        totals = totals.repartition(partitions, *keys)
    total_specs = {
        name: (agg_func, F.col(name)) for name, (agg_func, _) in aggregates.items()
    }
    parent_block = F.floor(F.col("_part") / blocks_at_once) if blocks_at_once else None
    prior_totals = (
        with_running_aggregates(
            totals, total_specs, keys, parent_block, ["_part"], inclusive=False
        )
        .dropna("all", subset=list(aggregates))
        .select(
            *keys,
            F.col("_part").alias("_block"),
            F.struct(*aggregates).alias("_carried"),
        )
    )
    per_block = rows.withColumns(aggregate_over(frame.partitionBy(*block_keys)))
    combined = {
        name: _combine_aggregates(agg_func, F.col("_carried")[name], F.col(name))
        for name, (agg_func, _) in aggregates.items()
    }
    return (
        per_block.join(prior_totals, block_keys, "left")
        .withColumns(combined)
        .drop("_block", "_carried")
    )


def with_preceding_total(
    rows: DataFrame,
    output_col: str,
    amount: Column,
    keys: Sequence[str],
    block: Column,
    order: Column,
    blocks_at_once: int | None = None,
) -> DataFrame:
    """Add the sum of ``amount`` over the preceding rows in each group, or 0 for the first row."""
    aggregates = {output_col: (F.sum, amount)}
    totals = with_running_aggregates(
        rows,
        aggregates,
        keys,
        block,
        [order],
        inclusive=False,
        blocks_at_once=blocks_at_once,
    )
    return totals.withColumn(output_col, F.coalesce(output_col, F.lit(0)))


def with_sort_position(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add a global 1-based row number as ``sort_position``. ``order`` must leave no ties.

    Rows are range-partitioned and numbered per partition, then offset using the partition sizes.
    The numbered rows are materialized first, so both steps see the same partition boundaries.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = materialize(
        sorted_rows.withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _ROW_BITS).cast("int")
    sizes = dict(numbered.groupBy(partition_id).count().collect())
    ordered_sizes = [sizes.get(index, 0) for index in range(max(sizes, default=0))]
    offsets = F.lit(np.cumsum([0, *ordered_sizes]))
    position = offsets[partition_id] + F.col("_id") % (1 << _ROW_BITS) + 1
    return numbered.select(*rows.columns, position.alias("sort_position"))
