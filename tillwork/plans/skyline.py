"""Compute the per-group skyline (Pareto frontier) over three costs without comparing all pairs.

Each group's points are split into rank buckets of bounded size along each of the three axes, forming a grid. If one
point dominates another, either they share a bucket or its cell is lower on all three axes. The first case takes one
sweep per bucket; the second is resolved from the grid alone. No point is replicated and no task holds more than one
bucket, even if a single group has a third of all rows and none of them is dominated.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, explode, lit, sequence

from tillwork.plans.scratch import materialize
from tillwork.plans.sequences import Sequences, RunningTotal

_AXIS_COLUMNS = ("_x", "_y", "_z")
_BUCKET_COLUMNS = ("_i", "_j", "_k")


def skyline(
    df: DataFrame, group_col: str, costs: Sequence[Column], slab_size: int = 50_000
) -> DataFrame:
    """Return the rows that are not dominated by another row in the same group.

    A row dominates another if none of its costs is higher and at least one is lower. Rows with equal ``costs``
    are kept or dropped together. Rows with a null group or cost are excluded.
    ``slab_size`` is the maximum number of points per bucket.
    """
    if len(costs) != len(_AXIS_COLUMNS) or slab_size < 1:
        raise ValueError("a skyline takes three costs and a positive slab_size")
    point_cols = [group_col, *_AXIS_COLUMNS]
    filter_non_dominated = _make_skyline_sweep(group_col)

    def prefilter_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(filter_non_dominated, batches)

    costs_df = materialize(
        df.withColumns(dict(zip(_AXIS_COLUMNS, costs))).dropna(subset=point_cols)
    )
    # A local skyline within each Arrow batch usually eliminates most points.
    points = costs_df.select(point_cols).distinct()
    points = materialize(points.mapInArrow(prefilter_batches, points.schema))
    points = _prune_dominated_cells(
        materialize(_with_rank_buckets(points, group_col, slab_size), replacing=points),
        group_col,
    )
    for bucket_col in _BUCKET_COLUMNS:
        points = points.groupBy(group_col, bucket_col).applyInArrow(
            filter_non_dominated, points.schema
        )
    return costs_df.join(materialize(points), point_cols, "left_semi").select(
        df.columns
    )


def _with_rank_buckets(points: DataFrame, group_col: str, slab_size: int) -> DataFrame:
    """Add a rank-based bucket index for each axis.

    The other axes break ties, so a point always ranks before those it dominates and equal values can span buckets.
    """
    for axis, bucket_col in enumerate(_BUCKET_COLUMNS):
        ranked_df = (
            Sequences.of(
                points, group_col, *_AXIS_COLUMNS[axis:], *_AXIS_COLUMNS[:axis]
            )
            .scan(**{bucket_col: RunningTotal(lit(1))})
            .rows
        )
        points = ranked_df.withColumn(
            bucket_col, call_function("div", col(bucket_col) - 1, lit(slab_size))
        )
    return points


def _prune_dominated_cells(points: DataFrame, group_col: str) -> DataFrame:
    """Drop grid cells for which a non-empty cell is lower on every axis, using a running minimum along two axes."""
    i, j, k = _BUCKET_COLUMNS

    def preceding_min(order_col: str, partition_col: str) -> Column:
        window = Window.partitionBy(group_col, partition_col).orderBy(order_col)
        return F.min("_lowest").over(window.rowsBetween(Window.unboundedPreceding, -1))

    min_k_df = points.groupBy(group_col, i, j).agg(F.min(k).alias("_lowest"))
    buckets_df = min_k_df.groupBy(group_col).agg(
        sequence(lit(0), F.max(i)).alias("_all")
    )
    prefix_min_df = (
        buckets_df.withColumn(i, explode("_all"))
        .repartition(group_col, i)
        .select(group_col, i, explode("_all").alias(j))
        .join(min_k_df, [group_col, i, j], "left")
        .withColumn("_lowest", preceding_min(j, i))
        .withColumn("_lowest", preceding_min(i, j))
    )
    return (
        points.join(prefix_min_df, [group_col, i, j])
        .where(~(col(k) > col("_lowest")).eqNullSafe(True))
        .drop("_lowest")
    )


def _make_skyline_sweep(group_col: str) -> Callable[[pa.Table], pa.Table]:
    """Build a function that filters distinct points down to the non-dominated ones.

    The function is self-contained, so executors do not need this package installed.
    """
    columns = [group_col, *_AXIS_COLUMNS]

    def filter_non_dominated(points: pa.Table) -> pa.Table:
        sorted_points = points.sort_by([(name, "ascending") for name in columns])
        keep_mask = []
        current_group = None
        for group_key, _, y, z in zip(
            *(sorted_points[name].to_pylist() for name in columns)
        ):
            # Track the 2D frontier of earlier points (none has a higher x), with y ascending and z descending.
            if group_key != current_group:
                current_group, ys, neg_zs = group_key, [], []
            index = bisect_right(ys, y)
            keep_mask.append(index == 0 or neg_zs[index - 1] < -z)
            if keep_mask[-1]:
                dominated = slice(bisect_left(ys, y), bisect_right(neg_zs, -z))
                ys[dominated], neg_zs[dominated] = [y], [-z]
        return sorted_points.filter(pa.array(keep_mask, pa.bool_()))

    return filter_non_dominated
