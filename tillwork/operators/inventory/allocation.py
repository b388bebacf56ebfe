"""First-come, first-served allocation of stock to order lines.

A line that exceeds the remaining stock gets nothing, but a later, smaller line may still be allocated,
so each line depends on all earlier ones. Running totals nevertheless resolve most lines, and only the
few that compete for a product's last units are processed sequentially. Skewed products with too many
lines for one task are handled by a few parallel prefix scans.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    exists,
    greatest,
    lit,
    min_by,
    struct,
    when,
)

from tillwork.functions.amounts import zero_if_null
from tillwork.operators.change import Change
from tillwork.plans.joins import union_all
from tillwork.plans.scratch import materialize
from tillwork.plans.sequences import Sequences, RunningTotal
from tillwork.plans.skew import split_by_heavy_keys
from tillwork.schema import LINE_FEED, PRODUCTS
from tillwork.sources.feeds import entries
from tillwork.sources.shop import Shop

_LINE_COLUMNS = ["seq", "line_id", "order_id", "product_id", "quantity"]


def allocate_stock(shop: Shop, line_feed: DataFrame) -> Change:
    """Allocate stock to new lines for existing products in ``seq`` order, with no partial allocations.

    Null or negative stock is treated as zero. Unallocated lines are also published, and keep their
    queue position when retried with the next batch.
    """
    requested = (
        entries(line_feed, "place")
        .where(col("quantity") > 0)
        .select(_LINE_COLUMNS)
        .distinct()
    )
    on_hand = shop.keyed(PRODUCTS, greatest("stock", lit(0)).alias("on_hand"))
    light, heavy = split_by_heavy_keys(
        materialize(requested.join(on_hand, "product_id")), "product_id"
    )
    allocations = (
        _allocate_stock(light)
        if heavy is None
        else union_all([_allocate_stock(light), _allocate_in_phases(heavy)])
    )
    stock_after = (col("on_hand") - col("taken")).cast(
        on_hand.schema["on_hand"].dataType
    )
    lines = materialize(
        allocations.select(
            *_LINE_COLUMNS, "allocated", stock_after.alias("stock_after")
        )
    )

    allocated_lines = lines.where("allocated")
    remaining = allocated_lines.groupBy(col("product_id").alias("id")).agg(
        F.min("stock_after").alias("remaining")
    )
    products = shop.products.join(remaining, "id", "left").withColumn(
        "stock", coalesce("remaining", "stock")
    )
    return Change(
        lines.select(
            "seq", "order_id", "product_id", "quantity", "allocated", "stock_after"
        ),
        replaced={PRODUCTS: products.drop("remaining")},
        consumed=[(LINE_FEED, allocated_lines.select("seq"))],
        waiting=lines.where(~col("allocated")).select(
            *_LINE_COLUMNS, lit("place").alias("op")
        ),
    )


def _allocate_stock(lines: DataFrame) -> DataFrame:
    """Add the ``allocated`` flag and ``taken``, the cumulative units allocated up to and including each line.

    All lines before the first one that exceeds the remaining stock are allocated. Later lines are only
    candidates if they fit in the stock left at that point.
    """
    running_window = (
        Window.partitionBy("product_id")
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    allocated_units = zero_if_null(
        F.sum(when(col("allocated"), col("quantity"))).over(running_window)
    )
    first_pass = lines.withColumn(
        "allocated", F.sum("quantity").over(running_window) <= col("on_hand")
    )
    first_pass = first_pass.withColumn("left", col("on_hand") - allocated_units)
    is_candidate = ~col("allocated") & (col("quantity") <= col("left"))
    return (
        first_pass.where(~is_candidate)
        .union(_allocate_sequentially(first_pass.where(is_candidate)))
        .withColumn("taken", allocated_units)
    )


def _allocate_sequentially(lines: DataFrame) -> DataFrame:
    """Allocate each product's remaining stock (``left``) in one pass over sorted partitions, one Arrow batch at a time."""

    def allocate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_product_id, remaining = None, 0
        for batch in batches:
            allocated = []
            columns = (
                batch[name].to_numpy().tolist()
                for name in ("product_id", "left", "quantity")
            )
            for product_id, opening_stock, quantity in zip(*columns):
                if product_id != current_product_id:
                    current_product_id = product_id
                    remaining = opening_stock
                allocated.append(quantity <= remaining)
                remaining -= quantity * allocated[-1]
            yield batch.set_column(
                batch.schema.names.index("allocated"),
                "allocated",
                pa.array(allocated, pa.bool_()),
            )

    return (
        lines.repartition("product_id")
        .sortWithinPartitions("product_id", "seq")
        .mapInArrow(allocate_partition, lines.schema)
    )


def _is_small_line(opening_stock: Column) -> Column:
    return col("quantity") <= opening_stock - col("quantity")


def _allocate_in_phases(lines: DataFrame) -> DataFrame:
    """Compute the same result as :func:`_allocate_stock`, with each product's lines distributed over many tasks.

    Each phase allocates every small line (at most half of the phase's opening stock) and skips the
    rest. This needs only a running total, and is correct up to the phase's boundary line: the first
    small line that does not fit or the first large line that does. Either case leaves less than half
    the stock, so there are at most 64 phases, and usually two or three.

    The broadcasts are small: one row per heavy product, and there are fewer of those than shuffle partitions.
    """
    line_sequences = Sequences.sliced(lines, "product_id", "seq")
    phase_starts = lines.groupBy("product_id").agg(
        F.max("on_hand").alias("opening"), F.min("seq").alias("first_seq")
    )
    phases = []
    while not phases or not phase_starts.isEmpty():
        phases.append(
            materialize(
                phase_starts.join(
                    _find_phase_boundaries(line_sequences, phase_starts),
                    "product_id",
                    "left",
                )
            )
        )
        phase_starts = phases[-1].where(col("closing") > 0)
        phase_starts = phase_starts.select(
            "product_id", "closing", col("turn") + 1
        ).toDF("product_id", "opening", "first_seq")

    def is_allocated_in_phase(phase: Column) -> Column:
        seq = col("seq")
        in_phase = seq.between(phase.first_seq, coalesce(phase.turn, seq))
        return in_phase & (_is_small_line(phase.opening) != seq.eqNullSafe(phase.turn))

    product_phases = (
        union_all(phases)
        .groupBy("product_id")
        .agg(collect_list(struct("*")).alias("phases"))
    )
    allocated = exists("phases", is_allocated_in_phase)
    allocations = (
        line_sequences.join(broadcast(product_phases))
        .scan(taken=RunningTotal(when(allocated, col("quantity"))))
        .rows
    )
    return allocations.select(*lines.columns, allocated.alias("allocated"), "taken")


def _find_phase_boundaries(
    line_sequences: Sequences, phase_starts: DataFrame
) -> DataFrame:
    """Find each product's phase boundary line, if any, and return its seq (``turn``) and the stock after it (``closing``)."""
    quantity = col("quantity")
    is_small = _is_small_line(col("opening"))
    demand = zero_if_null(when(is_small, quantity))
    is_candidate = (col("seq") >= col("first_seq")) & (quantity <= col("opening"))
    lines = (
        line_sequences.join(broadcast(phase_starts))
        .where(is_candidate)
        .scan(taken=RunningTotal(demand))
    )
    available = col("opening") - (col("taken") - demand)
    fits = quantity <= available
    closing_stock = when(fits, available - quantity).otherwise(available)
    boundary_lines = lines.rows.where((is_small != fits) & (available >= 0))
    return boundary_lines.groupBy("product_id").agg(
        F.min("seq").alias("turn"), min_by(closing_stock, "seq").alias("closing")
    )
