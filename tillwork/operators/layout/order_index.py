"""Indexes on the foreign keys of orders and lines, built once and reused across lookup batches.

Each index is a covering index: a copy of the orders joined with their lines, so lookups never read the source tables.
It is partitioned into shards by key range. Lookup keys are passed as a DataFrame of any size, and dynamic partition
pruning limits the scan to the matching shards. A skewed key is split across multiple files within its shard.

When the source tables change, only the changed orders are appended, as a new *generation* of rows. Lookups filter out
the superseded generations of those orders (merge-on-read) until enough changes accumulate to trigger a full rebuild.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    call_function,
    col,
    collect_list,
    count_distinct,
    greatest,
    inline_outer,
    lit,
    pmod,
    struct,
    when,
)

from tillwork import files
from tillwork.functions.amounts import line_amount, money_sum
from tillwork.functions.dates import truncate_to_month
from tillwork.plans.joins import prepare_for_skew_join, union_all
from tillwork.plans.parallel import run_concurrently
from tillwork.plans.scratch import materialize, scratch_scope
from tillwork.plans.skew import null_safe_isin, estimate_partition_count
from tillwork.schema import ORDER_LINES, ORDERS
from tillwork.sources.feeds import entries
from tillwork.sources.layouts import ZSTD_OPTIONS, partitioned_write
from tillwork.sources.shop import Shop, open_shop
from tillwork.sources.versions import file_version, row_hash
from tillwork.sources.warehouse import Release, Warehouse, Write, Writes

# Maps each lookup kind to its key column.
INDEX_KEYS = {"order": "order_id", "customer": "customer_id", "product": "product_id"}
MAX_SHARDS = 1 << 14
MAX_GENERATIONS = 8
MAX_REVISED_SHARE = 0.25

REVISED_ORDERS_TABLE = "revised_orders"

_SHARD_COLUMN = "shard"
_MAX_SHARD_ROWS = 1_000_000
# Parquet v2 uses delta encoding, which stores ascending ids compactly.
_PARQUET_OPTIONS = {**ZSTD_OPTIONS, "parquet.writer.version": "v2"}


@dataclass(frozen=True)
class OrderIndex:
    """A snapshot of the three indexes. The release's ``marks`` record their sharding and source file version."""

    release: Release

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        data_dir: str,
        location: str,
        shards: int | None = None,
    ) -> OrderIndex:
        """Return the indexes at ``location`` for the shop in ``data_dir``, building or updating them if needed.

        By default ``shards`` scales with the square root of the row count, balancing file listing and scan costs.
        """
        if shards is not None and not 1 <= shards <= MAX_SHARDS:
            raise ValueError(f"shards must be from 1 to {MAX_SHARDS}")
        shop = open_shop(spark, data_dir)
        source = files.qualify_path(spark, data_dir)
        current = Warehouse(spark, location).latest()
        version = int(file_version(shop.orders, shop.order_lines), 16)
        expected_marks = {
            "files": version,
            "chosen shards": shards or current.marks.get("chosen shards", 0),
        }
        if current.source == source and expected_marks.items() <= current.marks.items():
            return cls(current)
        with scratch_scope():
            is_compatible = (
                current.source == source
                and current.marks.get("chosen shards")
                == expected_marks["chosen shards"]
            )
            updated = is_compatible and _update_indexes(
                shop, replace(current, marks={**current.marks, **expected_marks})
            )
            return cls(
                updated
                or _build_indexes(
                    shop, replace(current, source=source, marks=expected_marks)
                )
            )

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> OrderIndex:
        """Open the indexes written to ``location`` by any session, updating them if the source tables have changed."""
        source = Warehouse(spark, location).latest().source
        if source is None:
            raise FileNotFoundError(f"{location} holds no index")
        return cls.create(spark, source, location)

    def find(self, kind: str, ids: DataFrame) -> DataFrame:
        """Return the existing orders and their lines for a single-column DataFrame of order, customer or product ids.

        An order without lines yields one row with a null ``line_id``. Null and duplicate ids are ignored.
        """
        key = INDEX_KEYS[kind]
        lookup_keys = materialize(ids.toDF(key).distinct())
        # Dynamic partition pruning only applies if the other side is broadcast and has a comparison filter.
        shards = (
            lookup_keys.select(_compute_shard_id(key, self.release))
            .where(col(_SHARD_COLUMN) >= 0)
            .distinct()
        )
        # Safe to broadcast: at most MAX_SHARDS rows, regardless of the number of ids.
        candidates = self.release.read(f"by_{kind}").join(
            broadcast(shards), _SHARD_COLUMN, "left_semi"
        )
        matches = candidates.where("order_stored").join(lookup_keys, key, "left_semi")
        return _drop_superseded_rows(matches, self.release).drop(
            _SHARD_COLUMN, "order_stored", "generation"
        )

    def answer(self, lookups: DataFrame) -> DataFrame:
        """Add ``order_count``, ``line_count``, ``amount`` and ``last_ordered_at`` to rows with ``kind`` and ``id``."""

        def find_matches(kind: str) -> DataFrame:
            rows = self.find(kind, lookups.where(col("kind") == kind).select("id"))
            return rows.withColumns({"kind": lit(kind), "id": col(INDEX_KEYS[kind])})

        totals = (
            union_all(
                run_concurrently(
                    lookups.sparkSession, find_matches, INDEX_KEYS
                ).values()
            )
            .groupBy("kind", "id")
            .agg(
                count_distinct("order_id").alias("order_count"),
                F.count("line_id").alias("line_count"),
                money_sum(line_amount()).alias("amount"),
                F.max("ordered_at").alias("last_ordered_at"),
            )
        )
        joined = lookups.join(prepare_for_skew_join(totals), ["kind", "id"], "left")
        metric_columns = totals.drop("kind", "id").columns
        return joined.select(*lookups.columns, *metric_columns).fillna(
            0, ["order_count", "line_count", "amount"]
        )


def get_lookup_requests(
    order_feed: DataFrame, customer_feed: DataFrame, catalog_feed: DataFrame
) -> DataFrame:
    """Return ``(kind, seq, id, logged_at)`` for each order update and each order, customer or product delete."""
    requests = {
        "order": entries(order_feed, "update", "delete"),
        "customer": entries(customer_feed, "delete"),
        "product": entries(catalog_feed, "delete_product"),
    }
    return union_all(
        rows.select(
            lit(kind).alias("kind"),
            "seq",
            col(INDEX_KEYS[kind]).alias("id"),
            "logged_at",
        )
        for kind, rows in requests.items()
    ).distinct()


def run_lookups_by_month(location: str, lookups: DataFrame) -> DataFrame:
    """Call :meth:`OrderIndex.answer` once per month of ``logged_at``, reopening the indexes for each batch."""
    monthly_lookups = materialize(
        lookups.withColumn("month", truncate_to_month("logged_at")).drop("logged_at")
    )
    # Safe to collect: one row per calendar month, regardless of the number of lookups.
    months = [
        month
        for (month,) in monthly_lookups.select("month")
        .distinct()
        .orderBy("month")
        .collect()
    ]
    batches = (
        monthly_lookups.where(col("month").eqNullSafe(month)).drop("month")
        for month in months or [None]
    )
    return union_all(
        materialize(OrderIndex.open(lookups.sparkSession, location).answer(batch))
        for batch in batches
    )


def _build_indexes(shop: Shop, base: Release) -> Release:
    """Build the order index from the source tables, derive the other two from it, and publish all three atomically."""
    source_dfs = _get_orders_and_lines(shop)
    max_row_count = greatest(F.count("order_stored"), F.count("line_id"))
    size, *cardinalities = (
        union_all(source_dfs)
        .agg(max_row_count, *map(approx_count_distinct, INDEX_KEYS.values()))
        .first()
    )
    shards = base.marks["chosen shards"] or min(math.isqrt(size) // 16 + 1, MAX_SHARDS)
    range_widths = {
        f"{key} range": count // shards + 1
        for key, count in zip(INDEX_KEYS.values(), cardinalities)
    }
    update_state = {
        "generation": 0,
        "revisions left": int(cardinalities[0] * MAX_REVISED_SHARE),
    }
    tables = {
        name: metadata
        for name, metadata in base.tables.items()
        if name != REVISED_ORDERS_TABLE
    }
    base = replace(
        base,
        tables=tables,
        marks={**base.marks, "shards": shards, **range_widths, **update_state},
    )
    staged = base.warehouse.stage(
        {"by_order": _build_order_index(*source_dfs, base, size)}, base
    )
    rows = staged.read("by_order").drop(_SHARD_COLUMN)
    return base.warehouse.publish(
        _build_index_writes(rows, staged, ["customer", "product"], append=False), staged
    )


def _build_order_index(
    orders: DataFrame, lines: DataFrame, release: Release, size: int
) -> Write:
    """Build the order index, joining lines to order headers in the task that writes their shard to save a shuffle.

    Shards that are too large for one task are joined first and then repartitioned across several writers.
    """
    shard = _compute_shard_id("order_id", release)
    orders, lines = orders.select("*", shard), lines.select("*", shard)
    shard_sizes = union_all([orders, lines]).groupBy(_SHARD_COLUMN).count()
    oversized_shards = [
        row[_SHARD_COLUMN]
        for row in shard_sizes.where(col("count") > _MAX_SHARD_ROWS).collect()
    ]
    is_oversized = null_safe_isin(_SHARD_COLUMN, oversized_shards)
    rows = _join_within_shards(
        orders.where(~is_oversized), lines.where(~is_oversized), size
    )
    if oversized_shards:
        joined = _join_orders_with_lines(
            *(df.where(is_oversized).drop(_SHARD_COLUMN) for df in (orders, lines))
        )
        rows = rows.unionByName(
            partitioned_write(joined.select("*", shard), _SHARD_COLUMN).rows
        )
    rows = rows.withColumn(
        "generation", lit(release.marks["generation"])
    ).sortWithinPartitions(_SHARD_COLUMN, "order_id")
    return Write(
        rows, partition_by=_SHARD_COLUMN, sorted_by="order_id", options=_PARQUET_OPTIONS
    )


def _join_within_shards(orders: DataFrame, lines: DataFrame, size: int) -> DataFrame:
    """Like :func:`_join_orders_with_lines`, but keep each shard in one task. A regular join would shuffle by order."""
    header_columns = orders.drop("order_id", _SHARD_COLUMN).columns
    has_id = col("order_id").isNotNull()
    is_line = col("order_stored").isNull()
    order_window = Window.partitionBy(_SHARD_COLUMN, "order_id")
    header = struct(header_columns)
    return (
        union_all([orders, lines])
        .repartition(estimate_partition_count(orders.sparkSession, size), _SHARD_COLUMN)
        .select(
            "*",
            collect_list(when(has_id & ~is_line, header))
            .over(order_window)
            .alias("headers"),
            F.count(when(has_id & is_line, 1)).over(order_window).alias("lines"),
        )
        .where(is_line | (col("lines") == 0))
        .select(
            "order_id",
            inline_outer(when(is_line, col("headers")).otherwise(array(header))),
            *lines.drop("order_id").columns,
        )
        .fillna(False, ["order_stored"])
    )


def _update_indexes(shop: Shop, base: Release) -> Release | None:
    """Publish the changed orders as the next generation, or return ``None`` if a full rebuild is required."""
    generation = base.marks.get("generation", MAX_GENERATIONS) + 1
    if generation >= MAX_GENERATIONS:
        return None
    source_dfs = _get_orders_and_lines(shop)
    checksums = _compute_order_checksums(
        _drop_superseded_rows(base.read("by_order"), base)
    ).union(_compute_order_checksums(union_all(source_dfs)))
    changed_ids = materialize(
        checksums.groupBy(checksums.columns)
        .count()
        .where("count = 1")
        .select("order_id")
        .distinct()
    )
    num_changed = changed_ids.count()
    if num_changed > base.marks["revisions left"]:
        return None
    if not num_changed:
        return base.warehouse.publish({}, base)

    update_state = {
        "generation": generation,
        "revisions left": base.marks["revisions left"] - num_changed,
    }
    base = replace(base, marks={**base.marks, **update_state})
    rows = materialize(
        _join_orders_with_lines(
            *(df.join(changed_ids, "order_id", "left_semi") for df in source_dfs)
        )
    )
    revisions_write = Write(
        changed_ids.withColumn("generation", lit(generation)), append=True
    )
    return base.warehouse.publish(
        {
            **_build_index_writes(rows, base, INDEX_KEYS, append=True),
            REVISED_ORDERS_TABLE: revisions_write,
        },
        base,
    )


def _build_index_writes(
    rows: DataFrame, release: Release, kinds: Iterable[str], append: bool
) -> Writes:
    """Return one write per index in ``kinds``, with ``rows`` tagged with the release's generation."""
    versioned_rows = rows.withColumn("generation", lit(release.marks["generation"]))

    def build_write(key: str) -> Write:
        write = partitioned_write(
            versioned_rows.select("*", _compute_shard_id(key, release)),
            _SHARD_COLUMN,
            key,
        )
        return replace(write, append=append, options=_PARQUET_OPTIONS)

    return {f"by_{kind}": build_write(INDEX_KEYS[kind]) for kind in kinds}


def _drop_superseded_rows(rows: DataFrame, release: Release) -> DataFrame:
    """Filter out index rows whose order was updated or deleted in a later generation."""
    if REVISED_ORDERS_TABLE not in release.tables:
        return rows
    revisions = release.read(REVISED_ORDERS_TABLE).toDF("revised_id", "revised_in")
    is_superseded = (col("order_id") == col("revised_id")) & (
        col("generation") < col("revised_in")
    )
    return rows.join(revisions, is_superseded, "left_anti")


def _compute_order_checksums(rows: DataFrame) -> DataFrame:
    """Compute header and line checksums per order. The result is the same for joined and unioned input."""
    header_hash = when(col("order_stored"), row_hash(ORDERS.columns[1:]))
    line_hash = when(
        col("line_id").isNotNull(), row_hash(["line_id", *ORDER_LINES.columns[1:]])
    )
    per_order = rows.dropna(subset="order_id").groupBy("order_id")
    return per_order.agg(
        F.max(header_hash).alias("header"), F.sum(line_hash).alias("lines")
    )


def _get_orders_and_lines(shop: Shop) -> tuple[DataFrame, DataFrame]:
    orders = shop.keyed(ORDERS, *ORDERS.columns[1:], lit(True).alias("order_stored"))
    return orders, shop.keyed(ORDER_LINES, *ORDER_LINES.columns[1:])


def _join_orders_with_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Full outer join orders and lines, as an anti join plus a left join so that Spark can split skewed orders."""
    empty_orders = orders.join(
        lines.select("order_id").distinct(), "order_id", "left_anti"
    )
    return union_all(
        [
            empty_orders,
            lines.join(orders, "order_id", "left").fillna(False, ["order_stored"]),
        ]
    )


def _compute_shard_id(key: str, release: Release) -> Column:
    """Assign adjacent ids, such as recent orders, to the same shard. Ranges wrap around to distribute sparse ids."""
    range_index = call_function(
        "div", col(key).cast("bigint"), lit(release.marks[f"{key} range"])
    )
    return pmod(range_index, lit(release.marks["shards"])).alias(_SHARD_COLUMN)
