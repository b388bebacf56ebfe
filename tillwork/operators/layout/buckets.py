"""Bucket orders and order lines on the same key so they can be joined without a shuffle."""

from __future__ import annotations

import json
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, struct
from pyspark.sql.types import StructType

from tillwork import files
from tillwork.functions.amounts import line_amount, money_sum, zero_if_null
from tillwork.plans.parallel import run_concurrently
from tillwork.plans.skew import find_heavy_keys, null_safe_isin, get_shuffle_partitions
from tillwork.schema import ORDERS
from tillwork.sources.catalog import register
from tillwork.sources.shop import Shop
from tillwork.sources.versions import file_version, short_hash


@dataclass(frozen=True)
class OrderBuckets:
    """The ``orders`` and ``lines`` tables, bucketed identically on ``order_id``.

    Each bucket is read by a single task, so a skewed order (listed in ``heavy``) would cause a straggler. These
    orders, fewer than the shuffle partition count, also have pre-aggregated ``totals`` with the same bucketing.
    """

    heavy: list[int | None]
    orders: DataFrame
    lines: DataFrame
    totals: DataFrame | None = None

    @classmethod
    def of(
        cls, shop: Shop, root_dir: str, num_buckets: int, name: str | None = None
    ) -> OrderBuckets:
        """Register the bucketed tables under ``root_dir`` in the catalog as ``<name>_orders``, ``<name>_lines``, etc.

        The tables are written only if no earlier run, in any session, has completed them from the same source files.
        """
        spark = shop.spark
        base_path = f"{files.qualify_path(shop.spark, root_dir)}/buckets"
        manifest_path = f"{base_path}/{file_version(shop.orders, shop.order_lines)}-{num_buckets}.json"
        if not files.exists(spark, manifest_path):
            files.create_text(
                spark,
                manifest_path,
                json.dumps(_write_bucketed_tables(shop, base_path, num_buckets)),
            )
        manifest = json.loads(files.read_text(spark, manifest_path))
        return cls(
            manifest["heavy"],
            **_open(
                spark, base_path, manifest, name or f"bucketed_{short_hash(base_path)}"
            ),
        )

    def order_amounts(self) -> DataFrame:
        """Return every order with its ``line_count`` and ``amount``, aggregated within each bucket."""
        lines = self.lines
        for order_id in self.heavy:
            # Predicate pushdown lets the Parquet reader skip files that contain only this order.
            lines = lines.where(
                col("order_id").isNotNull()
                if order_id is None
                else col("order_id") != order_id
            )
        joined = self.orders.join(
            _aggregate_order_totals(lines).hint("merge"), "order_id", "left"
        )
        if self.totals is not None:
            joined = joined.join(
                self.totals.toDF("order_id", "stored").hint("merge"), "order_id", "left"
            )
            joined = joined.withColumn("totals", coalesce("totals", "stored"))
        metrics = (
            zero_if_null(col("totals")[name]).alias(name)
            for name in ("line_count", "amount")
        )
        return joined.select("order_id", "customer_id", *metrics)


def _aggregate_order_totals(lines: DataFrame) -> DataFrame:
    metrics = struct(
        count("*").alias("line_count"), money_sum(line_amount()).alias("amount")
    )
    return lines.groupBy("order_id").agg(metrics.alias("totals"))


def _write_bucketed_tables(shop: Shop, base_path: str, num_buckets: int) -> dict:
    """Write the bucketed tables to a new directory and return its manifest."""
    spark, attempt_id = shop.spark, uuid4().hex
    skewed_keys = find_heavy_keys(shop.order_lines, "order_id")
    is_skewed = null_safe_isin("order_id", skewed_keys)
    # Repartition to match the bucketing so each task writes one file instead of one per bucket.
    tables = {
        "orders": shop.keyed(ORDERS, *ORDERS.columns[1:]).repartition(
            num_buckets, "order_id"
        ),
        "lines": shop.order_lines.where(~is_skewed).repartition(
            num_buckets, "order_id"
        ),
    }
    if skewed_keys:
        # A bucket can span many files, so distribute the lines of skewed orders across all write tasks.
        skewed_lines = shop.order_lines.where(is_skewed).repartitionByRange(
            get_shuffle_partitions(spark), "order_id", "id"
        )
        tables["lines"] = tables["lines"].union(skewed_lines)
        tables["totals"] = _aggregate_order_totals(shop.order_lines.where(is_skewed))

    def write_table(table: str) -> dict:
        # Spark only supports bucketed writes to catalog tables. Dropping an external table keeps its files.
        writer = (
            tables[table].write.bucketBy(num_buckets, "order_id").sortBy("order_id")
        )
        writer.saveAsTable(
            f"{table}_{attempt_id}",
            format="parquet",
            path=f"{base_path}/{attempt_id}/{table}",
        )
        spark.sql(f"DROP TABLE {table}_{attempt_id}")
        return tables[table].schema.jsonValue()

    return {
        "folder": attempt_id,
        "buckets": num_buckets,
        "heavy": skewed_keys,
        "schemas": run_concurrently(spark, write_table, tables),
    }


def _open(
    spark: SparkSession, base_path: str, manifest: dict, prefix: str
) -> dict[str, DataFrame]:
    bucket_spec = f"CLUSTERED BY (order_id) SORTED BY (order_id) INTO {manifest['buckets']:d} BUCKETS"
    data_path = f"{base_path}/{manifest['folder']}"
    return {
        table: register(
            spark,
            f"{prefix}_{table}",
            StructType.fromJson(schema),
            base_path,
            f"{data_path}/{table}",
            bucket_spec,
        )
        for table, schema in manifest["schemas"].items()
    }
