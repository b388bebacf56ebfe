"""Sample a large shop for development and testing while preserving referential integrity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tillwork.operators.loading.database import ensure_replaceable
from tillwork.plans.joins import union_all
from tillwork.plans.scratch import materialize
from tillwork.schema import (
    CUSTOMERS,
    FOREIGN_KEYS,
    SHOP_TABLES,
    Table,
    get_incoming_foreign_keys,
)
from tillwork.sources.shop import Shop, load_shop_from_release
from tillwork.sources.warehouse import Warehouse, Write

_SAMPLE_STEP = "sample"
_HASH_BUCKETS = 1 << 40


def sample_shop(
    shop: Shop, table: Table = CUSTOMERS, share: float = 0.1, seed: int = 0
) -> Shop:
    """Sample ``table`` with probability ``share`` per row, plus related rows from :func:`compute_referential_closure`.

    Sampling depends only on a hash of the id and ``seed``. It is independent of partitioning, sampled rows
    remain sampled as the shop grows, and a smaller ``share`` yields a subset of a larger sample.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must be from 0 to 1")

    def is_sampled(column: str) -> Column:
        return pmod(
            xxhash64(lit(seed).cast("bigint"), column), lit(_HASH_BUCKETS)
        ) < round(share * _HASH_BUCKETS)

    # Pre-filter child tables on the hash of the foreign key, so rows of unsampled parents never reach a join.
    children = {
        fk.child: shop[fk.child].where(is_sampled(fk.column))
        for fk in get_incoming_foreign_keys(table)
    }
    return compute_referential_closure(
        shop.with_tables(children), table, is_sampled("id")
    )


def compute_referential_closure(shop: Shop, table: Table, predicate: Column) -> Shop:
    """Return the rows of ``table`` that match ``predicate``, their descendants, and all rows any of these reference.

    Each row is included once, unchanged. Null and dangling foreign keys are preserved and add no rows.
    """
    selected = {table: materialize(shop[table].where(predicate))}
    for fk in FOREIGN_KEYS:
        if fk.parent in selected:
            parent_ids = selected[fk.parent].select(col("id").alias(fk.column))
            selected[fk.child] = materialize(
                shop[fk.child].join(parent_ids, fk.column, "left_semi")
            )
    for fk in reversed(FOREIGN_KEYS):
        if fk.parent not in selected:
            referenced_ids = (
                selected[fk.child].select(col(fk.column).alias("id")).distinct()
            )
            selected[fk.parent] = materialize(
                shop[fk.parent].join(referenced_ids, "id", "left_semi")
            )
    return Shop(
        shop.spark, lambda shop_table: selected[shop_table].select(shop_table.columns)
    )


def publish_sample(sample: Shop, warehouse: Warehouse) -> Shop:
    """Publish the six tables as one release. They may overwrite a previous sample, but no other shop."""
    base = ensure_replaceable(warehouse, _SAMPLE_STEP)
    writes = {
        table.name: Write(sample[table].hint("rebalance")) for table in SHOP_TABLES
    }
    return load_shop_from_release(
        warehouse.publish(writes, base, {_SAMPLE_STEP: base.number + 1})
    )


def get_row_ids(shop: Shop) -> DataFrame:
    """Return ``(table_name, id)`` for every row."""
    return union_all(
        shop[table].select(lit(table.name).alias("table_name"), "id")
        for table in SHOP_TABLES
    )
