"""Point lookups on a table clustered by the lookup key."""

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from tillwork.schema import CUSTOMERS, Table
from tillwork.sources.feeds import entries
from tillwork.sources.layouts import range_partitioned_write
from tillwork.sources.shop import Shop
from tillwork.sources.warehouse import Warehouse

_MAX_PUSHDOWN_VALUES = 100


def get_or_create_clustered_copy(
    shop: Shop, table: Table, column: str, warehouse: Warehouse
) -> DataFrame:
    """Return ``<table>_by_<column>``, a copy of the table clustered on ``column``, publishing it first if needed."""
    return warehouse.save_copy(
        f"{table.name}_by_{column}",
        shop[table],
        lambda df: range_partitioned_write(df, column),
    )


def lookup_by_key(df: DataFrame, column: str, values: Collection) -> DataFrame:
    """Return the rows whose ``column`` matches one of ``values``.

    Short lists are pushed down as individual equality predicates. For an ``IN`` list, Parquet only checks
    the list's min and max against its column statistics, and a join key would not be pushed down at all.
    """
    if len(values) > _MAX_PUSHDOWN_VALUES:
        return df.where(col(column).isin(list(values)))
    return df.where(reduce(or_, (col(column) == value for value in values), lit(False)))


def get_recently_edited_emails(
    shop: Shop, customer_feed: DataFrame, limit: int
) -> list[str]:
    """Return the emails from the latest ``limit`` upserts that set a non-null email on an existing customer."""
    edits = entries(customer_feed, "upsert").where(col("email").isNotNull())
    matched_edits = (
        edits.join(shop.keyed(CUSTOMERS), "customer_id", "left_semi")
        .select("seq", "email")
        .distinct()
    )
    return [row.email for row in matched_edits.orderBy(desc("seq")).take(limit)]
