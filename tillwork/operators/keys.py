"""Primary key and foreign key lookups for incoming rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillwork.plans.joins import with_match_flag
from tillwork.schema import KEY_NAMES, Table, get_outgoing_foreign_keys
from tillwork.sources.shop import Shop


def find_existing_ids(
    shop: Shop, table: Table, df: DataFrame, *columns: str
) -> DataFrame:
    """Return the ids in ``df`` that already exist in ``table``, along with the table's requested ``columns``.

    The table is the left side of the semi join, so a small batch is broadcast and the table is not shuffled.
    """
    key = KEY_NAMES[table]
    return shop.keyed(table, *columns).join(df.select(key).distinct(), key, "left_semi")


def with_orphan_flag(
    df: DataFrame, shop: Shop, table: Table, allow_null: bool = False
) -> DataFrame:
    """Add an ``orphan`` flag, true if any of the table's foreign keys present in ``df`` has no matching parent row."""
    df = df.withColumn("orphan", lit(False))
    for foreign_key in get_outgoing_foreign_keys(table):
        if foreign_key.column in df.columns:
            is_allowed_null = col(foreign_key.column).isNull() & lit(allow_null)
            df = with_match_flag(df, shop.keyed(foreign_key.parent), "found")
            df = df.withColumn(
                "orphan", col("orphan") | ~(col("found") | is_allowed_null)
            ).drop("found")
    return df
