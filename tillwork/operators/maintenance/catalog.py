"""Category, seller and product management."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from tillwork.functions.amounts import checked_cast
from tillwork.operators.browsing.filters import find_ids_by_name
from tillwork.operators.browsing.relations import with_parent_names
from tillwork.operators.change import Change, build_rejects
from tillwork.operators.maintenance.deletes import apply_restricted_deletes
from tillwork.operators.maintenance.merge import Merge, MergeRule
from tillwork.operators.outcomes import (
    APPLIED,
    HAS_CHILDREN,
    MISSING_PARENT,
    NULL_KEY,
    UNKNOWN_ID,
)
from tillwork.operators.row_versions import get_latest_versions, to_row_versions
from tillwork.plans.joins import union_all, with_match_flag
from tillwork.plans.parallel import run_concurrently
from tillwork.plans.scratch import materialize
from tillwork.plans.sequences import PreviousValue, Sequences
from tillwork.schema import CATEGORIES, MONEY, PRODUCTS, SELLERS
from tillwork.sources.feeds import entries
from tillwork.sources.shop import Shop

# The feed operations that set each product column.
_OPS_BY_COLUMN = {
    "name": ["upsert_product"],
    "price": ["upsert_product", "set_price"],
    "stock": ["upsert_product"],
    "category_id": ["upsert_product", "set_category"],
    "seller_id": ["upsert_product", "set_seller"],
}
_PRODUCT_OPS = (
    "upsert_product",
    "set_price",
    "set_category",
    "set_seller",
    "delete_product",
)


def upsert_categories(shop: Shop, catalog_feed: DataFrame) -> Change:
    """Insert new categories and rename existing ones."""
    rule = MergeRule(CATEGORIES, ["name"], insert=True)
    return Merge(shop, rule, entries(catalog_feed, "upsert_category")).change()


def upsert_sellers(shop: Shop, catalog_feed: DataFrame) -> Change:
    """Insert new sellers and update the names and addresses of existing ones."""
    rule = MergeRule(SELLERS, ["name", "address"], insert=True)
    return Merge(shop, rule, entries(catalog_feed, "upsert_seller")).change()


def upsert_products(shop: Shop, catalog_feed: DataFrame) -> Change:
    """Upsert full product rows, rejecting those with a null or unknown category or seller."""
    rule = MergeRule(PRODUCTS, PRODUCTS.columns[1:], insert=True)
    return Merge(shop, rule, entries(catalog_feed, "upsert_product")).change()


def classify_products(shop: Shop, catalog_feed: DataFrame) -> Change:
    """Reassign existing products to existing categories."""
    merge = Merge(
        shop,
        MergeRule(PRODUCTS, ["category_id"]),
        entries(catalog_feed, "set_category"),
    )
    return merge.change("id", "old_category_id", "category_id")


def assign_seller(shop: Shop, catalog_feed: DataFrame) -> Change:
    """Reassign existing products to existing sellers."""
    merge = Merge(
        shop, MergeRule(PRODUCTS, ["seller_id"]), entries(catalog_feed, "set_seller")
    )
    return merge.change("id", "old_seller_id", "seller_id")


def reprice_products(
    shop: Shop,
    factor: Decimal,
    category: str | None = None,
    where: Column | None = None,
) -> Change:
    """Multiply prices by ``factor`` for the products that match the ``category`` name and the ``where`` predicate.

    Prices are computed exactly, then rounded to cents (half away from zero). Order line prices are unchanged.
    """
    if category is None:
        products = shop.products.withColumn("repriced", lit(True))
    else:
        products = with_match_flag(
            shop.products, find_ids_by_name(shop, CATEGORIES, category), "repriced"
        )
    if where is not None:
        products = products.withColumn(
            "repriced", col("repriced") & where.eqNullSafe(True)
        )
    new_price = checked_cast(F.round(col("price") * Decimal(str(factor)), 2), MONEY)
    products = products.withColumn("old_price", col("price")).withColumn(
        "price", when(col("repriced"), new_price).otherwise(col("price"))
    )
    report = products.select("id", "old_price", "price", "repriced")
    return Change(report, replaced={PRODUCTS: products.select(PRODUCTS.columns)})


def apply_catalog_feed(shop: Shop, catalog_feed: DataFrame) -> Change:
    """Apply all catalog feed operations, and report the remaining products with their category and seller names.

    Categories and sellers are upserted first, so products can reference those inserted in the same batch.
    Product entries follow in ``seq`` order. Category and seller deletes run last, and only for unreferenced rows.
    """
    spark = catalog_feed.sparkSession
    upserts = run_concurrently(
        spark,
        lambda upsert: upsert(shop, catalog_feed),
        [upsert_categories, upsert_sellers],
    )
    for change in upserts.values():
        shop = change.applied_to(shop)
    edits = _apply_product_edits(shop, catalog_feed)
    shop = edits.applied_to(shop)
    deletes = apply_restricted_deletes(
        shop, dict.fromkeys((CATEGORIES, SELLERS), catalog_feed)
    )
    return Change(
        with_parent_names(shop.products, shop),
        replaced={**edits.replaced, **deletes.replaced},
        refused=[change.rejects for change in (*upserts.values(), edits, deletes)],
        versions=[
            df
            for change in (*upserts.values(), edits, deletes)
            for df in change.versions
        ],
    )


def _apply_product_edits(shop: Shop, catalog_feed: DataFrame) -> Change:
    """Replay the product entries with last-write-wins semantics per column."""
    edits = (
        entries(catalog_feed, *_PRODUCT_OPS)
        .select("seq", "op", "product_id", *_OPS_BY_COLUMN)
        .distinct()
    )
    null_key_edits = edits.where(col("product_id").isNull()).withColumn(
        "outcome", lit(NULL_KEY)
    )
    classified = materialize(
        _classify_product_edits(shop, edits.where(col("product_id").isNotNull()))
    )

    # Wrap each value in a struct to distinguish a column set to null from one that was not set.
    latest_values = [
        max_by(struct(column), when(col("op").isin(ops), col("seq"))).alias(
            f"new_{column}"
        )
        for column, ops in _OPS_BY_COLUMN.items()
    ]
    net_changes = (
        classified.where(col("outcome") == APPLIED)
        .groupBy(col("product_id").alias("id"))
        .agg(max_by("op", "seq").alias("last_op"), *latest_values)
    )

    def merge_column(column: str) -> Column:
        update = col(f"new_{column}")
        return (
            when(update.isNull(), col(column)).otherwise(update[column]).alias(column)
        )

    products = (
        shop.products.join(net_changes, "id", "full")
        .where(~col("last_op").eqNullSafe("delete_product"))
        .select("id", *map(merge_column, _OPS_BY_COLUMN))
    )
    rejects = build_rejects(
        union_all([null_key_edits, classified]), PRODUCTS, "product_id", edits.columns
    )
    versions = get_latest_versions(
        to_row_versions(PRODUCTS, classified.where(col("outcome") == APPLIED))
    )
    return Change(
        classified,
        replaced={PRODUCTS: materialize(products)},
        refused=[rejects],
        versions=[versions],
    )


def _classify_product_edits(shop: Shop, edits: DataFrame) -> DataFrame:
    """Add each entry's ``outcome``. The latest preceding upsert or delete determines whether its product exists."""
    op = col("op")
    sold_product_ids = materialize(shop.order_lines.select("product_id").distinct())
    flagged = with_match_flag(edits, shop.keyed(CATEGORIES), "category_found")
    flagged = with_match_flag(flagged, shop.keyed(SELLERS), "seller_found")
    flagged = with_match_flag(flagged, sold_product_ids, "sold")
    is_category_missing = op.isin(_OPS_BY_COLUMN["category_id"]) & ~col(
        "category_found"
    )
    is_seller_missing = op.isin(_OPS_BY_COLUMN["seller_id"]) & ~col("seller_found")
    outcome = (
        when(is_category_missing | is_seller_missing, MISSING_PARENT)
        .when((op == "delete_product") & col("sold"), HAS_CHILDREN)
        .otherwise(APPLIED)
    )
    validated = materialize(flagged.select(*edits.columns, outcome.alias("outcome")))

    # Seed the history of each existing product with a row whose seq is null.
    existing = shop.keyed(PRODUCTS).join(
        validated.select("product_id").distinct(), "product_id", "left_semi"
    )
    sets_existence = (col("outcome") == APPLIED) & op.isin(
        "upsert_product", "delete_product"
    )
    exists = when(col("seq").isNull(), True).when(
        sets_existence, op == "upsert_product"
    )
    history = (
        Sequences.of(union_all([validated, existing]), "product_id", "seq")
        .scan(existed=PreviousValue(exists))
        .rows
    )
    is_product_missing = (op != "upsert_product") & ~col("existed").eqNullSafe(True)
    outcome = when(is_product_missing, UNKNOWN_ID).otherwise(col("outcome"))
    return history.where(col("seq").isNotNull()).select(
        *edits.columns, outcome.alias("outcome")
    )
