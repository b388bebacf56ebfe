"""Month-end settlement: allocate each order's recorded total among its sellers, exact to the cent."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    isnull,
    lit,
    row_number,
    when,
)

from tillwork.functions.amounts import (
    line_amount,
    money_sum,
    checked_cast,
    zero_if_null,
)
from tillwork.functions.dates import truncate_to_month
from tillwork.plans.joins import prepare_for_skew_join, left_join_parent
from tillwork.plans.scratch import materialize, scratch_scope
from tillwork.plans.sequences import Sequences, RunningTotal
from tillwork.plans.skew import (
    find_heavy_keys,
    null_safe_isin,
    estimate_partition_count,
)
from tillwork.schema import MONEY, ORDERS, PRODUCTS, SELLERS, WIDE_MONEY
from tillwork.sources.shop import Shop
from tillwork.sources.warehouse import Release, Warehouse, Write

SELLER_LEDGER = "seller_ledger"
SELLER_STATEMENTS = "seller_statements"

# A 31-digit weight times a six-digit limb of the total is the largest product that fits a Spark decimal when doubled.
_WEIGHT, _LIMB, _LIMBS = "decimal(31,0)", 10**6, 3
# Priority order for allocating leftover cents.
_REMAINDER_SORT_COLUMNS = ("shortfall", "unowned", "seller_id")


def publish_settlement(shop: Shop, warehouse: Warehouse) -> DataFrame:
    """Publish the ledger and monthly statements together if the written shares reconcile, and return the statements."""
    with scratch_scope():
        shares = materialize(seller_shares(shop))
        writes = {
            SELLER_LEDGER: Write(shares),
            SELLER_STATEMENTS: Write(build_monthly_statements(shares)),
        }
        return warehouse.publish(
            writes, check=lambda release: _check_totals(release, shop)
        ).read(SELLER_STATEMENTS)


def seller_shares(shop: Shop) -> DataFrame:
    """Return ``(order_id, order_month, seller_id, goods_amount, share)`` using the largest remainder method.

    Shares are proportional to each seller's positive line amounts and are rounded down. Leftover cents go to the
    largest remainders, with ties broken by ascending ``seller_id``, nulls last. The null seller is assigned lines
    with no matching product or seller, and orders with no positive line amount.
    """
    product_sellers = shop.keyed(PRODUCTS, "seller_id").join(
        shop.keyed(SELLERS), "seller_id", "left_semi"
    )
    orders = shop.keyed(
        ORDERS,
        truncate_to_month("ordered_at").alias("order_month"),
        zero_if_null("total_amount").alias("total"),
    )
    lines = shop.order_lines.select("order_id", "product_id", "quantity", "unit_price")
    lines = lines.where(col("order_id").isNotNull() & (line_amount() > 0))
    seller_lines = left_join_parent(
        lines,
        product_sellers,
        "product_id",
        find_heavy_keys(shop.order_lines, "product_id"),
    )
    heavy_order_ids = find_heavy_keys(
        shop.order_lines.dropna(subset="order_id"), "order_id"
    )
    is_heavy = null_safe_isin("order_id", heavy_order_ids)
    partitions = estimate_partition_count(shop.spark, shop.order_lines.count())
    shares = _allocate_regular_orders(
        orders.where(~is_heavy), seller_lines.where(~is_heavy), partitions
    )
    return (
        shares.union(
            _allocate_skewed_orders(
                orders.where(is_heavy), seller_lines.where(is_heavy)
            )
        )
        if heavy_order_ids
        else shares
    )


def build_monthly_statements(shares: DataFrame) -> DataFrame:
    return shares.groupBy("seller_id", "order_month").agg(
        count("*").alias("order_count"),
        money_sum("goods_amount").alias("goods_amount"),
        money_sum("share").alias("settled_amount"),
    )


def _allocate_regular_orders(
    orders: DataFrame, seller_lines: DataFrame, partitions: int
) -> DataFrame:
    """Compute seller shares for orders whose lines fit in one task. All steps reuse the same shuffle."""
    order_window = Window.partitionBy("order_id")
    weights = _with_weight(
        _sum_goods_by_order_and_seller(seller_lines.repartition(partitions, "order_id"))
    )
    weights = weights.withColumn("whole", F.sum("weight").over(order_window))
    weights = weights.withColumn("whole", checked_cast(col("whole"), _WEIGHT))
    allocations = _with_remainder_sort_keys(
        _with_floor_and_remainder(
            orders.repartition(partitions, "order_id").join(weights, "order_id", "left")
        )
    )
    allocations = allocations.withColumn(
        "spare", col("cents") - F.sum("floor").over(order_window)
    )
    return _build_ledger_rows(
        allocations.withColumn(
            "place", row_number().over(order_window.orderBy(*_REMAINDER_SORT_COLUMNS))
        )
    )


def _allocate_skewed_orders(orders: DataFrame, seller_lines: DataFrame) -> DataFrame:
    """Compute seller shares for orders with arbitrarily many lines and sellers."""
    weights = _with_weight(materialize(_sum_goods_by_order_and_seller(seller_lines)))
    total_weights = weights.groupBy("order_id").agg(
        checked_cast(F.sum("weight"), _WEIGHT).alias("whole")
    )
    orders = materialize(orders.join(total_weights, "order_id", "left"))
    allocations = materialize(
        _with_floor_and_remainder(weights.join(orders, "order_id"))
    )
    leftover_cents = allocations.groupBy("order_id").agg(
        (F.max("cents") - F.sum("floor")).alias("spare")
    )
    ranked = (
        Sequences.of(
            _with_remainder_sort_keys(allocations), "order_id", *_REMAINDER_SORT_COLUMNS
        )
        .join(prepare_for_skew_join(leftover_cents))
        .scan(place=RunningTotal(lit(1)))
    )
    return _build_ledger_rows(
        ranked.rows.unionByName(
            orders.where(col("whole").isNull()), allowMissingColumns=True
        )
    )


def _sum_goods_by_order_and_seller(seller_lines: DataFrame) -> DataFrame:
    return seller_lines.groupBy("order_id", "seller_id").agg(
        money_sum(line_amount()).alias("goods_amount")
    )


def _with_weight(goods: DataFrame) -> DataFrame:
    return goods.withColumn("weight", _to_cents(col("goods_amount")))


def _with_remainder_sort_keys(allocations: DataFrame) -> DataFrame:
    return allocations.withColumns(
        {"shortfall": col("whole") - col("remainder"), "unowned": isnull("seller_id")}
    )


def _build_ledger_rows(ranked: DataFrame) -> DataFrame:
    """Build ledger rows from ranked allocations. An order with a null total weight (``whole``) is not split."""
    cents = col("floor") + (col("place") <= col("spare")).cast("int")
    allocated_amount = (
        when(col("total") < 0, -cents).otherwise(cents) * Decimal("0.01")
    ).cast(MONEY)
    share = (
        when(col("whole").isNull(), col("total"))
        .otherwise(allocated_amount)
        .alias("share")
    )
    goods_amount = zero_if_null("goods_amount").cast(WIDE_MONEY).alias("goods_amount")
    return ranked.select("order_id", "order_month", "seller_id", goods_amount, share)


def _to_cents(amount: Column) -> Column:
    return checked_cast(checked_cast(amount, "decimal(31,2)") * 100, _WEIGHT)


def _with_floor_and_remainder(rows: DataFrame) -> DataFrame:
    """Add the ``floor`` and ``remainder`` of ``cents * weight / whole``, using long division to avoid overflow."""
    rows = rows.withColumns(
        {
            "cents": _to_cents(F.abs("total")).cast("bigint"),
            "floor": lit(0),
            "remainder": lit(0),
        }
    )
    for power in reversed(range(_LIMBS)):
        limb = (call_function("div", col("cents"), lit(_LIMB**power)) % _LIMB).cast(
            "decimal(6,0)"
        )
        dividend = col("remainder") * _LIMB + limb * col("weight")
        quotient = col("floor") * _LIMB + call_function("div", dividend, col("whole"))
        rows = rows.withColumns(
            {"floor": quotient, "remainder": dividend % col("whole")}
        )
    return rows


def _check_totals(release: Release, shop: Shop) -> None:
    negated_totals = shop.keyed(ORDERS, (-zero_if_null("total_amount")).alias("share"))
    postings = (
        release.read(SELLER_LEDGER).select(negated_totals.columns).union(negated_totals)
    )
    if (
        mismatch := postings.groupBy("order_id")
        .agg(F.sum("share").alias("off"))
        .where(col("off") != 0)
        .first()
    ):
        raise RuntimeError(
            f"the shares of order {mismatch.order_id} differ from its total by {mismatch.off}"
        )
