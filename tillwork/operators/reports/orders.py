"""Order reports by customer, city, month and payment type.

Rows with a null date are grouped under a null month. Free-text values are grouped without normalization.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillwork.functions.amounts import money_sum, safe_divide
from tillwork.functions.dates import truncate_to_month
from tillwork.plans.ranking import top_k
from tillwork.schema import CUSTOMERS
from tillwork.sources.shop import Shop


def order_aggregates() -> list[Column]:
    """Return the ``order_count`` and ``total_amount`` aggregate expressions for orders."""
    return [
        count("*").alias("order_count"),
        money_sum("total_amount").alias("total_amount"),
    ]


def _get_buyer_totals(shop: Shop, *columns: str) -> DataFrame:
    """Return existing customers who have at least one order, with their order totals."""
    totals = shop.orders.groupBy("customer_id").agg(*order_aggregates())
    return shop.keyed(CUSTOMERS, *columns).join(totals, "customer_id")


def top_customers_by_orders(
    shop: Shop, k: int = 10, with_ties: bool = False
) -> DataFrame:
    """Return the top ``k`` existing customers by order count."""
    buyers = _get_buyer_totals(shop, "first_name", "last_name").drop("total_amount")
    return top_k(buyers, k, "order_count", "customer_id", with_ties)


def top_customers_by_spend(
    shop: Shop, k: int = 10, with_ties: bool = False
) -> DataFrame:
    """Return the top ``k`` existing customers by the sum of their recorded order totals."""
    buyers = _get_buyer_totals(shop, "first_name", "last_name").drop("order_count")
    return top_k(buyers, k, "total_amount", "customer_id", with_ties)


def sales_by_city(shop: Shop) -> DataFrame:
    """Return buyer count, order count and spend for each city with orders."""
    return (
        _get_buyer_totals(shop, "city")
        .groupBy("city")
        .agg(
            count("*").alias("buyer_count"),
            F.sum("order_count").alias("order_count"),
            money_sum("total_amount").alias("total_amount"),
        )
    )


def sales_by_payment_type(shop: Shop) -> DataFrame:
    """Return order count and spend per payment type."""
    return shop.orders.groupBy("payment_type").agg(*order_aggregates())


def monthly_order_counts(shop: Shop) -> DataFrame:
    """Count orders per month, omitting months with no orders."""
    return shop.orders.groupBy(
        truncate_to_month("ordered_at").alias("order_month")
    ).agg(count("*").alias("order_count"))


def monthly_order_value(shop: Shop) -> DataFrame:
    """Return total and average order value per month, ignoring null order totals."""
    return shop.orders.groupBy(
        truncate_to_month("ordered_at").alias("order_month")
    ).agg(
        money_sum("total_amount").alias("total_amount"),
        safe_divide(F.sum("total_amount"), count("total_amount")).alias(
            "avg_order_value"
        ),
    )


def monthly_registrations(shop: Shop) -> DataFrame:
    """Count new customers per month, omitting months with no registrations."""
    month = truncate_to_month("registered_at").alias("registration_month")
    return shop.customers.groupBy(month).agg(count("*").alias("customer_count"))
