"""Exact arithmetic for money and quantities. Sums ignore nulls and return zero for empty or all-null input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

from tillwork.schema import WIDE_MONEY


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def line_amount() -> Column:
    """Return the order line's quantity times its unit price, or null if either is null."""
    return (col("quantity") * col("unit_price")).cast(WIDE_MONEY)


def money_sum(value: Column | str) -> Column:
    return zero_if_null(F.sum(value)).cast(WIDE_MONEY)


def unit_sum(value: Column | str) -> Column:
    return zero_if_null(F.sum(value))


def line_totals() -> list[Column]:
    """Return the ``units_sold`` and ``revenue`` aggregates over order lines."""
    return [
        unit_sum("quantity").alias("units_sold"),
        money_sum(line_amount()).alias("revenue"),
    ]


def rollup_totals() -> list[Column]:
    """Return the aggregates that roll :func:`line_totals` up to a coarser grain."""
    return [
        unit_sum("units_sold").alias("units_sold"),
        money_sum("revenue").alias("revenue"),
    ]


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null unless ``denominator`` is positive."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def checked_cast(value: Column, data_type: str) -> Column:
    """Cast ``value`` to the narrower ``data_type``, failing the job on overflow regardless of ANSI mode."""
    overflow_error = raise_error(
        concat(value.cast("string"), lit(f" does not fit {data_type}"))
    )
    return coalesce(value.try_cast(data_type), when(value.isNotNull(), overflow_error))
