"""Forecast daily demand per category as shop-wide units for the weekday times the category's share.

Both factors use the last eight weeks as a baseline and are scaled by a seasonal index: the ratio of sales
in the forecast horizon to sales in the preceding eight weeks, measured in prior years. Day-of-week
seasonality is estimated shop-wide, since most categories are too sparse for their own estimate.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    dayofweek,
    explode,
    floor,
    greatest,
    least,
    lit,
    median,
    when,
)

from tillwork.functions.amounts import zero_if_null, safe_divide, unit_sum
from tillwork.functions.dates import truncate_to_day, in_period
from tillwork.plans.scratch import materialize
from tillwork.schema import CATEGORIES, ORDERS, PRODUCTS
from tillwork.sources.shop import Shop

# Use whole weeks so that every weekday is weighted equally.
_DAYS_IN_52_WEEKS = 364


@dataclass(frozen=True)
class DemandModel:
    """Hyperparameters of the demand forecast.

    ``level_days``: length of the baseline window in days.
    ``steady_units``: daily pseudo-count that smooths the noisy seasonal index of low-volume categories.
    ``season_range``: lower and upper bounds of the seasonal index.
    """

    level_days: int = 56
    steady_units: float = 2
    season_range: tuple[float, float] = (0.5, 2.0)

    def before(self, value: Column) -> Column:
        """Return ``value`` for days in any year's baseline window, and null otherwise."""
        return when(col("days_before").between(1, self.level_days), value)

    def season(self, horizon_level: Column, baseline_level: Column) -> Column:
        lower_bound, upper_bound = map(lit, self.season_range)
        return least(
            greatest(
                coalesce(safe_divide(horizon_level, baseline_level), lit(1.0)),
                lower_bound,
            ),
            upper_bound,
        )


def forecast_category_demand(
    shop: Shop, start: date, days: int = 28, model: DemandModel = DemandModel()
) -> DataFrame:
    """Return daily ``forecast_units`` and ``actual_units`` per category for ``days`` days from ``start``.

    The forecast uses only orders placed before ``start``.
    """
    if not 0 < days <= _DAYS_IN_52_WEEKS - model.level_days:
        raise ValueError(
            f"days must be from 1 to {_DAYS_IN_52_WEEKS - model.level_days}"
        )
    orders = shop.keyed(ORDERS, "ordered_at").where(
        in_period("ordered_at", end=start + timedelta(days))
    )
    # Downstream steps see at most one row per category and day.
    daily_sales = materialize(
        shop.order_lines.join(
            orders.select(
                "order_id", truncate_to_day("ordered_at").alias("sales_date")
            ),
            "order_id",
        )
        .join(shop.keyed(PRODUCTS, "category_id"), "product_id")
        .groupBy("category_id", "sales_date")
        .agg(unit_sum("quantity").alias("units"))
        .join(shop.keyed(CATEGORIES), "category_id", "left_semi")
    )
    age_days = datediff(lit(start), "sales_date")
    history = (
        daily_sales.where((age_days > 0) & (col("units") > 0))
        .withColumn("years_back", floor((age_days + days - 1) / _DAYS_IN_52_WEEKS))
        .withColumn("days_before", age_days - col("years_back") * _DAYS_IN_52_WEEKS)
    )
    forecast_date = explode(
        array([lit(start + timedelta(offset)) for offset in range(days)])
    )
    return (
        shop.keyed(CATEGORIES)
        .join(_estimate_category_shares(history, days, model), "category_id", "left")
        .withColumn("sales_date", forecast_date)
        .join(
            _forecast_shop_units(history, model),
            dayofweek("sales_date") == col("weekday"),
            "left",
        )
        .join(daily_sales, ["category_id", "sales_date"], "left")
        .select(
            "category_id",
            "sales_date",
            zero_if_null("units").alias("actual_units"),
            zero_if_null(col("share") * col("shop_units")).alias("forecast_units"),
        )
    )


def _in_prior_year_horizon(value: Column) -> Column:
    """Return ``value`` for prior-year days that align with the forecast horizon, and null otherwise."""
    return when(col("days_before") <= 0, value)


def _estimate_category_shares(
    history: DataFrame, days: int, model: DemandModel
) -> DataFrame:
    """Estimate each category's ``share`` of shop-wide units."""
    units = col("units")
    is_current_year = col("years_back") == 0
    yearly_levels = history.groupBy("category_id", "years_back").agg(
        (unit_sum(model.before(units)) / model.level_days).alias("before"),
        (unit_sum(_in_prior_year_horizon(units)) / days).alias("ahead"),
        (~is_current_year & (F.max("days_before") >= model.level_days)).alias(
            "comparable"
        ),
    )
    horizon_level, baseline_level = (
        F.sum(when(col("comparable"), col(name) + model.steady_units))
        for name in ("ahead", "before")
    )
    weight = F.max(when(is_current_year, col("before"))) * model.season(
        horizon_level, baseline_level
    )
    weights = yearly_levels.groupBy("category_id").agg(weight.alias("weight"))
    return weights.select(
        "category_id",
        safe_divide(col("weight"), weights.agg(F.sum("weight")).scalar()).alias(
            "share"
        ),
    )


def _forecast_shop_units(history: DataFrame, model: DemandModel) -> DataFrame:
    """Forecast ``shop_units`` per ``weekday``, using medians so a short promotion is not mistaken for growth."""
    daily_totals = history.groupBy(
        "years_back", "days_before", dayofweek("sales_date").alias("weekday")
    ).agg(F.sum("units").alias("units"))
    weekday_medians = daily_totals.groupBy("weekday").agg(
        median("units").alias("usual")
    )
    normalized_units = col("units") / col("usual")
    observed_days = least(F.max("days_before"), lit(model.level_days))
    yearly_levels = (
        daily_totals.join(weekday_medians, "weekday")
        .groupBy("years_back")
        .agg(
            median(model.before(normalized_units)).alias("before"),
            median(_in_prior_year_horizon(normalized_units)).alias("ahead"),
            # Days without sales have no row, so the level is scaled by the fraction of days with sales.
            safe_divide(count(model.before(normalized_units)), observed_days).alias(
                "selling_days"
            ),
        )
        .where(col("before").isNotNull())
    )
    baseline_level = F.max(
        when(col("years_back") == 0, col("before") * col("selling_days"))
    )
    seasonal_index = model.season(
        F.sum("ahead"), F.sum(when(col("ahead").isNotNull(), col("before")))
    )
    return weekday_medians.select(
        "weekday",
        (
            col("usual") * yearly_levels.agg(baseline_level * seasonal_index).scalar()
        ).alias("shop_units"),
    )
