"""Forecast next week's demand per product using a linear trend with day-of-week intercepts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.days import Day, add_days
from daybook.functions.columns import total
from daybook.functions.times import date_literal, days_between
from daybook.reports.sales import sold_items

_DAYS_PER_WEEK = 7


def forecast_demand(
    orders: DataFrame, items: DataFrame, start: Day, weeks: int = 8
) -> DataFrame:
    """Forecast each product's units for seven days from ``start``, using the preceding ``weeks``.

    Over whole weeks, least squares has a closed form: a weekday's forecast is its mean plus the
    shared weekly slope times the offset from the middle week. Both are sums to which days without
    sales contribute 0, so one aggregation fits every product without building a daily series.
    """
    if weeks < 2:
        raise ValueError("a trend needs at least two weeks")
    day_idx = days_between(
        date_literal(add_days(start, -weeks * _DAYS_PER_WEEK)), "order_date"
    )
    weekday = F.pmod(day_idx, F.lit(_DAYS_PER_WEEK))
    week_idx = F.floor(day_idx / _DAYS_PER_WEEK)
    # Double the offsets from the middle week so that all sums are exact integers.
    week_offset = 2 * week_idx - (weeks - 1)
    sum_of_squares = _DAYS_PER_WEEK * sum(
        (2 * week - (weeks - 1)) ** 2 for week in range(weeks)
    )
    weekday_units = [
        total(F.when(weekday == day, F.col("qty"))) for day in range(_DAYS_PER_WEEK)
    ]
    fitted = (
        sold_items(orders, items)
        .filter(
            day_idx.between(0, weeks * _DAYS_PER_WEEK - 1) & F.isnotnull("product_id")
        )
        .groupBy("product_id")
        .agg(
            F.array(*weekday_units).alias("weekday_units"),
            (total(week_offset * F.col("qty")) / sum_of_squares).alias("slope"),
        )
    )
    forecast = F.col("units") / weeks + F.col("slope") * (weeks + 1)
    return fitted.select(
        "*", F.posexplode("weekday_units").alias("weekday", "units")
    ).select(
        "product_id",
        F.date_add(date_literal(start), F.col("weekday")).alias("forecast_date"),
        F.round(F.greatest(forecast, F.lit(0.0)), 4).alias("forecast_units"),
    )
