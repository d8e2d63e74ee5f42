"""Forecast of the units that each product sells in the next two weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.canonical import order_lines

PERIOD_DAYS = 14
#: Periods that a forecast looks back on.
LOOK_BACK = 5
#: How much less a period counts than the one after it; the best of these is taken.
FADING = [k / 10 for k in range(10)]


def _periods(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Units per product in ``p0``, the period that ends with the last day, and in ``p1``, ``p2``, ... before it."""
    last_day = orders.agg(F.max(F.to_date("timestamp"))).first()[0]
    age = F.call_function("div", F.datediff(F.lit(last_day).cast("date"), F.to_date("timestamp")), F.lit(PERIOD_DAYS))
    units = order_lines(orders).where(F.col("product_id").isNotNull()).groupBy("product_id").agg(*[
        F.coalesce(F.sum(F.when(age == k, F.col("quantity"))), F.lit(0)).cast("double").alias(f"p{k}") for k in range(LOOK_BACK + 2)])
    return products.select("product_id").distinct().join(units, "product_id", "left").fillna(0.0)


def _smoothed(first: int, fading: float) -> Column:
    """The mean of ``p<first>`` and the periods before it, each counting less than the one after it."""
    weights = [(1 - fading) ** k for k in range(LOOK_BACK)]
    return sum((F.col(f"p{first + k}") * w for k, w in enumerate(weights)), F.lit(0.0)) / sum(weights)


def _learned(periods: DataFrame, last: int) -> Column:
    """A forecast of the period after ``p<last>``, with the fading that would have forecast ``p<last>`` best over all products."""
    errors = periods.agg(*[F.sum((_smoothed(last + 1, fading) - F.col(f"p{last}")) ** 2) for fading in FADING]).first()
    return _smoothed(last, min(zip(errors, FADING, strict=True), key=lambda x: (x[0] or 0.0, x[1]))[1])


def demand_forecast(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Units expected per product in the 14 days after the last order's day, and in the 14 days up to it.

    The second forecast, ``backtest_units``, is made the same way from earlier orders only,
    so it shows how good the first is. Products without sales are included.
    """
    periods = _periods(products, orders).persist()
    try:
        forecasts = [_learned(periods, last) for last in (0, 1)]
    finally:
        periods.unpersist()
    return periods.select("product_id", *[F.greatest(f, F.lit(0.0)).alias(n) for f, n in zip(forecasts, ("forecast_units", "backtest_units"), strict=True)])
