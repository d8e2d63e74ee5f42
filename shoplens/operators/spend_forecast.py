"""Forecast of what each buyer spends in the next thirty days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIOD_US = 720 * 3_600_000_000
#: Periods that a forecast looks back on.
LOOK_BACK = 3
#: Orders that the average of all buyers is worth against a buyer's own; the best of these is taken.
PRIOR_ORDERS = [1, 2, 4, 8, 16, 32, 64]


def _periods(orders: DataFrame) -> DataFrame:
    """Per buyer the spend ``s`` and orders ``n`` of the last periods, 0 being the latest, and ``before``, the orders older than that one."""
    end = orders.agg(F.max("timestamp")).first()[0]
    age = F.call_function("div", F.timestamp_diff("MICROSECOND", F.col("timestamp"), F.lit(end).cast("timestamp_ntz")), F.lit(PERIOD_US))
    kept = range(LOOK_BACK + 2)
    return orders.withColumn("age", age).groupBy("user_id").agg(
        *[F.coalesce(F.sum(F.when(F.col("age") == k, F.col("total"))), F.lit(0)).cast("double").alias(f"s{k}") for k in kept],
        *[F.count_if(F.col("age") == k).alias(f"n{k}") for k in kept], F.count_if(F.col("age") > 0).alias("before"))


def _learned(buyers: DataFrame, first: int) -> Column:
    """A forecast from the periods ``first`` and before.

    It lies between the buyer's own average and that of all buyers, nearer to the
    own one the more orders it rests on. How many orders the common average is worth is
    what would have forecast period ``first`` best.
    """
    totals = buyers.agg(*[F.sum(f"n{k}").alias(f"n{k}") for k in range(LOOK_BACK + 2)]).first()

    def forecasts(first: int) -> list[Column]:
        known = range(first, min(first + LOOK_BACK, LOOK_BACK + 2))
        covered = sum(2 * (totals[f"n{k}"] or 0) > (totals[f"n{first}"] or 0) for k in known) or 1  # the oldest may hold stragglers only
        mean = sum((F.col(f"s{k}") for k in known), F.lit(0.0)) / covered
        count = sum((F.col(f"n{k}") for k in known), F.lit(0))
        common = buyers.agg(F.avg(F.when(count > 0, mean))).first()[0] or 0.0
        return [(count * mean + prior * common) / (count + prior) for prior in PRIOR_ORDERS]

    errors = buyers.agg(*[F.sum((f - F.col(f"s{first}")) ** 2) for f in forecasts(first + 1)]).first()
    best = min(range(len(PRIOR_ORDERS)), key=lambda i: errors[i] or 0.0)
    return F.greatest(forecasts(first)[best], F.lit(0.0))


def customer_value_forecast(orders: DataFrame) -> DataFrame:
    """Spend expected from every buyer in the 30 days after the latest order, and in the 30 days up to it.

    The second forecast, ``backtest_spend``, is made the same way from earlier orders only,
    so it shows how good the first is; it is null for buyers without earlier orders.
    """
    buyers = _periods(orders.where("user_id is not null").select("user_id", "timestamp", "total")).persist()
    try:
        ahead, back = _learned(buyers, 0), _learned(buyers, 1)
    finally:
        buyers.unpersist()
    return buyers.select("user_id", ahead.alias("forecast_spend"), F.when(F.col("before") > 0, back).alias("backtest_spend"))
