"""28-day demand forecasts per product, using exponential smoothing tuned by backtesting.

Most products have intermittent demand, where the forecast that minimises absolute error is below
the mean. The forecast is therefore `scale * level - deduction`, clipped at 0, with `scale` and
`deduction` tuned jointly with the smoothing decay.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import total
from tallyhouse.layers.gold import load_fact
from tallyhouse.learning.history import add_age_in_days
from tallyhouse.storage.scratch import materialise

PERIOD_DAYS = 28
# Periods count back from the test period (0). Tune on the previous one and the one a year earlier.
BACKTEST_PERIODS = (1, 13)
DECAYS = (0.7, 0.85, 0.95)
SCALES = (0.6, 0.8, 1.0, 1.2, 1.4)
DEDUCTIONS = (0.0, 1.0, 2.0, 4.0)
DEFAULT_PARAMS = (0.85, 1.0, 0.0)


def _quantity_outlier_threshold(sales_df: DataFrame, num_stddevs: float) -> int | None:
    """Return the quantity `num_stddevs` standard deviations above the mean on a log scale."""
    log_quantity = F.log("quantity")
    threshold = F.ceil(
        F.exp(F.avg(log_quantity) + num_stddevs * F.stddev_pop(log_quantity))
    )
    return sales_df.agg(threshold).first()[0]


def _level_and_actual_units(target_period: int, decay: float) -> Column:
    """Aggregate a product's smoothed level before `target_period` and its actual units in it."""
    period = F.col("period")
    weighted_units = total(
        F.col("ordinary_units") * F.pow(decay, period - target_period - 1),
        period > target_period,
    )
    periods_on_sale = F.max(period) - target_period
    total_weight = (1 - F.pow(decay, periods_on_sale)) / (1 - decay)
    level = F.when(periods_on_sale > 0, weighted_units / total_weight)
    return F.struct(
        F.lit(target_period).alias("target"),
        F.lit(decay).alias("decay"),
        level.alias("level"),
        total("units", period == target_period).alias("actual_units"),
        total("units", period == target_period + 1).alias("previous_units"),
    )


def _forecast(scale: Column | float, deduction: Column | float) -> Column:
    return F.greatest(F.col("level") * scale - deduction, F.lit(0.0))


def _tune_params(backtests_df: DataFrame) -> tuple[float, float, float]:
    """Grid-search for the decay, scale and deduction that minimise total absolute error."""
    param_columns = ["decay", "scale", "deduction"]
    error = F.abs(_forecast(F.col("scale"), F.col("deduction")) - F.col("actual_units"))
    best_row = (
        backtests_df.withColumn("scale", F.explode(F.lit(list(SCALES))))
        .withColumn("deduction", F.explode(F.lit(list(DEDUCTIONS))))
        .groupBy(param_columns)
        .agg(F.round(F.sum(error), 3).alias("error"))
        .orderBy("error", *param_columns)
        .first()
    )
    return best_row[:3] if best_row else DEFAULT_PARAMS


def forecast_demand(fact_df: DataFrame, outlier_stddevs: float = 3) -> DataFrame:
    """Forecast the last period per previously sold product, with actual and prior-period units.

    Bulk orders are poor predictors of future demand, so the model caps each line's quantity at
    `outlier_stddevs` standard deviations above the mean on a log scale.
    """
    sales_df = (
        add_age_in_days(fact_df.select("stock_code", "date_id", "quantity"))
        .filter(F.col("quantity") > 0)
        .withColumn("period", F.floor(F.col("age") / PERIOD_DAYS))
    )
    quantity_cap = _quantity_outlier_threshold(
        sales_df.filter(F.col("period") > 0), outlier_stddevs
    )
    level_exprs = [
        _level_and_actual_units(*params)
        for params in product((0, *BACKTEST_PERIODS), DECAYS)
    ]
    levels_df = materialise(
        sales_df.groupBy("stock_code", "period")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(F.least("quantity", F.lit(quantity_cap))).alias("ordinary_units"),
        )
        .groupBy("stock_code")
        .agg(F.array(*level_exprs).alias("cases"))
        .select("stock_code", F.inline("cases"))
        .filter(F.isnotnull("level"))
    )
    decay, scale, deduction = _tune_params(levels_df.filter(F.col("target") > 0))
    return levels_df.filter((F.col("target") == 0) & (F.col("decay") == decay)).select(
        "stock_code",
        "actual_units",
        "previous_units",
        _forecast(scale, deduction).alias("forecast_units"),
    )


def learned_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product's demand for the last 28 days from earlier sales, alongside actuals."""
    return forecast_demand(load_fact(spark, data_dir))
