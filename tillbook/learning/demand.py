"""Forecast monthly units per product, three months ahead.

Most products have sales too sparse to estimate their own trend or seasonality, so the forecast is top-down:

    total market sale lines  x  product share  x  product seasonal factor  x  product units per line

Line counts are forecast rather than units because they are far less sensitive to bulk orders. All terms are derived
from per-product sums. Months are indexed by *age*: 1 is the last training month and 0 is the first forecast month.

The method is selected by backtesting. Every combination of adjustments, plus two naive forecasts, is evaluated on
earlier months, and the one with the lowest absolute error is used.
"""

from collections import Counter
from collections.abc import Mapping
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.measures import total
from tillbook.functions.scalars import (
    default_if_null,
    month_index,
    month_start,
    safe_ratio,
)
from tillbook.learning.evaluation import Evaluation
from tillbook.operators.joins import union_all
from tillbook.plans import models
from tillbook.storage.workspace import checkpoint

HORIZON_MONTHS = 3
MONTHS_PER_YEAR = 12

# Exponential decay factor: the weight of each month relative to the following month.
DECAY = 0.85
# A product is treated as discontinued once its expected line count since its last sale exceeds this threshold.
MISSED_LINES = 5
# Shrinkage prior: at about this many lines per season, product and market seasonality carry equal weight.
SEASON_PRIOR_LINES = 100
# Mean units per line are capped at this multiple of the geometric mean, which is robust to bulk orders.
BULK_FACTOR = 3
# The median minimises absolute error, and for count data it is about this many lines below the mean.
MEDIAN_OFFSET_LINES = 0.5

# Backtest origins, in months before the first forecast month.
BACK_TEST_SHIFTS = (1, 3, 6, 12)

_FORECAST_AGES = range(0, -HORIZON_MONTHS, -1)

# Top-down forecast options, each mapping a name to a SQL expression over the ``_build_forecast_terms`` columns.
_OUTLOOKS = {
    "level market": "level_market",
    "seasonal market": "seasonal_market * season",
}
_SHARES = {
    "all products": "share",
    "silent products dropped": "IF(still_sold, share, 0)",
}
_OFFSETS = {"mean": 0, "median": MEDIAN_OFFSET_LINES}
_UNITS = {
    "all orders": "mean_units",
    "bulk orders capped": f"least(mean_units, {BULK_FACTOR} * typical_units)",
}

# Ordered simplest first, so the simplest method is selected on a tie or when there is no backtest data.
METHODS = {"last month": "last_units", "last quarter": "quarter_units"} | {
    f"{outlook}, {share}, {offset}, {units}": (
        f"greatest({_OUTLOOKS[outlook]} * {_SHARES[share]} - {_OFFSETS[offset]}, 0) * {_UNITS[units]}"
    )
    for outlook, share, offset, units in product(_OUTLOOKS, _SHARES, _OFFSETS, _UNITS)
}


class _MarketHistory:
    """Monthly sale line counts across all products, indexed by age."""

    def __init__(self, lines_by_age: Mapping[int, int], shift: int):
        self._lines = Counter(
            {age - shift: lines for age, lines in lines_by_age.items() if age > shift}
        )
        self._oldest = max(self._lines, default=1)

    def lines(self, ages) -> int:
        return sum(self._lines[age] for age in ages)

    def lines_since(self, age: Column, decay: float = 1.0) -> Column:
        """Sum the line counts for ages 1 through ``age``, weighting each month by ``decay`` raised to its age."""
        weighted_lines = (
            self._lines[month] * decay**month
            for month in range(max(self._oldest, MONTHS_PER_YEAR) + 1)
        )
        return F.lit(list(accumulate(weighted_lines)))[age]

    def level(self) -> float:
        """Return the mean monthly line count over the last quarter."""
        return self.lines(self._quarter()) / len(self._quarter())

    def _quarter(self) -> range:
        return range(1, min(HORIZON_MONTHS, self._oldest) + 1)

    def outlook(self, age: int) -> float:
        """Scale the prior-year month by last quarter's year-over-year growth, or use ``level`` if it has no sales."""
        if not self._lines[age + MONTHS_PER_YEAR]:
            return self.level()
        comparable_months = [
            month for month in self._quarter() if self._lines[month + MONTHS_PER_YEAR]
        ]
        growth = (
            self.lines(comparable_months)
            / self.lines(month + MONTHS_PER_YEAR for month in comparable_months)
            if comparable_months
            else 1.0
        )
        return self._lines[age + MONTHS_PER_YEAR] * growth


def _product_sums(monthly_sales: DataFrame) -> DataFrame:
    age = F.col("age")
    is_training = age > 0
    weighted_lines = F.col("lines") * F.pow(DECAY, age)
    return (
        monthly_sales.groupBy("stock_code", "first_forecast_month")
        .agg(
            F.max("age").alias("first_age"),
            F.min(F.when(is_training, age)).alias("last_age"),
            total("lines", is_training).alias("lines"),
            total("units", is_training).alias("units"),
            total("log_units", is_training).alias("log_units"),
            total(weighted_lines, is_training).alias("weighted_lines"),
            total(weighted_lines, age > MONTHS_PER_YEAR).alias(
                "year_ago_weighted_lines"
            ),
            total(
                "lines",
                age.between(MONTHS_PER_YEAR - HORIZON_MONTHS + 1, MONTHS_PER_YEAR),
            ).alias("year_ago_season_lines"),
            total("units", age == 1).alias("last_units"),
            total("units", age.between(1, HORIZON_MONTHS)).alias("recent_units"),
            F.array(
                *(
                    total("units", age == forecast_age)
                    for forecast_age in _FORECAST_AGES
                )
            ).alias("actuals"),
        )
        .filter(F.col("first_age") > 0)
    )


def _build_forecast_terms(
    monthly_sales: DataFrame, lines_by_age: Mapping[int, int], shift: int
) -> DataFrame:
    """Compute the forecast inputs per product and forecast month, as of ``shift`` months earlier."""
    market = _MarketHistory(lines_by_age, shift)
    market_lines_since_launch = market.lines_since(F.col("first_age"), DECAY)
    inactive_months = F.col("last_age") - 1
    share_while_active = safe_ratio(
        "weighted_lines",
        market_lines_since_launch - market.lines_since(inactive_months, DECAY),
    )
    prior_year_share = safe_ratio(
        "year_ago_weighted_lines",
        market_lines_since_launch - market.lines_since(F.lit(MONTHS_PER_YEAR), DECAY),
    )
    prior_year_expected_lines = prior_year_share * market.lines(
        age + MONTHS_PER_YEAR for age in _FORECAST_AGES
    )
    seasonal_factor = (F.col("year_ago_season_lines") + SEASON_PRIOR_LINES) / (
        prior_year_expected_lines + SEASON_PRIOR_LINES
    )

    product_totals = _product_sums(
        monthly_sales.withColumn("age", F.col("age") - shift)
    )
    return product_totals.select(
        "*", F.posexplode("actuals").alias("ahead", "actual_units")
    ).select(
        "stock_code",
        F.add_months("first_forecast_month", F.col("ahead") - shift).alias(
            "forecast_month"
        ),
        "actual_units",
        "ahead",
        "last_units",
        (F.col("recent_units") / F.least("first_age", F.lit(HORIZON_MONTHS))).alias(
            "quarter_units"
        ),
        F.lit(market.level()).alias("level_market"),
        F.lit([market.outlook(age) for age in _FORECAST_AGES])[F.col("ahead")].alias(
            "seasonal_market"
        ),
        default_if_null(
            F.when(F.col("first_age") > MONTHS_PER_YEAR, seasonal_factor), 1.0
        ).alias("season"),
        safe_ratio("weighted_lines", market_lines_since_launch).alias("share"),
        (
            share_while_active * market.lines_since(inactive_months) <= MISSED_LINES
        ).alias("still_sold"),
        (F.col("units") / F.col("lines")).alias("mean_units"),
        F.exp(F.col("log_units") / F.col("lines")).alias("typical_units"),
    )


def _absolute_error(forecast: str) -> Column:
    return F.expr(f"coalesce(sum(abs(actual_units - ({forecast}))), 0)")


def _select_best_method(
    monthly_sales: DataFrame, lines_by_age: Mapping[int, int]
) -> str:
    """Return the method with the lowest backtest error, excluding the holdout months."""
    backtests = union_all(
        _build_forecast_terms(monthly_sales, lines_by_age, shift).filter(
            F.col("ahead") < shift
        )
        for shift in BACK_TEST_SHIFTS
    )
    errors = dict(
        zip(
            METHODS,
            backtests.agg(*map(_absolute_error, METHODS.values())).first(),
            strict=True,
        )
    )
    return min(METHODS, key=lambda method: round(errors[method], 3))


def product_demand_forecast(transactions: DataFrame) -> Evaluation:
    """Forecast the last three months of data from earlier months. The baseline repeats the last training month."""
    first_forecast_month = F.add_months(
        month_start(models.latest_date(transactions)), 1 - HORIZON_MONTHS
    )
    monthly_sales = checkpoint(
        models.filter_sales(transactions)
        .groupBy("stock_code", "transaction_month")
        .agg(
            F.count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum(F.log("quantity")).alias("log_units"),
        )
        .withColumn("first_forecast_month", first_forecast_month)
        .withColumn(
            "age",
            month_index("first_forecast_month") - month_index("transaction_month"),
        )
    )
    lines_by_age = dict(monthly_sales.groupBy("age").agg(F.sum("lines")).collect())
    method = _select_best_method(monthly_sales, lines_by_age)
    forecast = F.expr(METHODS[method]).cast("double").alias("forecast_units")
    columns = ["stock_code", "forecast_month", "actual_units", forecast, "last_units"]
    forecasts = checkpoint(
        _build_forecast_terms(monthly_sales, lines_by_age, shift=0).select(*columns)
    )
    metrics = forecasts.agg(
        F.lit(method).alias("method"),
        total("actual_units").alias("actual_units"),
        _absolute_error("forecast_units").alias("absolute_error"),
        _absolute_error("last_units").alias("baseline_absolute_error"),
    )
    return Evaluation(forecasts.drop("last_units"), metrics)
