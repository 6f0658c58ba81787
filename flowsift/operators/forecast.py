"""Hourly traffic forecasts.

Each series is modeled as its mean plus three least-squares effects: a linear trend, hour-of-day
seasonality and a per-hour weekend adjustment. Each effect is shrunk by the fraction attributable
to noise, so an exact pattern is fully extrapolated while a sparse, noisy series reverts to its
mean.

The model uses window functions over one row per series and hour, so any number of series can be
fitted in parallel. Sums are evaluated in time order to keep floating-point results deterministic.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flowsift.functions import times
from flowsift.functions.addresses import is_present
from flowsift.functions.numbers import GB, floor_div
from flowsift.operators.summaries import flow_count
from flowsift.sources.scratch import materialize

_HOURS_PER_DAY = 24
_FORECAST_COLUMNS = ("forecast", "lower", "upper")


def forecast_series(
    history: DataFrame,
    hours: int,
    width: float,
    floor: float = 0.0,
    min_daily_hours: int = 36,
    min_weekly_hours: int = 7 * _HOURS_PER_DAY,
) -> DataFrame:
    """Forecast the `hours` after `last_hour`, with a prediction interval of coverage `width`.

    `history` has the columns `series`, `hour` (hours since the epoch), `value` and `last_hour`
    (the last observed hour). Missing hours after a series' first observation are filled with 0.
    The result has `series`, `hour`, `forecast`, `lower` and `upper`.

    The daily effect requires `min_daily_hours` of history and the weekend effect requires
    `min_weekly_hours`. Shorter series have too few repeats to separate seasonality from noise.
    """
    if hours < 1 or not 0 < width < 1:
        raise ValueError("hours must be at least 1, and width must lie between 0 and 1")
    value = F.col("value")
    window = _unbounded_window("series")
    effect_dof = {"trend": 1, "daily": _HOURS_PER_DAY - 1, "weekend": _HOURS_PER_DAY}

    def sum_squares(term: Column) -> Column:
        return F.sum(F.when(value.isNotNull(), term * term)).over(window)

    def shrinkage(effect: str) -> Column:
        noise_fraction = _safe_divide(
            effect_dof[effect] * F.col("noise"), f"{effect}_squares"
        )
        return F.greatest(1 - noise_fraction, F.lit(0.0))

    # Subtract one degree of freedom for each phase mean and one for the slope.
    residual_dof = (
        F.sum(F.when(value.isNotNull(), 1 - 1 / F.col("phase.count"))).over(window) - 1
    )
    residual = value - F.col("whole.mean") - sum(map(F.col, effect_dof))
    future = (
        _with_trend_and_seasonality(
            _fill_missing_hours(history, hours), min_daily_hours, min_weekly_hours
        )
        .withColumns(
            {
                "peak": F.max(value).over(window),
                "noise": sum_squares(residual)
                / F.greatest(F.round(residual_dof), F.lit(1)),
                **{
                    f"{effect}_squares": sum_squares(F.col(effect))
                    for effect in effect_dof
                },
            }
        )
        .filter(value.isNull())
    )
    fit = F.col("whole.mean") + sum(
        shrinkage(effect) * F.col(effect) for effect in effect_dof
    )

    # Variance of each estimated effect, as a multiple of the noise variance.
    effect_var = {
        "trend": _safe_divide(F.pow("lead", 2), "lead_squares"),
        "daily": F.expr("1 / clock.count - 1 / whole.count"),
        "weekend": F.expr("1 / phase.count - 1 / clock.count"),
    }
    fit_var = 1 / F.col("whole.count") + sum(
        shrinkage(e) ** 2 * effect_var[e] for e in effect_var
    )
    variance = F.col("noise") * (1 + fit_var)
    margin = NormalDist().inv_cdf((1 + width) / 2) * F.sqrt(variance)
    # Cap at twice the peak, since a steep trend fitted to a few points would grow without bound.
    forecast = F.greatest(F.least(fit, 2 * F.col("peak")), F.lit(floor))
    return future.select(
        "series",
        "hour",
        forecast.alias("forecast"),
        F.greatest(forecast - margin, F.lit(floor)).alias("lower"),
        (forecast + margin).alias("upper"),
    )


def forecast_pooled(history: DataFrame, hours: int) -> DataFrame:
    """Forecast many sparse series with shared seasonality, such as the routers in a network.

    A single series is too sparse to estimate a weekend effect, so weekday and weekend profiles are
    pooled across all series, smoothed over adjacent hours and scaled to each series. Outliers are
    first clipped to the series' upper Tukey fence. `history` has the same schema as in
    `forecast_series`. The result has `series`, `hour`, `forecast` and the series' unclipped `mean`.
    """
    value = F.col("value")
    window = _unbounded_window("series")
    q1, q3 = (
        F.percentile(F.nullifzero(value), quantile).over(window)
        for quantile in (0.25, 0.75)
    )
    clipped = F.when(value.isNotNull(), F.ceil(F.least(value, q3 + 1.5 * (q3 - q1))))
    timeline = materialize(
        _fill_missing_hours(history, hours).withColumns(
            {
                "usual": clipped,
                "clock": F.pmod("hour", F.lit(_HOURS_PER_DAY)),
                "weekend": _is_weekend(),
            }
        )
    )
    adjacent = F.array(
        *(F.pmod(F.col("clock") + i, F.lit(_HOURS_PER_DAY)) for i in (-1, 0, 1))
    )
    # An unobserved hour and day type falls back to that hour's mean, then to the overall mean.
    fallbacks = (
        F.avg("level").over(Window.partitionBy(*keys)) for keys in (["clock"], [])
    )
    seasonal_profile = (
        timeline.withColumn("clock", F.explode(adjacent))
        .groupBy("clock", "weekend")
        .agg(F.avg(F.col("usual").cast("decimal(24,4)")).alias("level"))
        .withColumn("level", F.coalesce("level", *fallbacks).cast("double"))
    )
    expected_total = F.sum(F.when(value.isNotNull(), F.col("level"))).over(window)
    forecast = F.col("level") * _safe_divide(
        F.sum("usual").over(window), expected_total
    )
    # The seasonal profile has at most 48 rows, so it is safe to broadcast.
    return (
        timeline.join(F.broadcast(seasonal_profile), ["clock", "weekend"])
        .withColumns({"forecast": forecast, "mean": F.avg(value).over(window)})
        .filter(value.isNull())
        .select("series", "hour", "forecast", "mean")
    )


def forecast_traffic(
    flows: DataFrame, hours: int = 12, width: float = 0.95, floor: float = 0.0
) -> DataFrame:
    """Forecast hourly flow count and gigabytes, with prediction intervals."""
    metrics = {
        "flow_count": flow_count(flows) * 1.0,
        "total_gb": F.sum("in_bytes") / GB,
    }
    history = (
        _with_hour_index(flows)
        .groupBy("hour")
        .agg(
            *(
                F.coalesce(metric, F.lit(0.0)).alias(name)
                for name, metric in metrics.items()
            )
        )
        .unpivot("hour", [*metrics], "series", "value")
    )
    return (
        forecast_series(_with_last_hour(history), hours, width, floor)
        .groupBy(_hour_start())
        .agg(
            *(
                F.max(F.when(F.col("series") == name, F.col(column))).alias(
                    f"{name}_{column}"
                )
                for name in metrics
                for column in _FORECAST_COLUMNS
            )
        )
        .orderBy("ds")
    )


def forecast_by_protocol(
    flows: DataFrame, hours: int = 12, width: float = 0.90, floor: float = 0.0
) -> DataFrame:
    """Forecast flow counts per protocol after the table's last hour, with prediction intervals."""
    history = _with_last_hour(_hourly_counts(flows, "protocol_name"))
    return forecast_series(history, hours, width, floor).select(
        F.col("series").alias("protocol_name"),
        _hour_start(),
        *(F.col(column).alias(f"flow_count_{column}") for column in _FORECAST_COLUMNS),
    )


def forecast_backtest(flows: DataFrame, hours: int = 12) -> DataFrame:
    """Hold out the last `hours` and return each router's `actual` and `forecast` flow counts.

    The `baseline` is the router's mean over the training period.
    """
    counts = _hourly_counts(flows.filter(is_present("agent_host")), "agent_host")
    training_data = (
        _with_last_hour(counts)
        .withColumn("last_hour", F.col("last_hour") - hours)
        .filter(F.col("hour") <= F.col("last_hour"))
    )
    return (
        forecast_pooled(training_data, hours)
        .join(counts, ["series", "hour"], "left")
        .select(
            F.col("series").alias("agent_host"),
            _hour_start(),
            F.coalesce("value", F.lit(0)).alias("actual"),
            F.col("mean").alias("baseline"),
            "forecast",
        )
    )


def backtest_errors(backtest: DataFrame) -> DataFrame:
    """Return a single row with the mean absolute error of the forecast and of the baseline."""
    return backtest.agg(
        F.count("*").alias("router_hours"),
        *(
            F.avg(F.abs(F.col(prediction_col) - F.col("actual"))).alias(
                f"{prediction_col}_mae"
            )
            for prediction_col in ("forecast", "baseline")
        ),
    )


def _with_hour_index(flows: DataFrame) -> DataFrame:
    timestamped = flows.filter(F.col("ingestion_time").isNotNull())
    return timestamped.withColumn(
        "hour", times.bucket_index("ingestion_time", times.HOUR)
    )


def _hourly_counts(flows: DataFrame, series_col: str) -> DataFrame:
    grouped = _with_hour_index(flows).groupBy(F.col(series_col).alias("series"), "hour")
    return grouped.agg(flow_count(flows).alias("value"))


def _with_last_hour(history: DataFrame) -> DataFrame:
    # Including `value` in the struct lets Spark reuse the shuffle that produces `history`.
    last_hour = history.agg(F.max(F.struct("hour", "value"))["hour"])
    return history.withColumn("last_hour", last_hour.scalar())


def _fill_missing_hours(history: DataFrame, hours: int) -> DataFrame:
    """Fill each series' missing hours with 0 and append the forecast hours with null values."""
    next_observed = F.lead("hour").over(Window.partitionBy("series").orderBy("hour"))
    filled = F.col("filled")
    value = F.when(filled == F.col("hour"), F.col("value")).when(
        filled <= F.col("last_hour"), 0
    )
    return (
        history.withColumn(
            "until", F.coalesce(next_observed - 1, F.col("last_hour") + hours)
        )
        .withColumn("filled", F.explode(F.sequence("hour", "until")))
        .select("series", filled.alias("hour"), value.cast("double").alias("value"))
    )


def _with_trend_and_seasonality(
    df: DataFrame, min_daily_hours: int, min_weekly_hours: int
) -> DataFrame:
    """Add the `trend`, `daily` and `weekend` effects, fitted on rows with a non-null value.

    Also adds summary statistics for three nested groups: `whole` (the entire series), `clock`
    (same hour of day) and `phase` (same hour of day and same day type, weekday or weekend).
    """
    hour = F.col("hour")
    value = F.col("value")
    window = _unbounded_window("series")

    def summarize(group_window: WindowSpec) -> Column:
        return F.struct(
            F.count(value).over(group_window).alias("count"),
            F.avg(value).over(group_window).alias("mean"),
            F.avg(F.when(value.isNotNull(), hour)).over(group_window).alias("middle"),
        )

    def estimate_effect(group: str, parent: str) -> Column:
        """Return the detrended difference between a group's mean and its parent group's mean."""
        hour_offset = F.col(f"{group}.middle") - F.col(f"{parent}.middle")
        return (
            F.col(f"{group}.mean")
            - F.col(f"{parent}.mean")
            - F.col("slope") * hour_offset
        )

    observed_hours = F.col("whole.count")
    centered_hour = F.col("lead")
    seasonal_keys = {
        "of_day": F.when(
            observed_hours >= min_daily_hours, F.pmod(hour, F.lit(_HOURS_PER_DAY))
        ),
        "is_weekend": (observed_hours >= min_weekly_hours) & _is_weekend(),
    }
    # Center within each phase so that seasonality does not bias the slope.
    ss_xx = F.sum(F.when(value.isNotNull(), centered_hour * centered_hour)).over(window)
    ss_xy = F.sum(centered_hour * (value - F.col("phase.mean"))).over(window)
    return (
        df.withColumn("whole", summarize(window))
        .withColumns(seasonal_keys)
        .withColumn("clock", summarize(_unbounded_window("series", "of_day")))
        .withColumn("phase", summarize(_unbounded_window("series", *seasonal_keys)))
        .withColumn("lead", hour - F.col("phase.middle"))
        .withColumns({"lead_squares": ss_xx, "slope": _safe_divide(ss_xy, ss_xx)})
        .withColumns(
            {
                "trend": F.col("slope") * (hour - F.col("whole.middle")),
                "daily": estimate_effect("clock", "whole"),
                "weekend": estimate_effect("phase", "clock"),
            }
        )
    )


def _is_weekend() -> Column:
    # The Unix epoch falls on a Thursday, which is day 3 when Monday is day 0.
    return F.pmod(floor_div(F.col("hour"), _HOURS_PER_DAY) + 3, F.lit(7)) >= 5


def _unbounded_window(*keys: str) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy("hour")
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _safe_divide(numerator: Column, denominator: Column | str) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def _hour_start() -> Column:
    return times.bucket_start(F.col("hour"), times.HOUR).alias("ds")
