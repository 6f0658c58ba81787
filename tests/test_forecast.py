import math
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from flowsift.operators import forecast
from flowsift.plans.studies import backtest_forecasts
from flowsift.queries.snapshot import read_flows
from tests.builders import (
    BASE_TIME,
    time_at,
    collect_dicts,
    make_flow,
    read_snapshot_rows,
    collect_sorted_tuples,
)

FIRST_HOUR = int(BASE_TIME.timestamp()) // 3600
HISTORY_HOURS = 240

EXACT_SERIES = {
    "constant": lambda hour: 7,
    "rising": lambda hour: 5 + 2 * hour,
    "falling to the floor": lambda hour: max(0, 245 - hour),
    "daily wave": lambda hour: 50 + 40 * math.sin(hour * math.tau / 24),
    "one burst a day": lambda hour: 30 * (hour % 24 == 5),
    "quiet weekends": lambda hour: 10 if time_at(hours=hour).weekday() >= 5 else 100,
}


def predict(spark, series: dict, width=0.9):
    """Return forecasts by series name, fitted on ten days of history with zero-valued hours omitted."""
    last_hour = FIRST_HOUR + HISTORY_HOURS - 1
    rows = [
        {
            "series": name,
            "hour": FIRST_HOUR + hour,
            "value": float(value),
            "last_hour": last_hour,
        }
        for name, values in series.items()
        for hour, value in enumerate(values[:HISTORY_HOURS])
        if value
    ]
    history = spark.createDataFrame(pa.Table.from_pylist(rows))
    result = collect_dicts(forecast.forecast_series(history, 12, width).orderBy("hour"))
    return {name: [row for row in result if row["series"] == name] for name in series}


def test_noise_free_series_are_extrapolated_exactly(spark):
    series = {
        name: list(map(value_fn, range(HISTORY_HOURS + 12)))
        for name, value_fn in EXACT_SERIES.items()
    }
    for name, rows in predict(spark, series).items():
        for column in ("lower", "forecast", "upper"):
            assert [row[column] for row in rows] == pytest.approx(
                series[name][HISTORY_HOURS:], abs=1e-6
            )


def test_prediction_intervals_have_nominal_coverage(spark):
    noise = np.random.default_rng(5).normal(0, 10, (100, HISTORY_HOURS + 12))
    series = {
        f"s{n}": 200 + np.arange(HISTORY_HOURS + 12) % 24 + row
        for n, row in enumerate(noise)
    }
    within_interval = [
        row["lower"] <= actual <= row["upper"]
        for name, rows in predict(spark, series, width=0.9).items()
        for row, actual in zip(rows, series[name][HISTORY_HOURS:])
    ]
    assert 0.87 < np.mean(within_interval) < 0.93


def test_forecast_does_not_overfit_noise(spark):
    noise = np.random.default_rng(6).normal(100, 10, (30, HISTORY_HOURS))
    forecasts = predict(spark, {f"s{n}": row for n, row in enumerate(noise)})
    assert np.std([row["forecast"] for rows in forecasts.values() for row in rows]) < 2


@pytest.mark.parametrize("days", [2, 3, 8, 11, 12])
def test_backtest_beats_baseline_on_noisy_daily_seasonality(make, days):
    daily_cycle = 20 + 12 * np.sin(np.arange(24 * days) / 24 * math.tau)
    counts = np.random.default_rng(days).poisson(daily_cycle)
    flows = make.flows(
        make_flow(ingestion_time=time_at(hours=hour))
        for hour, n in enumerate(counts)
        for _ in range(n)
    )
    (errors,) = collect_dicts(
        forecast.backtest_errors(forecast.forecast_backtest(flows))
    )
    assert errors["forecast_mae"] < errors["baseline_mae"]


def test_short_series_use_global_horizon_and_have_bounded_forecasts(make):
    counts = {("tcp", 0): 1, (None, 3): 1, (None, 4): 9, ("", 4): 2}
    flows = make.flows(
        make_flow(protocol_name=name, ingestion_time=time_at(hours=hour))
        for (name, hour), count in counts.items()
        for _ in range(count)
    )
    rows = collect_sorted_tuples(forecast.forecast_by_protocol(flows))
    assert [row[:2] for row in rows] == [
        (name, time_at(hours=hour))
        for name in (None, "", "tcp")
        for hour in range(5, 17)
    ]
    assert all(
        0 <= lower <= value <= min(upper, 18) for *_, value, lower, upper in rows
    )
    assert {row[2] for row in rows if row[0] == ""} == {2.0}


def test_traffic_forecast_predicts_flow_count_and_gigabytes(make):
    hourly_flows = [
        make_flow(ingestion_time=time_at(hours=h), in_bytes=size)
        for h in range(3)
        for size in (2**29, None)
    ]
    rows = collect_sorted_tuples(
        forecast.forecast_traffic(
            make.flows([*hourly_flows, make_flow(ingestion_time=None)])
        )
    )
    assert rows == [
        (time_at(hours=hour), 2.0, 2.0, 2.0, 0.5, 0.5, 0.5) for hour in range(3, 15)
    ]


def test_forecasts_are_independent_of_input_partitioning(spark, data_dir):
    flows = read_flows(spark, data_dir)
    rows = collect_sorted_tuples(forecast.forecast_traffic(flows))
    assert rows == collect_sorted_tuples(
        forecast.forecast_traffic(flows.repartition(7))
    )
    assert all(math.isfinite(value) and value >= 0 for row in rows for value in row[1:])


def test_backtest_beats_baseline_on_realistic_traffic(spark, sample_dir, warehouse):
    results = backtest_forecasts(warehouse, read_flows(spark, sample_dir))
    (errors,) = collect_dicts(results["errors"])
    assert errors["forecast_mae"] < 0.9 * errors["baseline_mae"]

    counts = Counter(
        (row["agent_host"], int(row["ingestion_time"].timestamp()) // 3600)
        for row in read_snapshot_rows(sample_dir, "netflow_v9")
        if row["agent_host"] and row["ingestion_time"]
    )
    cutoff = max(hour for _, hour in counts) - 12
    for router, start, actual, baseline, _ in collect_sorted_tuples(results["hours"]):
        train_counts = {
            hour: n
            for (name, hour), n in counts.items()
            if name == router and hour <= cutoff
        }
        assert actual == counts[router, int(start.timestamp()) // 3600]
        assert baseline == pytest.approx(
            sum(train_counts.values()) / (cutoff - min(train_counts) + 1)
        )


@pytest.mark.parametrize(
    "days", range(10, 14), ids=["Friday", "Saturday", "Sunday", "Monday"]
)
def test_backtest_beats_baseline_regardless_of_end_day(spark, sample_dir, days):
    flows = read_flows(spark, str(Path(sample_dir).with_name("sf0.1")))
    result = forecast.forecast_backtest(
        flows.filter(flows.ingestion_time < time_at(days=days))
    )
    (errors,) = collect_dicts(forecast.backtest_errors(result))
    assert errors["forecast_mae"] < errors["baseline_mae"]


def test_backtest_does_not_leak_holdout_data(make):
    steady_flows = [make_flow(ingestion_time=time_at(hours=hour)) for hour in range(72)]
    holdout_flows = [make_flow(ingestion_time=time_at(hours=60))] * 500
    holdout_flows.append(make_flow(agent_host="new", ingestion_time=time_at(hours=70)))
    result = forecast.forecast_backtest(make.flows(steady_flows + holdout_flows))
    assert set(collect_sorted_tuples(result, "agent_host", "actual", "forecast")) == {
        ("10.9.9.9", 1, 1.0),
        ("10.9.9.9", 501, 1.0),
    }
