"""Jobs that fit a model or build a summary, save it, and compute results from the saved copy."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.models import host_baseline, peer_groups, risk_classifier
from flowsift.operators import forecast, sketches
from flowsift.sources.tables import Warehouse


def train_risk_classifier(
    warehouse: Warehouse, flows: DataFrame, labels: DataFrame, test_from: datetime
) -> dict[str, DataFrame]:
    """Train on labels assigned before `test_from` and predict a label for every conversation.

    Returns the `predictions` and an `evaluation` on the later labels. The evaluation is also saved.
    """
    features = risk_classifier.conversation_features(flows)
    examples = warehouse.rebuild(
        "conversation_features",
        risk_classifier.with_labels_and_split(features, labels, test_from),
    )
    model = _save_and_reload_model(
        risk_classifier.fit(examples), warehouse.folder("models", "risk_classifier")
    )
    predictions = risk_classifier.predict(examples, model)
    evaluation = warehouse.rebuild(
        "risk_classifier_recall", risk_classifier.evaluate(predictions)
    )
    return {"predictions": predictions, "evaluation": evaluation}


def cluster_hosts(
    warehouse: Warehouse, flows: DataFrame, num_clusters: int = 6
) -> DataFrame:
    """Cluster internal hosts into peer groups, saving the scaler and centroids for new hosts."""
    profiles = warehouse.rebuild(
        "host_profiles", peer_groups.build_host_profiles(flows)
    )
    model = _save_and_reload_model(
        peer_groups.fit(profiles, num_clusters),
        warehouse.folder("models", "peer_groups"),
    )
    return peer_groups.assign_clusters(profiles, model)


def score_host_days(
    warehouse: Warehouse, flows: DataFrame, first_scored_day: date
) -> DataFrame:
    """Fit and save a baseline on the days before `first_scored_day`; score the remaining days."""
    is_training = F.col("ingestion_time") < datetime.combine(
        first_scored_day, time(), UTC
    )
    model = host_baseline.fit(
        host_baseline.aggregate_daily_host_metrics(flows.filter(is_training))
    )
    saved_model = warehouse.rebuild("host_baseline", model)
    return host_baseline.score(
        host_baseline.aggregate_daily_host_metrics(flows.filter(~is_training)),
        saved_model,
    )


def backtest_forecasts(
    warehouse: Warehouse, flows: DataFrame, holdout_hours: int = 12
) -> dict[str, DataFrame]:
    """Write and return each router's holdout `hours` and the mean absolute `errors`."""
    holdout = warehouse.rebuild(
        "forecast_backtest", forecast.forecast_backtest(flows, holdout_hours)
    )
    errors = warehouse.rebuild("forecast_errors", forecast.backtest_errors(holdout))
    return {"hours": holdout, "errors": errors}


def sketch_hosts(warehouse: Warehouse, flows: DataFrame) -> DataFrame:
    """Write hourly sketches and estimate distinct hosts per day from the saved sketches only."""
    hourly_sketches = warehouse.rebuild(
        "hourly_host_sketches", sketches.build_hourly_host_sketches(flows)
    )
    return sketches.approx_distinct_hosts(hourly_sketches)


def sample_traffic(
    warehouse: Warehouse, flows: DataFrame, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Write a random sample of flows and compare estimated with actual traffic per router."""
    sample = warehouse.rebuild(
        "netflow_sample", sketches.sample_flows(flows, one_in, seed)
    )
    return sketches.sampled_traffic_estimate(flows, sample, one_in)


def _save_and_reload_model(
    model: PipelineModel | None, path: str
) -> PipelineModel | None:
    if model is None:
        return None
    model.write().overwrite().save(path)
    return PipelineModel.load(path)
