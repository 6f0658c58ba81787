from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from flowsift.models import peer_groups, risk_classifier
from flowsift.plans import studies
from flowsift.queries import estimates
from flowsift.queries.snapshot import read_flows
from flowsift.schemas import CONVERSATION_KEY
from flowsift.sources.tables import read_table
from tests.builders import (
    time_at,
    collect_dicts,
    make_flow,
    is_internal,
    collect_as_map,
    read_snapshot_rows,
    collect_sorted_tuples,
)

TEST_SPLIT_START = time_at(days=10)


def read_internal_flows(data_dir):
    return [
        row
        for row in read_snapshot_rows(data_dir, "netflow_v9")
        if is_internal(row["src_ip"])
    ]


def summarize_activity(flows):
    """Return the flow count, sum of positive bytes, and distinct peer and port counts."""
    peers, ports = (
        {row[name] for row in flows} - {None} for name in ("dst_ip", "dst_port")
    )
    return (
        len(flows),
        sum(max(row["in_bytes"] or 0, 0) for row in flows),
        len(peers),
        len(ports),
    )


def read_flows_and_labels(spark, data_dir):
    return read_flows(spark, data_dir), read_table(
        spark, data_dir, "conversation_labels"
    )


def build_labeled_examples(flows, labels):
    conversations = risk_classifier.conversation_features(flows)
    return risk_classifier.with_labels_and_split(
        conversations, labels, TEST_SPLIT_START
    )


def test_classifier_beats_majority_class_baseline_on_test_split(
    spark, sample_dir, warehouse
):
    flows, labels = read_flows_and_labels(spark, sample_dir)
    results = studies.train_risk_classifier(warehouse, flows, labels, TEST_SPLIT_START)

    rows = collect_dicts(results["predictions"])
    train_label_counts = Counter(
        row["risk_label"] for row in rows if row["split"] == "train"
    )
    test_rows = [row for row in rows if row["split"] == "test"]
    accuracy = np.mean(
        [row["predicted_label"] == row["risk_label"] for row in test_rows]
    )
    baseline_accuracy = np.mean(
        [
            row["risk_label"] == train_label_counts.most_common()[0][0]
            for row in test_rows
        ]
    )
    assert accuracy >= baseline_accuracy + 0.1
    assert all(
        row["predicted_label"] in train_label_counts and 0 <= row["confidence"] <= 1
        for row in rows
    )
    recall = collect_as_map(results["evaluation"], "risk_label", "recall")
    assert recall.pop("all") == pytest.approx(accuracy)
    assert set(recall) == {row["risk_label"] for row in test_rows}


def test_each_conversation_gets_latest_non_null_label(spark, data_dir):
    def get_conversation_key(row):
        return tuple(row[name] for name in CONVERSATION_KEY)

    conversation_keys = map(
        get_conversation_key, read_snapshot_rows(data_dir, "netflow_v9")
    )
    expected = {
        key: (None, "unlabeled") for key in conversation_keys if None not in key
    }
    label_rows = read_snapshot_rows(data_dir, "conversation_labels")
    for row in sorted(label_rows, key=lambda row: (row["labeled_at"], row["label_id"])):
        if row["risk_label"] is not None and get_conversation_key(row) in expected:
            split = "train" if row["labeled_at"] < TEST_SPLIT_START else "test"
            expected[get_conversation_key(row)] = (row["risk_label"], split)

    actual = build_labeled_examples(*read_flows_and_labels(spark, data_dir))
    assert collect_sorted_tuples(actual, *CONVERSATION_KEY, "risk_label", "split") == [
        key + expected[key] for key in sorted(expected)
    ]


def test_predictions_are_independent_of_test_labels_and_partitioning(spark, odd_dir):
    flows, labels = read_flows_and_labels(spark, odd_dir)
    is_test = (F.col("labeled_at") >= TEST_SPLIT_START) & F.col(
        "risk_label"
    ).isNotNull()
    corrupted_labels = labels.withColumn(
        "risk_label", F.coalesce(F.when(is_test, "leak"), "risk_label")
    )

    def fit_and_predict(*inputs):
        examples = build_labeled_examples(*inputs)
        return collect_sorted_tuples(
            risk_classifier.predict(examples, risk_classifier.fit(examples)).drop(
                "risk_label"
            )
        )

    assert fit_and_predict(flows, labels) == fit_and_predict(
        flows.repartition(5), corrupted_labels
    )


@pytest.mark.parametrize(
    ("given", "predicted"),
    [(time_at(), ("DNS Anomaly", 1.0)), (TEST_SPLIT_START, (None, None))],
)
def test_classifier_handles_one_or_zero_training_labels(
    make, warehouse, given, predicted
):
    label_row = make_flow() | {
        "label_id": 1,
        "risk_label": "DNS Anomaly",
        "labeled_at": given,
    }
    flows = make.flows([make_flow(), make_flow(dst_port=1)])
    labels = make.table("conversation_labels", [label_row])
    results = studies.train_risk_classifier(warehouse, flows, labels, TEST_SPLIT_START)
    assert (
        collect_sorted_tuples(results["predictions"], "predicted_label", "confidence")
        == [predicted] * 2
    )


def test_clusters_are_compact_and_hosts_are_assigned_to_nearest_centroid(
    spark, data_dir, warehouse
):
    flows_by_host = defaultdict(list)
    for row in read_internal_flows(data_dir):
        flows_by_host[row["src_ip"]].append(row)
    result = studies.cluster_hosts(warehouse, read_flows(spark, data_dir))
    hosts = collect_sorted_tuples(result)
    assert [row[:4] for row in hosts] == [
        (ip, *summarize_activity(flows_by_host[ip])[:3]) for ip in sorted(flows_by_host)
    ]
    for ip, *_, dns_share, web_share, _ in hosts:
        ports = [row["dst_port"] for row in flows_by_host[ip]]
        assert dns_share == sum(port in (53, 853, 5353) for port in ports) / len(ports)
        assert web_share == sum(port in (80, 443) for port in ports) / len(ports)

    features = np.array([[*np.log1p(row[1:4]), *row[4:6]] for row in hosts])
    scaled_features = (features - features.mean(0)) / features.std(0)
    assignments = np.array([row[6] for row in hosts])
    cluster_ids = np.unique(assignments)
    centroids = np.array(
        [
            scaled_features[assignments == cluster_id].mean(0)
            for cluster_id in cluster_ids
        ]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(2)
    assert set(cluster_ids) <= set(range(6))
    assert np.mean(cluster_ids[squared_distances.argmin(1)] == assignments) >= 0.95
    assert (
        squared_distances[assignments[:, None] == cluster_ids].sum()
        <= 0.7 * (scaled_features**2).sum()
    )

    saved_model = PipelineModel.load(warehouse.folder("models", "peer_groups"))
    assert (
        collect_sorted_tuples(
            peer_groups.assign_clusters(result.drop("cluster"), saved_model)
        )
        == hosts
    )


def test_identical_hosts_share_one_cluster(make, warehouse):
    flows = make.flows(make_flow(src_ip=f"10.0.0.{n}") for n in range(3))
    assert (
        collect_sorted_tuples(studies.cluster_hosts(warehouse, flows), "cluster")
        == [(0,)] * 3
    )


def test_scores_are_squared_mahalanobis_distances(spark, data_dir):
    flows_by_host_day = defaultdict(list)
    for row in read_internal_flows(data_dir):
        if row["ingestion_time"]:
            flows_by_host_day[row["src_ip"], row["ingestion_time"].date()].append(row)
    scoring_keys = sorted(
        key for key in flows_by_host_day if key[1] >= date(2024, 1, 24)
    )
    train_features = np.log1p(
        [
            summarize_activity(flows_by_host_day[key])
            for key in flows_by_host_day.keys() - set(scoring_keys)
        ]
    )
    precision_matrix = np.linalg.inv(
        np.cov(train_features.T, bias=True) + 0.001 * np.eye(4)
    )

    actual = collect_sorted_tuples(estimates.host_anomaly_scores(spark, data_dir))
    assert [row[:6] for row in actual] == [
        key + summarize_activity(flows_by_host_day[key]) for key in scoring_keys
    ]
    for *_, flow_count, bytes_sent, peer_count, port_count, score, is_anomaly in actual:
        centered = np.log1p(
            [flow_count, bytes_sent, peer_count, port_count]
        ) - train_features.mean(0)
        assert (score, is_anomaly) == (
            pytest.approx(centered @ precision_matrix @ centered),
            score > 20,
        )


def test_score_is_null_without_training_data(make, warehouse):
    scored = studies.score_host_days(
        warehouse, make.flows([make_flow()]), time_at().date()
    )
    assert collect_sorted_tuples(scored, "score", "is_anomaly") == [(None, False)]
