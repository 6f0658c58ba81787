"""Boundary tests for detections: no alert at the threshold, an alert just above it."""

import pytest

from flowsift.operators import anomalies, detections, health, hunting
from flowsift.operators.ocsf import to_ocsf
from flowsift.plans.exports import export_flagged_addresses
from flowsift.thresholds import Thresholds
from tests.builders import time_at, make_flow, collect_as_map, collect_sorted_tuples


def make_hourly_flows(make, counts, size=100):
    return make.flows(
        make_flow(ingestion_time=time_at(hours=hour), in_bytes=size)
        for hour, count in enumerate(counts)
        for _ in range(count)
    )


def test_port_scan_risk_levels(make):
    port_counts = (20, 21, 50, 51, 100, 101)
    flows = make.flows(
        make_flow(src_ip=f"10.0.0.{n}", dst_port=port)
        for n in port_counts
        for port in [*range(n), None]
    )
    assert collect_as_map(
        detections.port_scans(flows), "unique_dst_ports", "scan_risk"
    ) == {
        21: "🟡 Medium",
        50: "🟡 Medium",
        51: "🟠 High",
        100: "🟠 High",
        101: "🔴 Critical",
    }
    high_threshold_scans = detections.port_scans(flows, Thresholds(scan_ports=100))
    assert collect_sorted_tuples(high_threshold_scans, "src_ip") == [("10.0.0.101",)]


def test_exfiltration_requires_external_destination_and_bytes_above_threshold(make):
    bytes_by_dst = {
        "192.0.2.1": 10**7,
        "192.0.2.2": 10**7 + 1,
        "": 10**8,
        None: 10**8,
        "10.1.1.1": 10**8,
    }
    flows = make.flows(
        make_flow(dst_ip=address, in_bytes=size)
        for address, size in bytes_by_dst.items()
    )
    assert collect_sorted_tuples(
        detections.exfiltration_candidates(flows), "dst_ip"
    ) == [("",), ("192.0.2.2",)]


def test_dns_risk_levels_use_unrounded_mean(make):
    flows = make.flows(
        make_flow(src_ip=str(count), dst_port=53, in_bytes=200 + (n == 2000))
        for count in (500, 501, 2000, 2001)
        for n in range(count)
    )
    result = detections.dns_anomalies(flows)
    assert collect_sorted_tuples(
        result, "dns_queries", "volume_risk", "tunneling_risk"
    ) == [
        (500, "🟢 Normal", "✅ Normal"),
        (501, "🟠 Elevated", "✅ Normal"),
        (2000, "🟠 Elevated", "✅ Normal"),
        (2001, "🔴 High Volume", "⚠️ Possible Tunneling"),
    ]
    reasons = collect_as_map(detections.flagged_addresses(flows), "src_ip", "reasons")
    assert reasons == {"2001": "dns_tunneling,dns_volume"}


def test_suspicious_inbound_flags_external_sources_above_threshold(make):
    counts = {"192.0.2.50": 50, "192.0.2.51": 51, "10.0.0.7": 60}
    flows = make.flows(
        make_flow(src_ip=ip, dst_ip="10.1.1.1")
        for ip, n in counts.items()
        for _ in range(n)
    )
    assert collect_sorted_tuples(
        detections.suspicious_inbound(to_ocsf(flows)), "external_ip"
    ) == [("192.0.2.51",)]


def test_feed_rerun_does_not_duplicate_addresses(make, tmp_path):
    flows = make.flows([make_flow(in_bytes=10**8), make_flow(dst_port=22)])
    export_flagged_addresses(flows, str(tmp_path))
    feed = export_flagged_addresses(flows, str(tmp_path), Thresholds(scan_ports=1))
    assert collect_sorted_tuples(feed, "src_ip", "reasons") == [
        ("10.0.0.1", "exfiltration,port_scan")
    ]


@pytest.mark.parametrize("counts", [[5], [3] * 7, [9] * 9 + [1], [1, 2, 3]])
def test_single_constant_low_and_borderline_hourly_counts_are_normal(make, counts):
    result = anomalies.hourly_anomalies(
        make_hourly_flows(make, counts, size=2**30 // 10)
    )
    assert set(collect_sorted_tuples(result, "flow_status", "bytes_status")) == {
        ("🟢 Normal", "🟢 Normal")
    }


def test_hourly_spikes_are_flagged_by_severity(make):
    result = anomalies.hourly_anomalies(make_hourly_flows(make, [1] * 10 + [12, 20]))
    assert dict(collect_sorted_tuples(result, "flow_count", "flow_status")) == {
        1: "🟢 Normal",
        12: "🟠 Warning",
        20: "🔴 Anomaly",
    }


def test_ingestion_rate_window_has_exclusive_start_and_no_upper_bound(make):
    timestamps = [
        time_at(minutes=-30),
        time_at(minutes=-30, microseconds=1),
        time_at(days=1),
        None,
    ]
    rate = health.ingestion_rate(
        make.flows(make_flow(ingestion_time=ts) for ts in timestamps), time_at()
    )
    assert collect_sorted_tuples(rate) == [
        (time_at(minutes=-30), 1),
        (time_at(days=1), 1),
    ]


def test_lateral_movement_ignores_previously_seen_targets(make):
    targets_by_day = [range(5), range(10), range(16)]
    flows = make.flows(
        make_flow(
            dst_ip=f"10.2.0.{host}", dst_port=22, ingestion_time=time_at(days=day)
        )
        for day, targets in enumerate(targets_by_day)
        for host in targets
    )
    assert collect_sorted_tuples(
        hunting.lateral_movement(flows), "new_targets", "targets"
    ) == [(6, 16)]


def test_beaconing_requires_minimum_connections_at_regular_intervals(make):
    start_times_by_dst = {
        "even": [1000 * n for n in range(10)],
        "few": [1000 * n for n in range(9)],
        "at once": [0] * 10,
        "a tenth off": [1000 * n - 100 * (n % 2) for n in range(11)],
    }
    flows = make.flows(
        make_flow(dst_ip=dst, src_port=port, flow_start_ms=start_ms + offset_ms)
        for dst, start_times in start_times_by_dst.items()
        for port, start_ms in enumerate(start_times)
        for offset_ms in (0, 77 * port)
    )
    assert collect_sorted_tuples(hunting.beaconing(flows), "dst_ip", "mean_gap_ms") == [
        ("even", 1000.0)
    ]


def test_host_sweeps_count_targets_per_hour(make):
    flows = make.flows(
        make_flow(
            dst_ip=f"10.2.0.{host}",
            ingestion_time=time_at(hours=count),
            tcp_flags=2 + 16 * (host % 2),
        )
        for count in (20, 21)
        for host in range(count)
    )
    assert collect_sorted_tuples(
        hunting.host_sweeps(flows), "targets", "syn_only_flows"
    ) == [(21, 11)]
