"""Test report boundary conditions against hand-computed expected rows."""

import pytest

from flowsift.operators import (
    anomalies,
    dedupe,
    devices,
    health,
    hunting,
    metrics,
    ocsf,
    outages,
    routing,
    sketches,
    traffic,
    traps,
    tuning,
)
from flowsift.schemas import EXFILTRATION, NORMAL
from tests.builders import (
    BASE_TIME,
    time_at,
    make_flow,
    link_trap,
    make_metric,
    make_payload,
    collect_sorted_tuples,
    make_v5_packet,
    make_v5_record,
)

MB, GB, ROUTER = 2**20, 2**30, "10.9.9.9"


def test_reply_rate_matches_on_protocol_and_is_zero_without_replies(make):
    def make_request(port, client_port):
        return make_flow(dst_ip="10.0.0.9", dst_port=port, src_port=client_port)

    def make_reply(port, protocol):
        endpoints = {"src_ip": "10.0.0.9", "dst_ip": "10.0.0.1", "dst_port": 40000}
        return make_flow(**endpoints, src_port=port, protocol=protocol)

    rows = [
        make_request(80, 40000),
        make_request(80, 40001),
        make_reply(80, 6),
        make_request(53, 40000),
        make_reply(53, 17),
    ]
    assert collect_sorted_tuples(traffic.service_reply_rates(make.flows(rows))) == [
        ("10.0.0.9", 53, 6, 1, 0, 0.0),
        ("10.0.0.9", 80, 6, 2, 1, 0.5),
    ]


def test_reboot_is_detected_without_uptime_drop_and_not_confirmed_by_late_trap(make):
    late_cold_start = [(0, 864_000), (2, 3600), (3, 5)]
    hours_and_uptimes = {
        "longer": [(0, 60), (48, 3600), (49, 7200)],
        "open": late_cold_start,
        "settled": [*late_cold_start, (4, 10_800)],
        "wrapped": [(0, 42_949_000), (1, 2927)],
    }
    traps_df = make.traps(
        {
            "agent_address": name,
            "ingestion_time": time_at(hours=hour),
            "trap_timestamp": 100 * seconds,
        }
        for name, readings in hours_and_uptimes.items()
        for hour, seconds in readings
    )
    assert collect_sorted_tuples(
        traps.detect_device_reboots(traps_df), "agent_address", "booted_at", "confirmed"
    ) == [
        ("longer", time_at(hours=47), True),
        ("open", time_at(hours=1), True),
        ("open", time_at(hours=3, seconds=-5), False),
        ("settled", time_at(hours=1), True),
    ]


def test_clock_skew_is_flagged_when_median_offset_exceeds_one_minute(make):
    offsets = {"late once": [0, 60, 60, -9000, 60], "slow": [-61]}
    logs = make.logs(
        {
            "source": name,
            "ingestion_time": BASE_TIME,
            "event_timestamp": time_at(seconds=offset),
        }
        for name in offsets
        for offset in offsets[name]
    )
    assert collect_sorted_tuples(devices.device_clock_skew(logs)) == [
        ("late once", -9000, 60, 60, False),
        ("slow", -61, -61, -61, True),
    ]


def test_log_burst_requires_more_than_five_times_baseline(make):
    counts = {("a", 0, "x"): 4, ("a", 5, "x"): 20, ("b", 0, "x"): 4, ("b", 5, "x"): 10}
    logs = make.logs(
        {"source": device, "ingestion_time": time_at(minutes=minute), "msg_id": msg_id}
        for (device, minute, msg_id), count in (counts | {("b", 9, "y"): 11}).items()
        for _ in range(count)
    )
    assert collect_sorted_tuples(devices.log_bursts(logs)) == [
        ("b", time_at(minutes=5), 21, "y", 4.0)
    ]


def test_double_counted_flow_is_redundant_on_router_that_sorts_last(make):
    observations = [("a", 1), ("b", 1), ("b", 1), ("b", 2), ("b", None)]
    flows = make.flows(
        make_flow(agent_host=router, flow_start_ms=start, flow_end_ms=9)
        for router, start in observations
    )
    assert collect_sorted_tuples(dedupe.double_counted_traffic(flows)) == [
        ("a", 1, 1, 0, 0),
        ("b", 2, 1, 1, 100),
    ]


def test_flows_are_enriched_with_address_type_direction_and_service(make):
    endpoints = [
        ("172.31.0.1", "10.0.0.2", 53),
        ("172.32.0.1", "10.0.0.2", 8080),
        (None, None, None),
    ]
    flows = make.flows(
        make_flow(src_ip=src, dst_ip=dst, dst_port=port) for src, dst, port in endpoints
    )
    assert collect_sorted_tuples(
        traffic.enrich_flows(flows), "direction", "src_type", "service_name"
    ) == [
        ("Inbound", "External", "Port 8080"),
        ("Outbound", "Internal", "DNS"),
        ("Unknown", "External", None),
    ]


def test_export_loss_distinguishes_sequence_gaps_from_wraparound_duplicates_and_restarts(
    make,
):
    headers = [(0, 2**32 - 1), (1, 0), (1, 0), (2, 5), (3, 0)]
    rows = [
        {
            "agent_host": ROUTER,
            "packet": make_v5_packet(
                make_v5_record(), seconds=second, sequence=sequence
            ),
        }
        for second, sequence in headers
    ]
    loss = devices.export_loss(make.table("netflow_packets", rows))
    assert collect_sorted_tuples(loss) == [(ROUTER, 1, 0, 4, 4, 4, 1, 0.5)]


def test_device_silence_requires_gap_over_six_hours_across_all_telemetry(make):
    logs = make.logs([{"source": ROUTER, "ingestion_time": time_at(hours=6)}])
    traps_df = make.traps(link_trap("up", time_at(hours=hour)) for hour in (13, 99))
    assert collect_sorted_tuples(
        devices.device_silences(
            make.flows([make_flow()]), logs, traps_df, time_at(hours=20)
        )
    ) == [
        (ROUTER, time_at(hours=6), time_at(hours=13), 7 * 3600),
        (ROUTER, time_at(hours=13), None, 7 * 3600),
    ]


def test_flow_bytes_are_prorated_across_intervals(make):
    spans = [(200_000, 500_000), (5, 4), (0, 3_600_001)]
    rows = (
        make_flow(output_snmp=1, in_bytes=900, flow_start_ms=start, flow_end_ms=end)
        for start, end in spans
    )
    (row,) = collect_sorted_tuples(traffic.interface_capacity(make.flows(rows)))
    assert row == pytest.approx((ROUTER, 1, 2, 900, 16.0, 16.0))


def test_subnet_rollup_counts_distinct_destinations(make):
    flows = make.flows(
        make_flow(src_ip=ip) for ip in ("10.1.1.1", "10.1.2.1", "fd00::1", "10.1.1.256")
    )
    assert collect_sorted_tuples(traffic.subnet_rollup(flows)) == [
        ("0.0.0.0/0", 0, 2, 200, 2, 1),
        ("10.0.0.0/8", 8, 2, 200, 2, 1),
        ("10.1.0.0/16", 16, 2, 200, 2, 1),
        ("10.1.1.0/24", 24, 1, 100, 1, 1),
        ("10.1.2.0/24", 24, 1, 100, 1, 1),
        ("other", None, 2, 200, 2, 1),
    ]


def test_private_address_profiles_differ_in_172_range(make):
    pairs = [("172.16.0.1", "172.217.0.1"), ("10.0.0.1", "172.32.0.1")]
    audit = traffic.audit_address_profiles(
        make.flows(make_flow(src_ip=src, dst_ip=dst) for src, dst in pairs)
    )
    assert collect_sorted_tuples(
        audit, "ip", "private_stream", "private_rfc1918", "disputed", "flows_from"
    ) == [
        ("10.0.0.1", True, True, False, 1),
        ("172.16.0.1", True, True, True, 1),
        ("172.217.0.1", True, False, True, 0),
        ("172.32.0.1", False, False, False, 0),
    ]


def test_anomaly_drilldown_ranks_services_by_increase(make):
    baseline_rows = [
        make_flow(ingestion_time=time_at(hours=hour)) for hour in range(10)
    ]
    flows = make.flows(baseline_rows + [make_flow(dst_port=22)] * 20)
    assert collect_sorted_tuples(anomalies.anomaly_drilldown(flows)) == [
        (BASE_TIME, 1, "203.0.113.1", 22, 20, 2.0, 21),
        (BASE_TIME, 2, "203.0.113.1", 443, 1, 1.0, 21),
    ]


def test_scanner_log_mentions_require_exact_ip_match(make):
    scans = [
        make_flow(src_ip=ip, dst_port=n)
        for ip in ("10.0.0.5", "10.0.0.6")
        for n in range(21)
    ]
    messages = {
        "from 10.0.0.5, 10.0.0.5.": 4,
        "drop 10.0.0.5:22": 5,
        "ask 10.0.0.53": 0,
    }
    logs = make.logs(
        {"message": message, "severity": severity, "source": ROUTER}
        for message, severity in messages.items()
    )
    mentions = hunting.scanner_log_mentions(make.flows(scans), logs)
    assert collect_sorted_tuples(
        mentions, "src_ip", "log_count", "device_count", "worst_severity"
    ) == [
        ("10.0.0.5", 2, 1, 4),
        ("10.0.0.6", 0, 0, None),
    ]


def test_heavy_hitter_pair_requires_at_least_one_thousandth_of_flows(make):
    counts = {"a": 1997, "b": 2, "c": 1, None: 5}
    flows = make.flows(
        make_flow(dst_ip=ip) for ip, count in counts.items() for _ in range(count)
    )
    pairs = collect_sorted_tuples(
        sketches.find_heavy_hitter_pairs(flows),
        "dst_ip",
        "estimated_flows",
        "total_flows",
    )
    assert pairs == [("a", 1997, 2000), ("b", 2, 2000)]


def test_schema_drift_flags_keys_with_multiple_non_null_types(make):
    posts = make.posts(
        [make_metric("cpu", load=1, idle=None), make_metric("cpu", load="1", idle=2)]
    )
    drift = metrics.metric_schema_drift(metrics.extract_metrics(posts)).filter(
        "section = 'fields'"
    )
    assert collect_sorted_tuples(drift, "key_name", "json_type", "mixed") == [
        ("idle", "null", False),
        ("idle", "number", False),
        ("load", "number", True),
        ("load", "string", True),
    ]


def test_ingest_counters_are_cumulative_and_ignore_unrouted_metrics(make):
    bodies = {
        0: make_metric("syslog"),
        29: make_metric("netflow", src_port="x"),
        30: make_metric("cpu"),
    }
    bodies[60] = make_metric("snmp_trap")
    rows = [
        make_payload(second, body, received_at=time_at(seconds=second))
        for second, body in bodies.items()
    ]
    stats = routing.ingest_stats(
        routing.route_metrics(make.table("collector_payloads", rows))
    )
    assert collect_sorted_tuples(stats) == [
        (BASE_TIME, 2, 1, 1),
        (time_at(minutes=1), 3, 2, 1),
    ]


def test_syslog_hostname_tag_takes_precedence_over_field(make):
    tagged = make_metric(
        "syslog", {"hostname": "tag"}, hostname="field", severity_code="3"
    )
    untagged = make_metric("syslog", hostname="field", procid=7)
    logs = routing.normalize_syslog(make.posts(tagged, untagged))
    assert collect_sorted_tuples(logs, "hostname", "severity", "proc_id") == [
        ("field", None, "7"),
        ("tag", 3, ""),
    ]


def test_last_hour_filter_has_exclusive_lower_bound_and_no_upper_bound(make):
    rows = [
        {"ingestion_time": time_at(hours=-1, microseconds=n)} for n in (0, 1, 10**11)
    ]
    flows = make.flows(make_flow(**row) for row in rows)
    logs = make.logs(rows)
    assert collect_sorted_tuples(
        health.recent_top_talkers(flows, BASE_TIME), "total_bytes"
    ) == [(200,)]
    assert collect_sorted_tuples(health.syslog_by_severity(logs, BASE_TIME)) == [
        (None, None, 2)
    ]
    assert collect_sorted_tuples(
        health.traps_by_type(make.traps(rows), BASE_TIME), "trap_count"
    ) == [(2,)]
    assert collect_sorted_tuples(
        health.ingestion_rate(flows, BASE_TIME), "records"
    ) == [(1,)]


def test_traffic_reports_on_three_flows(make):
    inbound = make_flow(
        src_ip="192.0.2.1", dst_ip="10.0.0.1", protocol_name="TCP", ingestion_time=None
    )
    flows = make.flows(
        [make_flow(in_bytes=GB), make_flow(in_bytes=GB // 2, dst_port=22), inbound]
    )
    events = ocsf.to_ocsf(flows, run_time=time_at(days=1))
    assert collect_sorted_tuples(traffic.hourly_traffic(flows)) == [
        (None, 1, 0.0, 1, 1, 1),
        ("2024-01-17 00:00", 2, 1.5, 2, 1, 1),
    ]
    assert collect_sorted_tuples(traffic.protocol_distribution(flows)) == [
        ("TCP", 1, 0.0, 1, 33.3),
        ("tcp", 2, 1.5, 2, 66.7),
    ]
    assert collect_sorted_tuples(traffic.top_sources(flows, 1)) == [
        ("10.0.0.1", "Internal", 2, 1536.0, 1, 2)
    ]
    assert collect_sorted_tuples(traffic.top_destinations(flows, 1)) == [
        ("203.0.113.1", "External", 2, 1536.0, 1)
    ]
    assert collect_sorted_tuples(traffic.top_services(flows, 1)) == [
        (22, "SSH", "tcp", 1, 512.0, 1)
    ]
    assert collect_sorted_tuples(traffic.top_talkers(flows, 1)) == [
        ("10.0.0.1", "203.0.113.1", 443, "tcp", GB)
    ]
    assert collect_sorted_tuples(ocsf.direction_by_protocol(events)) == [
        ("Inbound", "tcp", 1, 0.0, 1, 1, 1),
        ("Outbound", "tcp", 2, 1.5, 2, 1, 1),
    ]
    assert collect_sorted_tuples(health.table_health(flows, events)) == [
        ("netflow_ocsf_stream", 3, BASE_TIME, time_at(days=1), 1.5),
        ("netflow_v9", 3, BASE_TIME, BASE_TIME, 1.5),
    ]


def test_outage_impact_counts_prior_hour_traffic_and_inactive_hosts(make):
    def make_host_flow(ip, minute, **interfaces):
        return make_flow(
            src_ip=ip, ingestion_time=time_at(minutes=minute), **interfaces
        )

    pre_outage_rows = [
        make_host_flow(ip, -60, input_snmp=1, output_snmp=1)
        for ip in ("rerouted", "cut off", None)
    ]
    other_rows = [
        make_host_flow("early", -61, input_snmp=1),
        make_host_flow("rerouted", 0),
        make_host_flow("cut off", 10),
    ]
    state_changes = map(
        link_trap,
        ("down", "up", "down"),
        (BASE_TIME, time_at(minutes=10), time_at(days=1)),
    )
    assert collect_sorted_tuples(
        outages.outage_impact(
            make.traps(state_changes), make.flows(pre_outage_rows + other_rows)
        )
    ) == [
        (ROUTER, 1, BASE_TIME, time_at(minutes=10), 3, 300, 2, 1),
        (ROUTER, 1, time_at(days=1), None, 0, 0, 0, 0),
    ]


def test_tuning_counts_alerts_strictly_above_each_threshold_by_label(make):
    bytes_by_port = {1: 10_000_000, 2: 10_000_001, 3: 30 * MB, 4: None}
    label_by_port = {1: EXFILTRATION, 2: NORMAL, 4: EXFILTRATION}
    flows = make.flows(
        make_flow(dst_port=port, in_bytes=size) for port, size in bytes_by_port.items()
    )
    labels = [
        make_flow(dst_port=port, risk_label=label)
        for port, label in label_by_port.items()
    ]
    sweep = tuning.evaluate_thresholds(
        flows, make.table("conversation_labels", labels), steps=(-1, 0)
    )
    assert collect_sorted_tuples(sweep.filter("detection = 'exfiltration'")) == [
        ("exfiltration", -1, 5e6, 3, 1, 1, 1),
        ("exfiltration", 0, 1e7, 2, 0, 1, 2),
    ]
