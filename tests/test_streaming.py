"""Test every streaming job with restarts, replayed batches and late-arriving rows."""

import time
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from flowsift.operators import health, ocsf
from flowsift.queries.snapshot import read_flows
from flowsift.schemas import FLOW_KEY, RAW_TABLES, TABLES
from flowsift.sources import landing
from flowsift.sources.tables import Table, get_latest_versions
from flowsift.streaming import alerts, ingest, live, monitoring, scans
from flowsift.streaming.service import Service
from tests.builders import (
    BASE_TIME,
    time_at,
    collect_dicts,
    make_flow,
    link_trap,
    make_metric,
    corrupt_files,
    collect_sorted_tuples,
)


@pytest.fixture
def deliver(make, warehouse):
    """Append rows to the source table, then restart the job and process all available data."""

    def run(job, rows, table="netflow_v9"):
        source = warehouse.table("inbox", TABLES[table])
        if rows:
            source.append(make.table(table, rows).coalesce(1))
        service = job(warehouse, source.stream())
        service.run()
        return service

    return run


@pytest.fixture
def deliver_and_crash(deliver, monkeypatch):
    """Like `deliver`, but the job fails after its first write, so Spark must replay the batch."""

    def run(job, rows, table="netflow_v9"):
        def inject_failure(self):
            if not self.path.endswith("inbox"):
                raise OSError("lost the connection")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Table, "refresh_catalog", inject_failure)
            deliver(job, rows, table)
        return deliver(job, [], table)

    return run


def test_streaming_matches_batch_and_idle_run_writes_nothing(make, warehouse, deliver):
    def build_job(target_warehouse, flows):
        return ingest.stream_flows_to_ocsf(target_warehouse, flows, run_time=BASE_TIME)

    initial_rows = [make_flow(ingestion_time=time_at(days=9)), {}]
    late_rows = [make_flow(src_ip="172.217.0.1")] * 2
    deliver(build_job, initial_rows)
    deliver(build_job, late_rows)
    files_before = set(Path(warehouse.location).rglob("*.parquet"))
    deliver(build_job, [])

    assert set(Path(warehouse.location).rglob("*.parquet")) == files_before
    flows = make.flows(initial_rows + late_rows)
    assert collect_sorted_tuples(
        warehouse.read("netflow_stream").drop("day")
    ) == collect_sorted_tuples(flows)
    stream_events = collect_dicts(warehouse.read("netflow_ocsf_stream").drop("day"))
    batch_events = collect_dicts(ocsf.to_ocsf(flows, "stream", BASE_TIME))
    assert sorted(stream_events, key=repr) == sorted(batch_events, key=repr)


def test_pipeline_resumes_when_stopped_between_stages(spark, make, warehouse, tmp_path):
    def build_job():
        return ingest.posts_to_ocsf(
            warehouse, landing.stream_payloads(spark, landing_dir)
        )

    landing_dir = str(tmp_path / "landing")
    tags = {"source": "10.9.0.1"}
    batch = [
        make_metric(kind, tags, in_bytes=5)
        for kind in ("netflow", "syslog", "snmp_trap", "cpu")
    ]
    posts = make.posts(batch, "{", make_metric("netflow", in_bytes="many")).coalesce(1)
    landing.write_payloads(posts, landing_dir)
    Service(*build_job().stages[:-1]).run()
    with pytest.raises(RuntimeError, match="1 flows, but 0"):
        ingest.read_reconciled_events(warehouse)

    landing.write_payloads(posts, landing_dir)
    build_job().run()

    sender_counts = health.records_by_sender(
        {name: warehouse.table(name).read() for name in RAW_TABLES}
    )
    assert collect_sorted_tuples(
        sender_counts, "table_name", "sender", "records", "total_bytes"
    ) == [
        ("event_logs", "10.9.0.1", 2, None),
        ("netflow_v9", "10.9.0.1", 2, 10),
        ("snmp_traps", "10.9.0.1", 2, None),
    ]
    assert warehouse.table("ingest_quarantine").read().count() == 4
    totals = ocsf.daily_direction_totals(ingest.read_reconciled_events(warehouse))
    assert collect_sorted_tuples(totals) == [
        (BASE_TIME.date(), "Unknown", "", 2, 10, None)
    ]


def test_long_running_service_processes_new_rows_and_stops_all_queries(
    spark, make, warehouse
):
    source = warehouse.table("netflow_v9")
    events = warehouse.table("netflow_ocsf_stream")
    with ingest.stream_flows_to_ocsf(warehouse, source.stream()).running(
        "200 milliseconds"
    ) as queries:
        source.append(make.flows([make_flow()]))
        deadline = time.monotonic() + 120
        while events.read().isEmpty() and time.monotonic() < deadline:
            for query in queries:
                query.processAllAvailable()
    assert events.read().count() == 1
    assert not spark.streams.active


def test_dedupe_keeps_one_complete_row_per_key(
    spark, odd_dir, deliver, deliver_and_crash
):
    flows = read_flows(spark, odd_dir)
    rows = collect_dicts(flows)
    deliver(monitoring.stream_dedupe, rows[::2])
    deduped_df = deliver_and_crash(monitoring.stream_dedupe, rows).current()
    assert collect_sorted_tuples(deduped_df, *FLOW_KEY) == collect_sorted_tuples(
        flows.select(*FLOW_KEY).distinct()
    )
    assert set(collect_sorted_tuples(deduped_df)) <= set(collect_sorted_tuples(flows))


def test_dedupe_shuffles_once_per_batch(make, warehouse, deliver, shuffles):
    deliver(monitoring.stream_dedupe, [make_flow(dst_port=port) for port in range(9)])
    batch_df = make.flows(make_flow(dst_port=port, in_bytes=999) for port in (8, 9, 9))
    warehouse.table("inbox", batch_df.schema).append(batch_df)
    shuffles.clear()
    deduped_df = deliver(monitoring.stream_dedupe, []).current()
    assert len(shuffles) == 1
    assert collect_sorted_tuples(deduped_df, "dst_port", "in_bytes") == [
        *((port, 100) for port in range(9)),
        (9, 999),
    ]


def list_files_outside_hour(warehouse, table, timestamp):
    """List the data files in every hour partition except the one containing `timestamp`."""
    excluded_partition = f"epoch_hour={int(timestamp.timestamp()) // 3600}"
    files = Path(warehouse.location, table).glob("epoch_hour=*/*.parquet")
    return [file for file in files if file.parent.name != excluded_partition]


def test_dedupe_of_late_row_reads_only_its_hour_partition(warehouse, deliver):
    history = [
        make_flow(ingestion_time=time_at(hours=hour)) for hour in (0, 29, 30, 31, 90)
    ]
    deliver(monitoring.stream_dedupe, history)
    late_ts = time_at(hours=30)
    corrupt_files(list_files_outside_hour(warehouse, "netflow_deduped", late_ts))
    late_rows = [
        make_flow(ingestion_time=late_ts),
        make_flow(ingestion_time=late_ts, dst_port=22),
    ]
    table = deliver(monitoring.stream_dedupe, late_rows).table
    partition_df = table.read_partitions([str(int(late_ts.timestamp()) // 3600)])
    assert collect_sorted_tuples(partition_df, "dst_port") == [(22,), (443,)]


def test_late_probe_reads_contacts_only_from_its_hour_partition(warehouse, deliver):
    timestamps = [time_at(hours=hour, minutes=30) for hour in (0, 29, 30, 31, 90)]
    history = [
        make_flow(dst_port=port, ingestion_time=ts)
        for ts in timestamps
        for port in range(20)
    ]
    deliver(scans.stream_port_scans, history)
    corrupt_files(list_files_outside_hour(warehouse, "scan_contacts", timestamps[2]))
    job = deliver(scans.stream_port_scans, [make_flow(ingestion_time=timestamps[2])])
    assert collect_sorted_tuples(job.current(), "window_start", "unique_dst_ports") == [
        (time_at(hours=30, minutes=25), 21),
        (time_at(hours=30, minutes=30), 21),
    ]


def test_old_batch_files_and_row_versions_are_compacted(
    warehouse, deliver, monkeypatch
):
    monkeypatch.setattr(live, "BATCHES_PER_FOLD", 2)
    for ports in (range(21), range(22)):
        job = deliver(
            scans.stream_port_scans, [make_flow(dst_port=port) for port in ports]
        )
    assert (
        collect_sorted_tuples(job.table.read(), "unique_dst_ports", "flow_count")
        == [(22, 43)] * 2
    )
    assert (
        len(list(Path(warehouse.location).glob("scan_contacts/epoch_hour=*/*.parquet")))
        == 1
    )


def test_failed_write_is_counted_retained_and_retried_once(
    spark, make, warehouse, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    reports = []
    batch = [
        make_metric("netflow"),
        make_metric("syslog"),
        make_metric("syslog", severity_code="grave"),
    ]
    landing.write_payloads(make.posts(batch).coalesce(1), landing_dir)
    job = ingest.StreamingIngest(
        warehouse, landing.stream_payloads(spark, landing_dir), reports.append
    )
    # Force a write failure by creating a file at the day partition's directory path.
    blocking_file = Path(warehouse.location, "event_logs/day=2024-01-17")
    blocking_file.touch()
    job.run()
    blocking_file.unlink()
    assert [reports[-1][name] for name in RAW_TABLES] == [
        (1, 1, 0),
        (2, 0, 2),
        (0, 0, 0),
    ]
    assert [warehouse.read(name).count() for name in RAW_TABLES] == [1, 0, 0]

    for _ in range(2):
        ingest.retry_failed_writes(warehouse)
        assert ingest.read_cumulative_counters(warehouse)["event_logs"] == (3, 1, 2)
        assert [warehouse.read(name).count() for name in RAW_TABLES] == [1, 1, 0]


def test_replayed_ingest_batch_is_written_and_counted_exactly_once(
    make, warehouse, monkeypatch
):
    def inject_failure(*_):
        raise OSError("lost the connection")

    source = warehouse.table("inbox", TABLES["collector_payloads"])
    source.append(make.posts(make_metric("netflow")))
    job = ingest.StreamingIngest(warehouse, source.stream())
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ingest, "_record", inject_failure)
        job.run()
    source.append(make.posts(make_metric("netflow")))
    job.run()
    assert warehouse.read("netflow_v9").count() == 2
    assert ingest.read_cumulative_counters(warehouse)["netflow_v9"] == (2, 2, 0)


def test_rollup_updates_past_hour_with_late_data(deliver, deliver_and_crash):
    job = monitoring.stream_traffic_rollup
    recent_flow = make_flow(ingestion_time=time_at(days=40))
    deliver(
        job,
        [
            make_flow(agent_host=None, in_bytes=None),
            recent_flow,
            make_flow(ingestion_time=None),
        ],
    )
    late_flow = make_flow(agent_host=None, ingestion_time=time_at(minutes=59))
    assert collect_sorted_tuples(deliver_and_crash(job, [late_flow]).current()) == [
        (BASE_TIME, None, 2, 100, 2, time_at(minutes=59)),
        (time_at(days=40), "10.9.9.9", 1, 100, 1, time_at(days=40)),
    ]


def test_watermark_finalizes_old_hours_and_late_flows_are_stored_separately(
    make, warehouse, deliver
):
    job = partial(monitoring.stream_traffic_rollup, forget_after=timedelta(days=2))
    flows = [make_flow(ingestion_time=time_at(days=day)) for day in (0, 8, 9)]
    deliver(job, flows)
    assert collect_sorted_tuples(
        deliver(job, flows).current(), "hour", "flow_count"
    ) == [
        (time_at(days=0), 1),
        (time_at(days=8), 2),
        (time_at(days=9), 2),
    ]
    late_flows = warehouse.read("router_hours_late_flows", TABLES["netflow_v9"])
    assert collect_sorted_tuples(late_flows) == collect_sorted_tuples(
        make.flows(flows[:1])
    )


def test_late_trap_is_counted_but_does_not_override_link_state(deliver):
    def process_traps(*traps):
        links = deliver(monitoring.stream_link_state, traps, "snmp_traps").current()
        return collect_sorted_tuples(
            links, "state", "last_trap_at", "down_traps", "up_traps"
        )

    now = time_at(days=5)
    assert process_traps(link_trap("down", now), link_trap("up", None)) == [
        ("down", now, 1, 0)
    ]
    assert process_traps(link_trap("up", BASE_TIME)) == [("down", now, 1, 1)]
    assert process_traps(link_trap("up", now), link_trap("down", now)) == [
        ("up", now, 2, 2)
    ]


def test_exfiltration_alert_is_raised_immediately_then_updated(deliver):
    def process_flow(size):
        job = deliver(
            alerts.stream_exfiltration_alerts, [make_flow(dst_port=None, in_bytes=size)]
        )
        return collect_sorted_tuples(job.current(), "flow_count", "total_bytes")

    assert process_flow(10_000_000) == []
    assert process_flow(1) == [(2, 10_000_001)]
    assert process_flow(5) == [(3, 10_000_006)]
    assert process_flow(-6) == []


def test_dns_tunneling_alert_is_withdrawn_when_condition_clears(deliver):
    def make_dns_flows(client, *sizes):
        return [make_flow(src_ip=client, dst_port=53, in_bytes=size) for size in sizes]

    job = deliver(alerts.stream_dns_anomalies, make_dns_flows("10.0.0.1", 300))
    assert collect_sorted_tuples(job.current(), "tunneling_risk") == [
        ("⚠️ Possible Tunneling",)
    ]
    smaller_flows = make_dns_flows("10.0.0.1", 100) + make_dns_flows("10.0.0.2", 300, 1)
    job = deliver(alerts.stream_dns_anomalies, smaller_flows)
    assert job.current().isEmpty()
    assert collect_sorted_tuples(
        get_latest_versions(job.table.read()), "src_ip", "withdrawn"
    ) == [("10.0.0.1", True)]


def test_port_scan_is_detected_across_batches_and_midnight(deliver, deliver_and_crash):
    def make_probes(ports, minute):
        return [
            make_flow(dst_port=port, ingestion_time=time_at(minutes=minute))
            for port in ports
        ]

    assert (
        deliver(scans.stream_port_scans, make_probes(range(20), 4)).current().isEmpty()
    )
    job = deliver_and_crash(scans.stream_port_scans, make_probes(range(10, 21), -5))
    assert collect_sorted_tuples(job.current()) == [
        (time_at(minutes=-5), "10.0.0.1", 21, 1, 31, "🟡 Medium")
    ]


def test_later_batch_preserves_counts_of_alert_spanning_midnight(deliver):
    probes = [
        make_flow(dst_port=port, ingestion_time=time_at(seconds=port - 30))
        for port in range(60)
    ]
    deliver(scans.stream_port_scans, probes)
    job = deliver(
        scans.stream_port_scans, [make_flow(ingestion_time=time_at(hours=12))]
    )
    assert collect_sorted_tuples(job.current(), "window_start", "unique_dst_ports") == [
        (time_at(minutes=-10), 30),
        (time_at(minutes=-5), 60),
        (BASE_TIME, 30),
    ]


def test_scan_detection_does_not_reread_rows_written_by_current_batch(
    make, warehouse, deliver, rows_read
):
    batch_df = make.flows(make_flow(dst_port=port) for port in range(1000))
    warehouse.table("inbox", batch_df.schema).append(batch_df)
    assert 1000 <= rows_read(lambda: deliver(scans.stream_port_scans, [])) < 1500
    assert warehouse.read("scan_contacts").count() == 1000
    assert (
        collect_sorted_tuples(warehouse.read("port_scan_alerts"), "unique_dst_ports")
        == [(1000,)] * 2
    )


def test_batch_does_not_update_alerts_in_adjacent_windows(deliver):
    probes = [
        make_flow(dst_port=port, ingestion_time=time_at(seconds=10 * port))
        for port in range(60)
    ]
    deliver(scans.stream_port_scans, probes)
    job = deliver(
        scans.stream_port_scans, [make_flow(ingestion_time=time_at(minutes=10))]
    )
    assert collect_sorted_tuples(
        job.table.read(), "window_start", "row_version", "unique_dst_ports"
    ) == [
        (time_at(minutes=-5), 0, 30),
        (BASE_TIME, 0, 60),
        (time_at(minutes=5), 0, 30),
        (time_at(minutes=5), 1, 31),
    ]


def test_scan_detection_counts_nulls_and_duplicates_consistently_after_replay(
    deliver, deliver_and_crash
):
    invalid_fields = ({"src_ip": None}, {"src_ip": ""}, {"ingestion_time": None})
    invalid_rows = [
        make_flow(dst_port=port, **overrides)
        for overrides in invalid_fields
        for port in range(30)
    ]
    assert deliver(scans.stream_port_scans, invalid_rows).current().isEmpty()
    probes = [make_flow(dst_port=port, dst_ip=None) for port in (*range(20), None)] * 2
    assert deliver_and_crash(scans.stream_port_scans, probes).current().isEmpty()
    job = deliver(scans.stream_port_scans, [*probes, make_flow()])
    counts = collect_sorted_tuples(
        job.current(), "unique_dst_ports", "unique_dst_ips", "flow_count"
    )
    assert counts == [(21, 1, 85)] * 2
