import json
import shlex
import sys
from types import SimpleNamespace

import pytest

from flowsift.cli import main
from flowsift.operators.presets import DEVICE_REGISTRY_PATH
from tests.builders import BASE_TIME, make_flow, make_metric, collect_sorted_tuples


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command in the test Spark session and captures stdout."""

    def run_command(line: str) -> str:
        main(shlex.split(line))
        return capsys.readouterr().out

    return run_command


def test_end_to_end_pipeline_from_posts_to_events_and_alerts(run, tmp_path):
    (tmp_path / "posts").mkdir()
    outbound_metric = make_metric(
        "netflow", src="172.20.0.1", dst="192.0.2.1", dst_port=443, in_bytes=900
    )
    (tmp_path / "posts/one.json").write_text(
        json.dumps([outbound_metric, make_metric("netflow", protocol=6)])
    )
    warehouse_arg = f"--warehouse {tmp_path}/store"

    assert "netflow_ocsf" in run(f"setup {warehouse_arg}")
    assert run(f"ingest-posts {tmp_path}/posts --layout bodies {warehouse_arg}") == (
        "received=2 sent=1 errors=1\n"
    )
    load_output = run(f"ocsf-load {warehouse_arg} --vendor Acme --profile rfc1918")
    assert "Acme" in load_output and "Outbound" in load_output
    assert "port_scan" in run(f"feed {warehouse_arg} --threshold scan_ports=0")

    (tmp_path / "preset.json").write_text(
        run("preset-show").replace("network_activity", "flat")
    )
    assert (
        run(f"preset-load {warehouse_arg} --preset {tmp_path}/preset.json")
        == "flat=1\n"
    )
    run(f"stream ocsf {warehouse_arg}")
    statement = (
        "SELECT traffic.bytes_in + traffic__bytes_in FROM netflow_ocsf_stream JOIN flat"
    )
    assert "1800" in run(f"sql '{statement} USING (time)' {warehouse_arg}")


def test_queries_are_listed_and_run_by_name(run, odd_dir):
    assert "top_services" in run("queries")
    assert "HTTPS" in run(f"query top_services {odd_dir}")


@pytest.mark.parametrize(
    "line", ["query nothing here", "feed --warehouse w --threshold ports=1"]
)
def test_rejects_invalid_arguments(run, line):
    with pytest.raises(SystemExit):
        run(line)


def test_daily_runbook_raises_on_missing_table(run, tmp_path):
    run(f"setup --warehouse {tmp_path}")
    with pytest.raises(FileNotFoundError, match="no table netflow_ocsf_stream"):
        run(f"daily-runbook --warehouse {tmp_path}")


def test_sql_save_writes_all_rows(run, spark, tmp_path):
    run(
        f"sql 'SELECT * FROM range(500)' --warehouse {tmp_path}/store --save {tmp_path}/result"
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 500


def test_presets_load_logs_and_traps_into_one_table(run, make, warehouse):
    warehouse_arg = f"--warehouse {warehouse.location}"
    registry_arg = f"--registry {DEVICE_REGISTRY_PATH}"
    log_entry = {"ingestion_time": BASE_TIME, "message": "fan stopped"}
    warehouse.table("event_logs").append(
        make.logs([log_entry | {"severity": n} for n in (0, 3)])
    )
    with pytest.raises(FileNotFoundError, match="no table snmp_traps"):
        run(f"preset-load {warehouse_arg} {registry_arg}")

    warehouse.table("snmp_traps").append(make.traps([{"trap_name": "coldStart"}]))
    assert run(f"preset-load {warehouse_arg} {registry_arg}") == "device_events=2\n"
    run(
        f"preset-load {warehouse_arg} --preset {DEVICE_REGISTRY_PATH.with_name('event_logs.json')}"
    )
    events = collect_sorted_tuples(
        warehouse.read("device_events"), "metadata__log_name", "severity_id", "message"
    )
    assert events == [("event_logs", 4, "fan stopped"), ("snmp_traps", 0, "coldStart")]


def test_model_option_applies_to_narratives_classification_and_runbook(
    run, make, warehouse, monkeypatch
):
    def stub_model(prompts, labels=None, **_):
        return [labels[-1] if labels else "all quiet"] * len(prompts)

    monkeypatch.setitem(sys.modules, "stand_in", SimpleNamespace(answer=stub_model))
    warehouse.table("netflow_v9").append(make.flows([make_flow(in_bytes=2**30)]))
    warehouse.table("netflow_ocsf_stream")
    common_args = f"{warehouse.location} --model stand_in:answer"
    assert "all quiet" in run(f"query threat_narrative {common_args}")
    assert "DNS Anomaly" in run(f"query classify_conversations {common_args}")
    run(f"daily-runbook --warehouse {common_args}")
    model_calls = warehouse.spark.read.parquet(
        warehouse.folder("reports", "model_calls")
    )
    assert collect_sorted_tuples(model_calls, "answer") == [
        ("DNS Anomaly",),
        ("all quiet",),
        ("all quiet",),
    ]
