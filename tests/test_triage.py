"""Tests for triage prompts, risk classification and narratives. All models are stubs."""

import os

import pytest
from pyspark.errors import PythonException

from flowsift.operators import narratives, triage
from flowsift.schemas import HIGH_VOLUME
from tests.builders import (
    collect_dicts,
    make_flow,
    collect_as_map,
    collect_sorted_tuples,
)

MB = 2**20


@pytest.fixture
def echo():
    def model(prompts, max_tokens, temperature):
        return [
            f"{os.getpid()}|{max_tokens}|{temperature}|{prompt}" for prompt in prompts
        ]

    return model


@pytest.fixture
def troubled(make):
    port_scan_flows = [
        make_flow(src_ip="192.0.2.9", dst_ip="10.0.0.2", dst_port=port)
        for port in range(51)
    ]
    return make.flows(
        [
            *port_scan_flows,
            make_flow(in_bytes=200 * MB),
            make_flow(src_ip=None, in_bytes=300 * MB),
        ]
    )


def test_findings_are_ranked_and_exclude_null_source_ips(troubled):
    (prompt_row,) = collect_dicts(
        triage.build_handoff_prompt(triage.top_threats(troubled))
    )
    assert prompt_row["findings"].splitlines() == [
        "IP: 192.0.2.9 (External) - 51 unique ports, 1 targets, 0.0 MB transferred, 51 flows",
        "IP: 10.0.0.1 (Internal) - 1 unique ports, 1 targets, 200.0 MB transferred, 1 flows",
    ]
    assert prompt_row["line_count"] == 2 and prompt_row["prompt"].endswith(
        prompt_row["findings"]
    )


def test_rule_based_classification_covers_all_labels(make):
    flows_df = make.flows(
        [
            make_flow(dst_port=53, in_bytes=200 * MB),
            make_flow(dst_port=443, in_bytes=2**44),
            *[make_flow(dst_port=9001, in_bytes=MB)] * 51,
            make_flow(dst_port=2049, dst_ip="10.0.0.2", in_bytes=200 * MB),
            make_flow(dst_port=80, in_bytes=5_000_001),
            make_flow(dst_port=81, in_bytes=5_000_000),
            make_flow(dst_port=None, in_bytes=200 * MB),
        ]
    )
    classified_df = triage.classify_conversations(triage.top_conversations(flows_df))
    assert collect_as_map(classified_df, "dst_port", "risk_classification") == {
        53: "DNS Anomaly",
        443: "Potential Data Exfiltration",
        9001: "Possible C2 Communication",
        2049: "High Volume - Investigate",
        80: "Normal Traffic",
        None: None,
    }
    assert collect_as_map(classified_df, "dst_port", "description")[443] == (
        "Internal IP 10.0.0.1 sent 16777216.00 MB to External IP 203.0.113.1 "
        "on port 443/tcp across 1 flows"
    )


def test_model_receives_only_top_conversations_with_descriptions(make):
    def model(texts, labels):
        assert all("port 9/" in text for text in texts)
        return [labels[1]] * len(texts)

    flows_df = make.flows(
        make_flow(dst_port=port, in_bytes=(port or 10) * 9 * MB)
        for port in (7, 8, 9, None)
    )
    classified_df = triage.classify_conversations(
        triage.top_conversations(flows_df, k=2), model
    )
    assert collect_as_map(classified_df, "dst_port", "risk_classification") == {
        9: HIGH_VOLUME,
        None: None,
    }


def test_invalid_model_label_fails_job(troubled):
    conversations_df = triage.top_conversations(troubled)
    with pytest.raises(PythonException, match="not among"):
        triage.classify_conversations(
            conversations_df, lambda texts, labels: texts
        ).collect()


def test_narrative_model_receives_prompt_and_settings_on_executor(troubled, echo):
    threats_df = triage.top_threats(troubled)
    posture_df = triage.security_posture(troubled)
    for narrative_df, prompt_df, temperature in (
        (
            narratives.threat_narrative(threats_df, echo),
            triage.build_handoff_prompt(threats_df),
            "0.3",
        ),
        (
            narratives.posture_narrative(posture_df, echo),
            triage.build_posture_prompt(posture_df),
            "0.2",
        ),
    ):
        ((text, author),) = collect_sorted_tuples(narrative_df)
        worker_pid, *call_args = text.split("|")
        assert (call_args, author) == (
            ["1024", temperature, prompt_df.first().prompt],
            "model",
        )
        assert int(worker_pid) != os.getpid()


def test_narrative_model_is_skipped_for_empty_input(make, echo):
    narrative_df = narratives.posture_narrative(
        triage.security_posture(make.flows([])), echo
    )
    assert collect_sorted_tuples(narrative_df, "narrative") == [(None,)]


def test_narratives_fall_back_to_rules_without_model(troubled):
    ((handoff, author),) = collect_sorted_tuples(
        narratives.threat_narrative(triage.top_threats(troubled))
    )
    port_scan_line, transfer_line = handoff.splitlines()
    assert (
        "192.0.2.9 tried 51 ports" in port_scan_line
        and "10.0.0.1 sent 200.0 MB" in transfer_line
    )
    ((summary, _),) = collect_sorted_tuples(
        narratives.posture_narrative(triage.security_posture(troubled))
    )
    assert summary.startswith("Risk level: Medium.") and "Action:" in summary
    assert author == "rules"
