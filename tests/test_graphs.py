from itertools import pairwise
from random import Random

import numpy as np
import pytest

from flowsift.operators import graphs
from flowsift.queries.security import host_dependency_rank
from tests.builders import (
    time_at,
    collect_dicts,
    make_flow,
    is_internal,
    collect_as_map,
    read_snapshot_rows,
    collect_sorted_tuples,
)


def make_ssh_flow(source: int, target: int, minute: int = 0) -> dict:
    endpoints = {"src_ip": f"10.0.0.{source}", "dst_ip": f"10.0.0.{target}"}
    return make_flow(**endpoints, dst_port=22, ingestion_time=time_at(minutes=minute))


def assert_is_page_rank(result, edges: set[tuple[str, str]]) -> None:
    hosts = sorted({host for edge in edges for host in edge})
    adjacency = np.array(
        [[(caller, callee) in edges for caller in hosts] for callee in hosts]
    )
    n, out_degrees = len(hosts), adjacency.sum(axis=0)
    transition_matrix = np.where(
        out_degrees > 0, adjacency / np.maximum(out_degrees, 1), 1 / n
    )
    expected_scores = np.linalg.solve(
        np.eye(n) - 0.85 * transition_matrix, np.full(n, 0.15 / n)
    )

    ranks = sorted(collect_dicts(result), key=lambda row: row["ip"])
    assert [(row["ip"], row["callers"], row["callees"]) for row in ranks] == list(
        zip(hosts, adjacency.sum(axis=1), out_degrees)
    )
    assert [row["score"] for row in ranks] == pytest.approx(expected_scores, rel=0.001)
    assert sum(row["score"] for row in ranks) == pytest.approx(1)


def test_long_chain_forms_one_connected_component(make):
    chain = Random(1).sample(range(100, 250), 150)
    flows = make.flows(
        [
            *(make_ssh_flow(a, b) for a, b in pairwise(chain)),
            make_ssh_flow(9, 8),
            make_ssh_flow(8, 9),
            make_ssh_flow(7, 7),
        ]
    )
    groups = collect_sorted_tuples(
        graphs.admin_access_groups(flows), "group_id", "group_size"
    )
    assert groups == [("10.0.0.100", 150)] * 150 + [("10.0.0.8", 2)] * 2


def test_earlier_arrival_via_longer_path_extends_reachability(make):
    direct_path = [make_ssh_flow(1, 5, 50)]
    indirect_path = [
        make_ssh_flow(1, 2, 1),
        make_ssh_flow(2, 3, 2),
        make_ssh_flow(3, 5, 3),
    ]
    other_hops = [
        make_ssh_flow(5, 6, 4),
        make_ssh_flow(6, 7, 4),
        make_ssh_flow(6, 1, 9),
        make_ssh_flow(8, 1, 1),
    ]
    exfiltration_flow = make_flow(in_bytes=10**7 + 1)
    reachable_hosts = graphs.compromise_reach(
        make.flows([exfiltration_flow, *direct_path, *indirect_path, *other_hops])
    )
    arrival_minutes = {2: 1, 3: 2, 5: 3, 6: 4}
    assert collect_as_map(reachable_hosts, "ip", "reached_at") == {"10.0.0.1": None} | {
        f"10.0.0.{host}": time_at(minutes=minute)
        for host, minute in arrival_minutes.items()
    }


def test_earlier_arrival_via_longer_path_propagates_to_downstream_hosts(make):
    long_path = [make_ssh_flow(host, host + 1, host) for host in range(1, 20)]
    short_path = [make_ssh_flow(1, 15, 100), make_ssh_flow(15, 16, 101)]
    reachable_hosts = graphs.compromise_reach(
        make.flows([make_flow(in_bytes=10**7 + 1), *long_path, *short_path])
    )
    assert collect_as_map(
        reachable_hosts.filter("NOT is_suspect"), "ip", "reached_at"
    ) == {f"10.0.0.{host}": time_at(minutes=host - 1) for host in range(2, 21)}


def test_page_rank_converges_with_two_host_rank_sink(make):
    flows = [
        make_ssh_flow(1, 2),
        make_ssh_flow(2, 1),
        make_ssh_flow(3, 4),
        *(make_ssh_flow(client, 1) for client in range(3, 40)),
    ]
    edges = {(row["src_ip"], row["dst_ip"]) for row in flows}
    assert_is_page_rank(graphs.host_dependency_rank(make.flows(flows)), edges)


def test_page_rank_matches_exact_solution(spark, data_dir):
    edges = {
        (row["src_ip"], row["dst_ip"])
        for row in read_snapshot_rows(data_dir, "netflow_v9")
        if is_internal(row["src_ip"]) and is_internal(row["dst_ip"])
        if row["src_ip"] != row["dst_ip"] and 1 <= (row["dst_port"] or 0) <= 32767
    }
    assert_is_page_rank(host_dependency_rank(spark, data_dir), edges)
