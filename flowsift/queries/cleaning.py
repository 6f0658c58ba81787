"""Queries that deduplicate or sessionize flow records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsift.operators import dedupe
from flowsift.queries.snapshot import read_flows
from flowsift.schemas import FLOW_KEY, FLOWS

_ALL = ", ".join(FLOWS.names)
_CONTENT = ", ".join(name for name in FLOWS.names if name != "ingestion_time")
_GREATEST_FIRST = ", ".join(f"{name} DESC NULLS LAST" for name in FLOWS.names)


def dedupe_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate flows by primary key, with each key's original row count in `copies`."""
    return dedupe.dedupe_flows(read_flows(spark, data_dir))


DEDUPE_FLOWS_SQL = f"""
    SELECT *, count(*) OVER same_key AS copies
    FROM netflow_v9
    WINDOW same_key AS (PARTITION BY {", ".join(FLOW_KEY)})
    QUALIFY row_number() OVER (same_key ORDER BY {_GREATEST_FIRST}) = 1
"""


def drop_resent_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop retransmitted flow records, with each flow's original row count in `copies`."""
    return dedupe.drop_resent_flows(read_flows(spark, data_dir))


DROP_RESENT_FLOWS_SQL = f"""
    WITH marked AS (
        SELECT *, ingestion_time - lag(ingestion_time)
            OVER (PARTITION BY {_CONTENT} ORDER BY ingestion_time) <= INTERVAL 5 MINUTE AS resent
        FROM (SELECT *, count(*) AS copies FROM netflow_v9 GROUP BY ALL)
    ), traced AS (
        SELECT {_CONTENT}, copies, max(ingestion_time) FILTER (resent IS NOT TRUE)
            OVER (PARTITION BY {_CONTENT} ORDER BY ingestion_time NULLS FIRST) AS ingestion_time
        FROM marked
    )
    SELECT {_ALL}, sum(copies)::BIGINT AS copies FROM traced GROUP BY ALL
"""


def flow_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each router's periodic flow records into sessions."""
    return dedupe.sessionize_flows(read_flows(spark, data_dir))


FLOW_SESSIONS_SQL = """
    WITH records AS (
        SELECT struct_pack(agent_host, src_ip, dst_ip, src_port, dst_port, protocol) AS ends,
            flow_start_ms, flow_end_ms, max(in_bytes) AS in_bytes, max(in_packets) AS in_packets
        FROM netflow_v9 WHERE flow_end_ms >= flow_start_ms GROUP BY ALL
    ), marked AS (
        SELECT *, flow_start_ms::HUGEINT - max(flow_end_ms) OVER (
            PARTITION BY ends ORDER BY flow_start_ms, flow_end_ms
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 15000 AS opens
        FROM records
    ), numbered AS (
        SELECT *, count(*) FILTER (opens)
            OVER (PARTITION BY ends ORDER BY flow_start_ms, flow_end_ms) AS session
        FROM marked
    )
    SELECT unnest(ends), min(flow_start_ms) AS start_ms, max(flow_end_ms) AS end_ms,
        count(*) AS records, sum(in_bytes)::BIGINT AS total_bytes,
        sum(in_packets)::BIGINT AS total_packets
    FROM numbered GROUP BY ends, session
"""


def double_counted_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each router's flows and bytes that were also reported by another router."""
    return dedupe.double_counted_traffic(read_flows(spark, data_dir))


DOUBLE_COUNTED_TRAFFIC_SQL = """
    WITH reports AS (
        SELECT to_json((src_ip, dst_ip, src_port, dst_port, protocol, flow_start_ms, flow_end_ms))
            AS flow, agent_host, max(in_bytes) AS size
        FROM netflow_v9
        WHERE agent_host <> '' AND flow_start_ms IS NOT NULL AND flow_end_ms IS NOT NULL
        GROUP BY ALL
    )
    SELECT agent_host, count(*) AS distinct_flows, count(*) FILTER (routers > 1) AS shared_flows,
        count(*) FILTER (agent_host <> credited) AS redundant_flows,
        coalesce(sum(size) FILTER (agent_host <> credited), 0)::BIGINT AS redundant_bytes
    FROM reports
    JOIN (SELECT flow, count(*) AS routers, min(agent_host) AS credited FROM reports GROUP BY flow)
        USING (flow)
    GROUP BY agent_host
"""
