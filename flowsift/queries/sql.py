"""DuckDB SQL fragments shared across the query statements.

These are intentionally independent of the Spark expressions, so the two can be cross-checked.
"""

AS_OF = "current_timestamp"
LAST_HOUR = f"ingestion_time > {AS_OF} - INTERVAL 1 HOUR"
IS_DNS = "dst_port IN (53, 853, 5353)"

_PRIVATE_PATTERNS = {
    "runbook": r"10\.|192\.168\.",
    "batch": r"10\.|192\.168\.|172\.16\.",
    "stream": r"10\.|192\.168\.|172\.(1[6-9]\.|2|3[01]\.)",
    "rfc1918": r"10\.|192\.168\.|172\.(1[6-9]|2[0-9]|3[01])\.",
}


def is_private(address: str, profile: str = "rfc1918") -> str:
    """Return a SQL predicate that checks whether an address is private under `profile`."""
    return f"regexp_matches({address}, '^({_PRIVATE_PATTERNS[profile]})')"


def ip_type(address: str, profile: str = "runbook") -> str:
    """Return SQL that classifies an address as 'Internal' or 'External'."""
    return (
        f"CASE WHEN {is_private(address, profile)} THEN 'Internal' ELSE 'External' END"
    )


def direction_id(profile: str) -> str:
    """Return SQL for a flow's OCSF direction ID."""
    return (
        f"CASE WHEN {is_private('src_ip', profile)} THEN 2 "
        f"WHEN {is_private('dst_ip', profile)} THEN 1 ELSE 0 END"
    )


def direction(profile: str) -> str:
    """Return SQL for a flow's OCSF direction label."""
    return f"['Unknown', 'Inbound', 'Outbound'][1 + {direction_id(profile)}]"


def round_quotient(numerator: str, denominator: str | int, digits: int) -> str:
    """Return SQL that divides and rounds half away from zero using integer arithmetic."""
    num = f"({numerator})::HUGEINT"
    denom = f"nullif({denominator}, 0)::HUGEINT"
    scale = 10**digits
    return f"(sign({num}) * ((abs({num}) * {2 * scale} + {denom}) // (2 * {denom})) / {scale})"


def compact_json(*columns: str) -> str:
    """Return SQL that serializes columns to a JSON object, omitting nulls."""
    members = ", ".join(
        f"""'"{name}":' || to_json({name})::VARCHAR""" for name in columns
    )
    return f"'{{' || concat_ws(',', {members}) || '}}'"


TOTAL_MB = f"{round_quotient('sum(in_bytes)', 2**20, 2)} AS total_mb"
TOTAL_GB = f"{round_quotient('sum(in_bytes)', 2**30, 2)} AS total_gb"
TOTAL_BYTES = "sum(in_bytes)::BIGINT AS total_bytes"
TOTAL_PACKETS = "sum(in_packets)::BIGINT AS total_packets"
IS_ADMIN = (
    f"{is_private('src_ip')} AND {is_private('dst_ip')} AND src_ip <> dst_ip "
    "AND dst_port IN (22, 445, 3389, 5985)"
)
IS_OUTBOUND = (
    f"{is_private('src_ip', 'runbook')} AND NOT {is_private('dst_ip', 'runbook')}"
)

LINK_TRAPS = """
    SELECT agent_address, if_index, trap_oid LIKE '%.4' AS is_up, ingestion_time
    FROM (
        SELECT *, CASE WHEN json_valid(varbinds) THEN varbinds ->> 'ifIndex' END AS digits,
            CASE WHEN regexp_full_match(digits, '-?[0-9]+') THEN try_cast(digits AS INT) END
                AS if_index
        FROM snmp_traps
    )
    WHERE trap_oid IN ('.1.3.6.1.6.3.1.1.5.3', '.1.3.6.1.6.3.1.1.5.4')
        AND agent_address <> '' AND ingestion_time IS NOT NULL AND if_index IS NOT NULL
"""


def metric_text(*paths: str) -> str:
    """Return SQL for a metric's first non-null value among `paths` as text, defaulting to ''."""
    return "coalesce(" + "".join(f"metric ->> '$.{path}', " for path in paths) + "'')"


def metric_integer(field: str, sql_type: str) -> str:
    """Return SQL that casts a metric field to an integer, yielding null if it is invalid."""
    value = f"(metric ->> '$.fields.{field}')"
    return f"""CASE
        WHEN regexp_full_match({value}, '[+-]?[0-9]+') THEN try_cast({value} AS {sql_type})
        WHEN json_type(metric, '$.fields.{field}') = 'DOUBLE'
            THEN try_cast(trunc({value}::DOUBLE) AS {sql_type}) END"""


def _invalid_field_clause(telemetry_type: str, field: str, sql_type: str) -> str:
    return (
        f"WHEN kind = '{telemetry_type}' AND (metric ->> '$.fields.{field}') IS NOT NULL "
        f"AND {metric_integer(field, sql_type)} IS NULL THEN '{field}'"
    )


METRICS = f"""
    SELECT payload_id, metric_no, received_at, metric,
        CASE WHEN json_type(metric, '$.tags.telemetry_type') = 'VARCHAR'
            THEN metric ->> '$.tags.telemetry_type' END AS kind,
        CASE {_invalid_field_clause("netflow", "src_port", "INT")}
            {_invalid_field_clause("netflow", "dst_port", "INT")}
            {_invalid_field_clause("netflow", "in_bytes", "BIGINT")}
            {_invalid_field_clause("netflow", "in_packets", "BIGINT")}
            WHEN kind = 'netflow'
                AND json_type(metric, '$.fields.protocol') NOT IN ('VARCHAR', 'NULL')
                THEN 'protocol'
            {_invalid_field_clause("syslog", "severity_code", "INT")}
            {_invalid_field_clause("syslog", "facility_code", "INT")}
        END AS bad_field
    FROM (
        SELECT payload_id, received_at, unnest(items) AS metric,
            (generate_subscripts(items, 1) - 1)::INT AS metric_no
        FROM (
            SELECT *, CASE
                WHEN NOT json_valid(body) THEN NULL
                WHEN json_type(body, '$.metrics') = 'ARRAY' THEN json_extract(body, '$.metrics[*]')
                WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
                ELSE [body::JSON] END AS items
            FROM collector_payloads
        )
    )
"""


def decode_uint(hex_digits: str, offset: int, length: int) -> str:
    """Return SQL that decodes a big-endian unsigned integer at a byte offset in a hex string."""
    return f"try_cast('0x' || substr({hex_digits}, {2 * offset + 1}, {2 * length}) AS BIGINT)"


def decode_ipv4(hex_digits: str, offset: int) -> str:
    """Return SQL that decodes an IPv4 address at a byte offset in a hex string."""
    return " || '.' || ".join(
        decode_uint(hex_digits, offset + octet, 1) for octet in range(4)
    )


PACKET_HEADERS = f"""
    SELECT *,
        {decode_uint("digits", 0, 2)} AS version,
        {decode_uint("digits", 2, 2)} AS record_count,
        {decode_uint("digits", 4, 4)} AS uptime,
        {decode_uint("digits", 8, 4)} AS seconds,
        {decode_uint("digits", 12, 4)} AS nanoseconds,
        {decode_uint("digits", 16, 4)} AS sequence,
        {decode_uint("digits", 20, 1)}::INT AS engine_type,
        {decode_uint("digits", 21, 1)}::INT AS engine_id
    FROM (SELECT *, hex(packet) AS digits FROM netflow_packets)
"""

VALID_PACKETS = f"""
    SELECT * FROM ({PACKET_HEADERS})
    WHERE version = 5 AND record_count <= 30 AND octet_length(packet) >= 24 + 48 * record_count
"""

INGESTION_MILLIS = (
    "epoch_us(time_bucket(INTERVAL 1 MILLISECOND, ingestion_time)) // 1000"
)
EVENT_MILLIS = f"coalesce({INGESTION_MILLIS}, epoch_ms({AS_OF}))"

_CLASSIFICATION = """
    activity_id: 6, activity_name: 'Traffic', category_uid: 4, category_name: 'Network Activity',
    class_uid: 4001, class_name: 'Network Activity', type_uid: 400106::BIGINT,
    severity_id: 1, severity: 'Informational', status_id: 1, status: 'Success'
"""
_ENDPOINT_COLUMNS = ("src_ip", "dst_ip", "src_port", "dst_port")
_MEASURE_COLUMNS = ("protocol_name", "in_bytes", "in_packets", "tcp_flags")


def nested_events(profile: str) -> str:
    """Return a query that maps each flow to a nested OCSF event."""
    return f"""
        SELECT {_CLASSIFICATION}, {EVENT_MILLIS} AS time, flow_duration_ms AS duration,
            {{ip: src_ip, port: src_port, autonomous_system: {{number: src_as}}}} AS src_endpoint,
            {{ip: dst_ip, port: dst_port, autonomous_system: {{number: dst_as}}}} AS dst_endpoint,
            {{protocol_num: protocol, protocol_name: lower(protocol_name),
                direction_id: {direction_id(profile)}, direction: {direction(profile)},
                tcp_flags: tcp_flags}} AS connection_info,
            {{bytes_in: in_bytes, packets_in: in_packets}} AS traffic,
            {{version: '1.3.0', logged_time: {EVENT_MILLIS}, product: {{name: 'NetFlow',
                vendor_name: 'Example', feature: {{name: 'Flexible NetFlow'}}}}}} AS metadata,
            {compact_json(*_ENDPOINT_COLUMNS, "protocol", *_MEASURE_COLUMNS, "tos", "agent_host", "host")} AS raw_data
        FROM netflow_v9
    """


def bronze_rows(flows: str) -> str:
    """Return a query that maps flows to the bronze layer."""
    return f"""
        SELECT * RENAME (protocol AS protocol_num, host AS collector_host)
        FROM (
            SELECT src_ip, dst_ip, src_port, dst_port, protocol, protocol_name, in_bytes,
                in_packets, tcp_flags, tos, flow_duration_ms, src_as, dst_as, agent_host, host,
                ingestion_time
            FROM {flows}
        )
    """


def silver_rows(flows: str, profile: str) -> str:
    """Return a query that maps flows to the silver layer."""
    return f"""
        SELECT * REPLACE (lower(protocol_name) AS protocol_name),
            {direction_id(profile)} AS direction_id, {direction(profile)} AS direction
        FROM ({bronze_rows(flows)})
    """


def gold_rows(flows: str, profile: str) -> str:
    """Return a query that maps flows to the gold layer."""
    return f"""
        SELECT {_CLASSIFICATION}, "time": {INGESTION_MILLIS}, duration: flow_duration_ms,
            src_endpoint__ip: src_ip, src_endpoint__port: src_port,
            src_endpoint__autonomous_system__number: src_as,
            dst_endpoint__ip: dst_ip, dst_endpoint__port: dst_port,
            dst_endpoint__autonomous_system__number: dst_as,
            connection_info__protocol_num: protocol_num,
            connection_info__protocol_name: protocol_name,
            connection_info__direction_id: direction_id, connection_info__direction: direction,
            connection_info__tcp_flags: tcp_flags,
            traffic__bytes_in: in_bytes, traffic__packets_in: in_packets,
            metadata__version: '1.3.0', metadata__logged_time: {INGESTION_MILLIS},
            metadata__product__name: 'NetFlow', metadata__product__vendor_name: 'Example',
            metadata__product__feature__name: 'Flexible NetFlow',
            raw_data: {compact_json(*_ENDPOINT_COLUMNS, "protocol_num", *_MEASURE_COLUMNS, "agent_host")}
        FROM ({silver_rows(flows, profile)})
    """


SOURCE_STATS = """
    SELECT src_ip, count(DISTINCT dst_port) AS ports, count(DISTINCT dst_ip) AS targets,
        count(*) AS flows, sum(in_bytes) AS sent
    FROM netflow_v9 GROUP BY src_ip
"""

DNS_RISKS = """
    if(count(*) > 2000, '🔴 High Volume', if(count(*) > 500, '🟠 Elevated', '🟢 Normal'))
        AS volume_risk,
    if(avg(in_bytes) > 200, '⚠️ Possible Tunneling', '✅ Normal') AS tunneling_risk
"""


def scan_risk(port_count: str) -> str:
    """Return SQL that maps a scan's port count to a risk level."""
    return f"if({port_count} > 100, '🔴 Critical', if({port_count} > 50, '🟠 High', '🟡 Medium'))"


def hour_status(value: str) -> str:
    """Return SQL that maps an hourly value's z-score to an anomaly status."""
    z_score = (
        f"({value} - avg({value}) OVER ()) / nullif(stddev_samp({value}) OVER (), 0)"
    )
    return (
        f"if({z_score} > 2, '🔴 Anomaly', if({z_score} > 1, '🟠 Warning', '🟢 Normal'))"
    )


def bind_as_of(statement: str, timestamp: str) -> str:
    """Replace `current_timestamp` in a statement with a fixed ISO 8601 timestamp."""
    return statement.replace(AS_OF, f"TIMESTAMPTZ '{timestamp}'")
