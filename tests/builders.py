"""Helpers for building small test tables and collecting results."""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO
from ipaddress import IPv4Address
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from flowsift.schemas import TABLES
from tests.comparison import SNAPSHOT_TABLES

BASE_TIME = datetime(2024, 1, 17, tzinfo=UTC)
LINK_OIDS = {"down": ".1.3.6.1.6.3.1.1.5.3", "up": ".1.3.6.1.6.3.1.1.5.4"}


def time_at(**offset: float) -> datetime:
    """Return `BASE_TIME` plus an offset given as `timedelta` keyword arguments."""
    return BASE_TIME + timedelta(**offset)


def is_internal(address: str | None) -> bool:
    """Return whether an address has an RFC 1918 prefix."""
    return bool(re.match(r"(10|192\.168|172\.(1[6-9]|2[0-9]|3[01]))\.", address or ""))


def make_flow(**columns) -> dict:
    """Build a default outbound HTTPS flow with the given column overrides."""
    defaults = {
        "src_ip": "10.0.0.1",
        "dst_ip": "203.0.113.1",
        "src_port": 40000,
        "dst_port": 443,
        "protocol": 6,
        "protocol_name": "tcp",
        "in_bytes": 100,
        "in_packets": 1,
        "agent_host": "10.9.9.9",
        "ingestion_time": BASE_TIME,
    }
    return defaults | columns


def link_trap(state: str, time: datetime | None, **columns) -> dict:
    """Build a linkDown or linkUp trap for interface 1."""
    trap = {
        "trap_oid": LINK_OIDS[state],
        "agent_address": "10.9.9.9",
        "varbinds": '{"ifIndex": 1}',
    }
    return trap | {"ingestion_time": time} | columns


def make_metric(kind, tags: dict | None = None, **fields) -> dict:
    """Build a collector metric with telemetry type `kind`."""
    return {"tags": {"telemetry_type": kind, **(tags or {})}, "fields": fields}


def make_payload(payload_id: int, body, **columns) -> dict:
    """Build a collector payload. A non-string body is serialized as JSON."""
    text = body if isinstance(body, str) else json.dumps(body)
    return {"payload_id": payload_id, "received_at": BASE_TIME, "body": text} | columns


def make_v5_record(
    src="10.0.0.1", dst="192.0.2.1", size=100, first=0, last=0, protocol=6
) -> bytes:
    """Build a 48-byte NetFlow v5 record."""
    addresses = (int(IPv4Address(address)) for address in (src, dst, "192.0.2.254"))
    interfaces = (1, 2)
    counters = (2, size, first, last)
    ports = (65535, 53)
    as_numbers = (7, 8)
    fields = (
        *addresses,
        *interfaces,
        *counters,
        *ports,
        27,
        protocol,
        192,
        *as_numbers,
    )
    return struct.pack(">3I2H4I2Hx3B2H4x", *fields)


def make_v5_packet(
    *records: bytes, version=5, count=None, uptime=0, seconds=0, sequence=0, engine=0
):
    """Build a NetFlow v5 datagram with an export time of `seconds` plus 1.9 ms."""
    count = len(records) if count is None else count
    header = (version, count, uptime, seconds, 1_900_000, sequence, 1, engine, 0)
    return struct.pack(">2H4I2BH", *header) + b"".join(records)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of a standard table. Omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name]))


def write_snapshot(folder: Path, **tables: list[dict]) -> str:
    """Write a snapshot folder. Omitted tables are written empty."""
    for name in SNAPSHOT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_snapshot_rows(data_dir: str, name: str) -> list[dict]:
    """Read the rows of a snapshot table without Spark."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def corrupt_files(files: Iterable[Path]) -> None:
    """Corrupt data files for a test, so that any job which opens one fails."""
    assert [
        file.write_bytes(b"not parquet") for file in files
    ], "there was nothing to ruin"


class DataFrameFactory:
    """Creates DataFrames with the standard table schemas from dictionaries."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def table(self, name: str, rows) -> DataFrame:
        return self.spark.createDataFrame(make_arrow_table(name, rows), TABLES[name])

    def flows(self, rows) -> DataFrame:
        return self.table("netflow_v9", rows)

    def logs(self, rows) -> DataFrame:
        return self.table("event_logs", rows)

    def traps(self, rows) -> DataFrame:
        return self.table("snmp_traps", rows)

    def posts(self, *bodies) -> DataFrame:
        return self.table(
            "collector_payloads",
            [make_payload(n, body) for n, body in enumerate(bodies)],
        )


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, preserving row order, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = (
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_as_map(df: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect a dictionary mapping `key_col` to `value_col`. Keys must be unique."""
    pairs = collect_sorted_tuples(df, key_col, value_col)
    assert len(dict(pairs)) == len(pairs), f"{key_col} is not unique"
    return dict(pairs)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including the details of each operator."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the input columns of each shuffle, excluding shuffles that build a Bloom filter."""
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(df))
    return [
        set(re.findall(r"(\w+)#", names)) for names in inputs if "bit_or" not in names
    ]
