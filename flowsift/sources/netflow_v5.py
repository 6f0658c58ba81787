"""Decode captured NetFlow v5 datagrams using only native Spark expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsift.functions.services import protocol_name
from flowsift.schemas import FLOWS

HEADER_BYTES = 24
RECORD_BYTES = 48
MAX_RECORDS = 30

# Wire format: (offset, length) in bytes of each unsigned, big-endian field.
HEADER_FIELDS = {
    "version": (0, 2),
    "count": (2, 2),
    "uptime": (4, 4),
    "seconds": (8, 4),
    "nanoseconds": (12, 4),
    "sequence": (16, 4),
    "engine_type": (20, 1),
    "engine_id": (21, 1),
    "sampling": (22, 2),
}
RECORD_FIELDS = {
    "src_ip": (0, 4),
    "dst_ip": (4, 4),
    "next_hop": (8, 4),
    "input_snmp": (12, 2),
    "output_snmp": (14, 2),
    "in_packets": (16, 4),
    "in_bytes": (20, 4),
    "first": (24, 4),
    "last": (28, 4),
    "src_port": (32, 2),
    "dst_port": (34, 2),
    "tcp_flags": (37, 1),
    "protocol": (38, 1),
    "tos": (39, 1),
    "src_as": (40, 2),
    "dst_as": (42, 2),
}


def filter_valid_packets(packets: DataFrame) -> DataFrame:
    """Return the valid datagrams with their header fields added as columns."""
    return _unpack_fields(
        packets.filter(_rejection_reason().isNull()), "0", HEADER_FIELDS
    )


def filter_rejected_packets(packets: DataFrame) -> DataFrame:
    """Return the datagrams that cannot be decoded, with a `reason` column."""
    return packets.withColumn("reason", _rejection_reason()).filter(
        F.col("reason").isNotNull()
    )


def decode_netflow_v5(packets: DataFrame) -> DataFrame:
    """Decode valid datagrams into one flow per record, with `packet_id` and `record_no` first."""
    records = filter_valid_packets(packets).selectExpr(
        "*",
        f"explode(slice(sequence(0, {MAX_RECORDS - 1}), 1, int(count))) AS record_no",
    )
    start_ms = _uptime_to_epoch_millis("first")
    end_ms = _uptime_to_epoch_millis("last")
    flows = _unpack_fields(
        records, f"{HEADER_BYTES} + {RECORD_BYTES} * record_no", RECORD_FIELDS
    )
    flows = flows.withColumns(
        {
            **{name: _format_ipv4(name) for name in ("src_ip", "dst_ip", "next_hop")},
            "protocol_name": protocol_name(F.col("protocol").cast("int")),
            "flow_start_ms": start_ms,
            "flow_end_ms": end_ms,
            "flow_duration_ms": end_ms - start_ms,
            "ingestion_time": F.col("received_at"),
        }
    )
    return flows.select(
        "packet_id", "record_no", *(F.col(f.name).cast(f.dataType) for f in FLOWS)
    )


def _rejection_reason() -> Column:
    def read_header_field(name: str) -> Column:
        offset, length = HEADER_FIELDS[name]
        return F.expr(_decode_integer_sql(str(offset), length))

    packet_size = F.length("packet")
    record_count = read_header_field("count")
    return (
        F.when(packet_size.isNull() | (packet_size < HEADER_BYTES), "short_header")
        .when(read_header_field("version") != 5, "wrong_version")
        .when(record_count > MAX_RECORDS, "too_many_records")
        .when(
            packet_size < HEADER_BYTES + RECORD_BYTES * record_count,
            "truncated_records",
        )
    )


def _decode_integer_sql(offset: str, length: int) -> str:
    return f"bigint(conv(hex(substring(packet, {offset} + 1, {length})), 16, -10))"


def _unpack_fields(
    df: DataFrame, base: str, fields: Mapping[str, tuple[int, int]]
) -> DataFrame:
    """Decode `fields` into columns, with offsets relative to byte `base` of the packet.

    Converting bytes to integers is expensive, so it is done once per 8-byte word and the fields
    are extracted with bit masks. No NetFlow v5 field crosses a word boundary.
    """
    word_indices = sorted({offset // 8 for offset, _ in fields.values()})
    word_exprs = [
        f"{_decode_integer_sql(f'{base} + {8 * i}', 8)} AS word_{i}"
        for i in word_indices
    ]
    field_exprs = [
        f"shiftright(word_{offset // 8}, {8 * (8 - offset % 8 - length)}) & {256**length - 1}L"
        f" AS `{name}`"
        for name, (offset, length) in fields.items()
    ]
    return df.selectExpr("*", *word_exprs).selectExpr(
        *(f"`{c}`" for c in df.columns), *field_exprs
    )


def _format_ipv4(address: str) -> Column:
    octets = (f"string(shiftright({address}, {bits}) & 255)" for bits in (24, 16, 8, 0))
    return F.expr(f"concat_ws('.', {', '.join(octets)})")


def _uptime_to_epoch_millis(uptime_field: str) -> Column:
    """Convert uptime to epoch milliseconds using the header time, handling 32-bit wraparound."""
    export_time_ms = F.expr("seconds * 1000 + nanoseconds div 1000000")
    delta_ms = F.col(uptime_field) - F.col("uptime")
    return export_time_ms + F.pmod(delta_ms + 2**31, F.lit(2**32)) - 2**31
