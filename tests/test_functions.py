from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from flowsift.functions import addresses, numbers, services, times
from flowsift.functions.text import render_template
from tests.builders import collect_dicts, make_flow, collect_as_map

PRIVATE_PROFILES_BY_ADDRESS = {
    "10.1.1.10": ["runbook", "batch", "stream", "rfc1918"],
    "192.168.1.10": ["runbook", "batch", "stream", "rfc1918"],
    "172.16.0.10": ["batch", "stream", "rfc1918"],
    "172.20.1.5": ["stream", "rfc1918"],
    "172.31.0.1": ["stream", "rfc1918"],
    "172.2.0.1": ["stream"],
    "172.217.14.99": ["stream"],
    "172.32.0.1": [],
    "100.1.1.1": [],
    " 10.1.1.1": [],
    "": [],
}


def evaluate(spark, *expressions):
    columns = [
        expression.alias(f"c{index}") for index, expression in enumerate(expressions)
    ]
    return list(collect_dicts(spark.range(1).select(*columns))[0].values())


@pytest.mark.parametrize("profile", addresses.PRIVATE_PREFIXES)
def test_is_private_classifies_addresses_by_profile(make, profile):
    flows = make.flows(
        make_flow(src_ip=address) for address in [*PRIVATE_PROFILES_BY_ADDRESS, None]
    )
    result = flows.withColumn("private", addresses.is_private("src_ip", profile))
    expected = {
        address: profile in profiles
        for address, profiles in PRIVATE_PROFILES_BY_ADDRESS.items()
    }
    assert collect_as_map(result, "src_ip", "private") == expected | {None: None}


def test_rejects_unknown_profile():
    with pytest.raises(ValueError, match="unknown address profile"):
        addresses.direction_sql("office")


def test_rounded_ratio_rounds_half_up_without_floating_point_error(spark):
    cases = [
        (1005, 1000, 2),
        (2**17, 2**20, 2),
        (-5, 2, 0),
        (2**63 - 1, 2**30, 0),
        (1, 0, 1),
    ]
    ratios = (
        numbers.rounded_ratio(F.lit(numerator), denominator, scale)
        for numerator, denominator, scale in cases
    )
    assert evaluate(spark, *ratios) == [1.01, 0.13, -3.0, 2.0**33, None]


def test_floor_division_is_exact_at_int64_bounds(spark):
    values = [-(2**63), -15001, -15000, -1, 0, 14999, 2**63 - 1]
    quotients = (numbers.floor_div(F.lit(value), 15000) for value in values)
    assert evaluate(spark, *quotients) == [value // 15000 for value in values]


def test_timestamps_use_utc_during_local_dst_gap(spark):
    timestamp = times.timestamp_or_now(datetime(2024, 3, 10, 2, 30, 9, 120300))
    assert evaluate(spark, times.utc_day(timestamp)) == [date(2024, 3, 10)]
    assert evaluate(
        spark,
        times.format_utc(timestamp),
        times.format_hour(times.truncate(timestamp, times.HOUR)),
        times.format_iso_millis(timestamp),
    ) == ["2024-03-10 02:30:09.1203", "2024-03-10 02:00", "2024-03-10T02:30:09.120Z"]


def test_pre_epoch_timestamps_are_floored(spark):
    timestamp = times.timestamp_or_now(datetime(1969, 12, 31, 23, 59, 59, 999999))
    assert evaluate(
        spark, times.utc_day(timestamp), times.truncate(timestamp, times.HOUR)
    ) == [
        date(1969, 12, 31),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]


def test_service_and_protocol_lookups(spark):
    service_names = (
        services.service_name(F.lit(port).cast("int"))
        for port in (443, 138, 0, 8443, None)
    )
    assert evaluate(spark, *service_names) == [
        "HTTPS",
        "NetBIOS",
        "ICMP/Other",
        "Port 8443",
        None,
    ]
    protocol_names = ("UDP", "vrrp", " tcp")
    protocol_numbers = (
        services.protocol_number(F.lit(name), F.lit(112)) for name in protocol_names
    )
    assert evaluate(spark, *protocol_numbers) == [17, 112, 112]


def test_render_template_propagates_nulls(spark):
    rendered = (
        render_template("{n} flows.", n=F.lit(n).cast("int")) for n in (3, None)
    )
    assert evaluate(spark, *rendered) == ["3 flows.", None]
