"""Tests for log template mining. All messages and account names are synthetic."""

from collections import defaultdict
from itertools import product

from pyspark.sql import functions as F

from flowsift.operators import templates
from flowsift.queries.snapshot import read_logs
from tests.builders import (
    time_at,
    collect_as_map,
    read_snapshot_rows,
    collect_sorted_tuples,
)


def log(message, source="10.9.0.1", day=0):
    return {"message": message, "source": source, "ingestion_time": time_at(days=day)}


def test_mask_message_replaces_values_with_placeholders(make):
    expected = {
        "drop 10.0.0.5:80 -> 192.0.2.1:443": "drop <ip>:<num> -> <ip>:<num>",
        "  port ge-0/5\n\tmoved by -3.5 ms ": "port ge-<num>/<num> moved by <num> ms",
        'note "Büro 3" [rack swap]': "note <text> [<text>]",
        "fd00:5e::f is 00:1a:2b:3c:4d:5e at 0xFF": "<hex> is <hex> at <hex>",
        "dump " + "slot1=2 " * 20_000 + "end": "dump slot<num>=<num> ... end",
        "": "",
    }
    logs_df = make.logs(map(log, expected))
    masked_df = logs_df.withColumn("shape", templates.mask_message(F.col("message")))
    assert collect_as_map(masked_df, "message", "shape") == expected


def test_templates_wildcard_variable_tokens_but_keep_low_cardinality_tokens(make):
    logins = [f"login by {name} failed" for name in ("ann", "bo", "cy", "di")]
    literal_messages = ["link is up", "link is down", "north", "south", "east", "west"]
    templates_df = templates.syslog_templates(
        make.logs(map(log, [*logins, *literal_messages, None]))
    )
    expected = {"login by <*> failed": 4} | dict.fromkeys(literal_messages, 1)
    assert collect_as_map(templates_df, "template", "messages") == expected


def test_templates_wildcard_correlated_tokens(make):
    names = ["".join(letters) for letters in product("klmnopqr", "stuvw")]
    logins = [f"login by {name} from desk-of-{name} failed" for name in names]
    logs_df = make.logs(map(log, [*logins, "login service is back up now"]))
    templates_df = templates.syslog_templates(logs_df)
    assert collect_as_map(templates_df, "template", "messages") == {
        "login by <*> from <*> failed": 40,
        "login service is back up now": 1,
    }


def test_rare_and_new_templates_are_flagged(make):
    baseline_logs = [log(f"lease {n}", day=n % 10) for n in range(500)]
    anomalous_logs = [
        log("fan 1 stopped"),
        log("core dumped", day=9),
        log("lease 1", "10.9.0.2", day=9),
    ]
    templates_df = templates.syslog_templates(make.logs(baseline_logs + anomalous_logs))
    assert collect_sorted_tuples(
        templates_df, "template", "device", "is_rare", "is_new", "is_new_for_device"
    ) == [
        ("core dumped", "10.9.0.1", True, True, True),
        ("fan <num> stopped", "10.9.0.1", True, False, False),
        ("lease <num>", "10.9.0.1", False, False, False),
        ("lease <num>", "10.9.0.2", False, False, True),
    ]


def test_every_message_is_counted_once(spark, data_dir):
    templates_df = templates.syslog_templates(read_logs(spark, data_dir))
    message_count = templates_df.agg(F.sum("messages")).first()[0]
    assert message_count == sum(
        row["message"] is not None for row in read_snapshot_rows(data_dir, "event_logs")
    )


def test_learned_templates_match_held_out_message_ids(spark, sample_dir):
    logs_df = read_logs(spark, sample_dir).filter("message <> '' AND msg_id <> ''")
    masked_df = logs_df.withColumn("shape", templates.mask_message(F.col("message")))
    templated_df = masked_df.join(
        templates.learn_templates(masked_df.select("shape").distinct()), "shape"
    )
    msg_ids_by_template = defaultdict(set)
    for template, msg_id in collect_sorted_tuples(templated_df, "template", "msg_id"):
        msg_ids_by_template[template].add(msg_id)
    assert all(len(msg_ids) == 1 for msg_ids in msg_ids_by_template.values())
    assert (
        len(msg_ids_by_template) <= len(set().union(*msg_ids_by_template.values())) + 2
    )
