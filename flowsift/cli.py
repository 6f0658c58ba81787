"""Run the library's jobs and queries from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame

from flowsift.functions.addresses import PRIVATE_PREFIXES
from flowsift.operators import health, presets
from flowsift.operators.ocsf import DEFAULT_PRODUCT, Product
from flowsift.plans import exports, ingest, ocsf, runbook
from flowsift.queries.catalog import all_queries
from flowsift.schemas import FLOWS, OCSF_EVENTS, RAW_TABLES
from flowsift.session import build_session
from flowsift.sources import landing
from flowsift.sources.tables import Warehouse
from flowsift.streaming import alerts, monitoring, scans
from flowsift.streaming import ingest as streams
from flowsift.streaming.service import Service
from flowsift.thresholds import DEFAULT_THRESHOLDS, Thresholds

Arguments = argparse.Namespace
Option = tuple[str, dict]

_COMMANDS: list[tuple[Callable[[Arguments], None], Sequence[Option]]] = []


def _option(name: str, description: str, **kwargs) -> Option:
    return name, {"help": description, **kwargs}


def _command(*options: Option):
    def register(handler: Callable[[Arguments], None]):
        _COMMANDS.append((handler, options))
        return handler

    return register


def _threshold(setting: str) -> tuple[str, float]:
    name, _, value = setting.partition("=")
    if name not in vars(DEFAULT_THRESHOLDS):
        raise argparse.ArgumentTypeError(
            f"choose from {', '.join(vars(DEFAULT_THRESHOLDS))}"
        )
    return name, type(getattr(DEFAULT_THRESHOLDS, name))(value)


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


WAREHOUSE_OPTIONS = (
    _option("--warehouse", "folder that holds the tables", required=True),
    _option("--schema", "catalog schema in which to list the tables"),
    _option("--format", "storage format of the tables", default="parquet"),
    _option("--flat", "do not partition new tables by day", action="store_true"),
)
LAYOUT_OPTION = _option(
    "--layout", "how posts lie in files", choices=landing.LAYOUTS, default="envelopes"
)
LANDING_OPTIONS = (_option("landing", "folder of collector posts"), LAYOUT_OPTION)
SOURCE_OPTION = _option("--source", "name of the flow table", default="netflow_v9")
TARGET_OPTION = _option("--target", "name of the event table", default="netflow_ocsf")
OUTPUT_OPTION = _option("--output", "folder to write to, if not the warehouse")
PRESET_OPTION = _option("--preset", "JSON file of a preset; see preset-show", type=Path)
THRESHOLD_OPTION = _option(
    "--threshold",
    "NAME=VALUE; may be repeated",
    type=_threshold,
    action="append",
    default=[],
)
MODEL_OPTION = _option(
    "--model", "module:callable of a language model", type=pkgutil.resolve_name
)
RESULT_OPTIONS = (
    _option("--save", "new folder for the whole result as Parquet"),
    _option(
        "--rows",
        "how many rows to print if the result is not saved",
        type=int,
        default=50,
    ),
)
MAPPING_OPTIONS = (
    _option("--profile", "definition of private addresses", choices=PRIVATE_PREFIXES),
    _option("--run-time", "time for flows that have none", type=datetime.fromisoformat),
    _option("--product", "product name in the events", default=DEFAULT_PRODUCT.name),
    _option("--vendor", "vendor name in the events", default=DEFAULT_PRODUCT.vendor),
)

STREAMING_JOBS = "ingest posts-to-ocsf ocsf dedupe traffic link-state port-scans exfiltration dns".split()


@_command(*WAREHOUSE_OPTIONS)
def setup(args: Arguments) -> None:
    """Create the raw tables and the OCSF table if they do not exist."""
    for name, table in ingest.create_tables(_warehouse(args)).items():
        print(f"{name}: {table.path}")


@_command(*LANDING_OPTIONS, *WAREHOUSE_OPTIONS)
def ingest_posts(args: Arguments) -> None:
    """Ingest a folder of collector payloads into the raw tables."""
    counts = ingest.ingest_batch(_warehouse(args), args.landing, args.layout)
    print(" ".join(f"{name}={count}" for name, count in counts._asdict().items()))


@_command(_option("path", "Parquet table of captured datagrams"), *WAREHOUSE_OPTIONS)
def ingest_packets(args: Arguments) -> None:
    """Decode NetFlow v5 datagrams into the flow table."""
    warehouse = _warehouse(args)
    run_id = landing.compute_delivery_id(warehouse.spark, args.path)
    ingest.load_packets(warehouse, warehouse.spark.read.parquet(args.path), run_id)
    _show_row_counts(warehouse, "netflow_v9", "packet_quarantine")


@_command(_option("path", "Parquet table of captured frames"), *WAREHOUSE_OPTIONS)
def ingest_syslog(args: Arguments) -> None:
    """Parse RFC 5424 frames into the event log table."""
    warehouse = _warehouse(args)
    run_id = landing.compute_delivery_id(warehouse.spark, args.path)
    ingest.load_syslog_frames(
        warehouse, warehouse.spark.read.parquet(args.path), run_id
    )
    _show_row_counts(warehouse, "event_logs")


@_command(*LANDING_OPTIONS, _option("archive", "folder to add the metrics to"))
def archive(args: Arguments) -> None:
    """Add metadata to all metrics in a landing folder and archive them as JSON."""
    payloads = landing.read_payloads(build_session(), args.landing, args.layout)
    exports.archive_metrics(payloads, args.archive)


@_command(
    *WAREHOUSE_OPTIONS,
    OUTPUT_OPTION,
    _option("--as-of", "default: now", type=datetime.fromisoformat),
)
def validate(args: Arguments) -> None:
    """Check that flows, logs and traps are being ingested."""
    warehouse = _warehouse(args)
    tables = (warehouse.read(name, with_partitions=True) for name in RAW_TABLES)
    _show_reports(
        **runbook.validate_ingestion(
            *tables, args.output or warehouse.folder("reports"), args.as_of
        )
    )


@_command(
    *WAREHOUSE_OPTIONS,
    SOURCE_OPTION,
    TARGET_OPTION,
    _option("--overwrite", "replace the stored events", action="store_true"),
    *MAPPING_OPTIONS,
)
def ocsf_load(args: Arguments) -> None:
    """Map all stored flows to nested OCSF events, and validate the load."""
    warehouse = _warehouse(args)
    flows = _flows(warehouse, args)
    target = ocsf.get_or_create_event_table(warehouse, args.target)
    _show_reports(
        **ocsf.load_ocsf_batch(
            warehouse, flows, target, args.overwrite, **_build_mapping_kwargs(args)
        )
    )


@_command(
    _option("first_day", "first day to reload", type=date.fromisoformat),
    _option("last_day", "last day to reload", type=date.fromisoformat),
    *WAREHOUSE_OPTIONS,
    SOURCE_OPTION,
    TARGET_OPTION,
    *MAPPING_OPTIONS,
)
def ocsf_backfill(args: Arguments) -> None:
    """Backfill OCSF events for a date range and reconcile them with the source flows."""
    warehouse = _warehouse(args)
    flows = _flows(warehouse, args)
    target = ocsf.get_or_create_event_table(warehouse, args.target)
    _show_reports(
        days=ocsf.backfill_events(
            flows, target, args.first_day, args.last_day, **_build_mapping_kwargs(args)
        )
    )


@_command()
def preset_show(_: Arguments) -> None:
    """Print the built-in mapping preset as JSON, for use as a template."""
    print(presets.build_flow_preset().to_json())


@_command(
    *WAREHOUSE_OPTIONS,
    PRESET_OPTION,
    _option("--rows", "sample size", type=int, default=1000),
)
def preset_preview(args: Arguments) -> None:
    """Preview each stage of a preset on the latest source rows, without writing."""
    preset = _load_preset(args)
    source = _warehouse(args).read(preset.source_table)
    _show_reports(**presets.preview_mapping(source, preset, args.rows)._asdict())


@_command(
    *WAREHOUSE_OPTIONS,
    PRESET_OPTION,
    _option("--registry", "JSON list of preset files", type=Path),
)
def preset_load(args: Arguments) -> None:
    """Rebuild the silver and gold tables of a preset, or of a registry, from their sources."""
    warehouse = _warehouse(args)
    selected_presets = (
        presets.read_registry(args.registry) if args.registry else [_load_preset(args)]
    )
    for name, gold in ocsf.load_registry(
        warehouse, warehouse.read, selected_presets
    ).items():
        print(f"{name}={gold.count()}")


@_command(
    _option("path", "Parquet table of delivered flows"),
    *WAREHOUSE_OPTIONS,
    PRESET_OPTION,
)
def preset_upsert(args: Arguments) -> None:
    """Upsert a batch of flows into a preset's silver table."""
    warehouse = _warehouse(args)
    silver = ocsf.upsert_silver(
        warehouse, warehouse.spark.read.parquet(args.path), _load_preset(args)
    )
    print(f"rows={silver.read().count()}")


@_command(
    *WAREHOUSE_OPTIONS,
    SOURCE_OPTION,
    _option("--events", "name of the event table", default="netflow_ocsf_stream"),
    _option("--run-date", "default: today", type=date.fromisoformat),
    OUTPUT_OPTION,
    THRESHOLD_OPTION,
    MODEL_OPTION,
)
def daily_runbook(args: Arguments) -> None:
    """Generate and save the twenty operations and security reports, and the LLM summaries."""
    warehouse = _warehouse(args)
    flows = _flows(warehouse, args)
    events = warehouse.read(args.events, OCSF_EVENTS)
    output_dir = args.output or warehouse.folder("reports")
    run_date = args.run_date or datetime.now(UTC).date()
    _show_reports(
        reports=runbook.daily_runbook(
            flows, events, output_dir, run_date, _build_thresholds(args), args.model
        )
    )


@_command(*WAREHOUSE_OPTIONS, SOURCE_OPTION, OUTPUT_OPTION, THRESHOLD_OPTION)
def feed(args: Arguments) -> None:
    """Export every flagged address as JSON for other security tools."""
    warehouse = _warehouse(args)
    output_dir = args.output or warehouse.folder("feeds")
    _show_reports(
        flagged=exports.export_flagged_addresses(
            _flows(warehouse, args), output_dir, _build_thresholds(args)
        )
    )


@_command(
    _option("job", "what to stream", choices=STREAMING_JOBS),
    *WAREHOUSE_OPTIONS,
    _option(
        "--always-on",
        "keep running instead of stopping when caught up",
        action="store_true",
    ),
    _option("--interval", "how often to poll when always on", default="10 seconds"),
    _option(
        "--batch-bytes", "most input per micro-batch", type=int, default=16 * 2**30
    ),
    _option(
        "--forget-after",
        "hours after which traffic and dns ignore late rows",
        type=_hours,
    ),
    _option("--landing", "folder of collector posts, if not <warehouse>/landing"),
    LAYOUT_OPTION,
    THRESHOLD_OPTION,
    *MAPPING_OPTIONS,
)
def stream(args: Arguments) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("flowsift").setLevel(logging.INFO)
    _build_streaming_job(_warehouse(args), args).run(args.always_on, args.interval)


@_command(*WAREHOUSE_OPTIONS)
def resend(args: Arguments) -> None:
    """Retry writes that failed during streaming ingestion."""
    warehouse = _warehouse(args)
    streams.retry_failed_writes(warehouse)
    _show_row_counts(warehouse, *RAW_TABLES)


@_command(
    *WAREHOUSE_OPTIONS,
    _option("--target-mb", "size of a merged file", type=int, default=128),
)
def compact(args: Arguments) -> None:
    """Compact small files in the raw tables. Stop their writers first."""
    _show_reports(days=ingest.compact_tables(_warehouse(args), args.target_mb * 2**20))


@_command(
    _option("statement", "Spark SQL over the tables' plain names"),
    *WAREHOUSE_OPTIONS,
    *RESULT_OPTIONS,
)
def sql(args: Arguments) -> None:
    """Run ad hoc SQL against the warehouse tables."""
    warehouse = _warehouse(args)
    warehouse.create_views()
    _save_or_show("result", warehouse.spark.sql(args.statement), args)


@_command()
def queries(_: Arguments) -> None:
    """List the built-in queries."""
    for name, query_fn in all_queries().items():
        print(f"{name:28}{query_fn.__doc__}")


@_command(
    _option("name", "see the queries command", choices=all_queries(), metavar="name"),
    _option(
        "data", "a folder with one <table>.parquet per table, or a Parquet warehouse"
    ),
    *RESULT_OPTIONS,
    MODEL_OPTION,
    _option("--output-dir", "where a query that stores tables or models puts them"),
    _option(
        "--as-of",
        "what a query on recent rows takes for now",
        type=datetime.fromisoformat,
    ),
    THRESHOLD_OPTION,
)
def query(args: Arguments) -> None:
    """Run a built-in query against a folder of tables."""
    query_fn = all_queries()[args.name]
    optional_params = ("output_dir", "as_of", "model")
    kwargs = {
        name: getattr(args, name) for name in optional_params if getattr(args, name)
    }
    if args.threshold:
        kwargs["thresholds"] = _build_thresholds(args)
    if unsupported := kwargs.keys() - inspect.signature(query_fn).parameters.keys():
        raise SystemExit(f"{args.name} does not take {', '.join(sorted(unsupported))}")
    _save_or_show(args.name, query_fn(build_session(), args.data, **kwargs), args)


def _warehouse(args: Arguments) -> Warehouse:
    return Warehouse(
        build_session(), args.warehouse, args.schema, args.format, not args.flat
    )


def _flows(warehouse: Warehouse, args: Arguments) -> DataFrame:
    return warehouse.read(args.source, FLOWS)


def _build_streaming_job(warehouse: Warehouse, args: Arguments) -> Service:
    read_options = {"maxBytesPerTrigger": args.batch_bytes}

    def read_payload_stream() -> DataFrame:
        landing_dir = args.landing or warehouse.folder("landing")
        return landing.stream_payloads(
            warehouse.spark, landing_dir, args.layout, **read_options
        )

    def read_flow_stream() -> DataFrame:
        return warehouse.table("netflow_v9").stream(**read_options)

    match args.job:
        case "ingest":
            return streams.StreamingIngest(warehouse, read_payload_stream())
        case "posts-to-ocsf":
            return streams.posts_to_ocsf(
                warehouse, read_payload_stream(), **_build_mapping_kwargs(args)
            )
        case "ocsf":
            return streams.stream_flows_to_ocsf(
                warehouse, read_flow_stream(), **_build_mapping_kwargs(args)
            )
        case "dedupe":
            return monitoring.stream_dedupe(warehouse, read_flow_stream())
        case "traffic":
            return monitoring.stream_traffic_rollup(
                warehouse, read_flow_stream(), args.forget_after
            )
        case "link-state":
            return monitoring.stream_link_state(
                warehouse, warehouse.table("snmp_traps").stream(**read_options)
            )
        case "port-scans":
            return scans.stream_port_scans(
                warehouse, read_flow_stream(), _build_thresholds(args)
            )
        case "exfiltration":
            return alerts.stream_exfiltration_alerts(
                warehouse, read_flow_stream(), _build_thresholds(args)
            )
        case "dns":
            return alerts.stream_dns_anomalies(
                warehouse,
                read_flow_stream(),
                _build_thresholds(args),
                args.forget_after,
            )
    raise ValueError(f"unknown streaming job {args.job!r}")


def _build_thresholds(args: Arguments) -> Thresholds:
    return replace(DEFAULT_THRESHOLDS, **dict(args.threshold))


def _build_mapping_kwargs(args: Arguments) -> dict:
    kwargs = {"run_time": args.run_time, "product": Product(args.product, args.vendor)}
    return kwargs | ({"profile": args.profile} if args.profile else {})


def _load_preset(args: Arguments) -> presets.Preset:
    if args.preset:
        return presets.Preset.from_json(args.preset.read_text())
    return presets.build_flow_preset()


def _show_row_counts(warehouse: Warehouse, *table_names: str) -> None:
    _show_reports(
        tables=health.row_counts({name: warehouse.read(name) for name in table_names})
    )


def _save_or_show(name: str, result: DataFrame, args: Arguments) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        print(name)
        result.show(args.rows, truncate=False)


def _show_reports(**reports: DataFrame) -> None:
    for name, report in reports.items():
        print(name)
        report.show(50, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="flowsift", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in _COMMANDS:
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option, kwargs in options:
            subparser.add_argument(option, **kwargs)
    args = parser.parse_args(argv)
    args.run(args)
