"""Security triage reports for analysts, as tables and as text prompts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsift.functions.addresses import ip_type
from flowsift.functions.numbers import fixed_point, gigabytes, megabytes, rounded_ratio
from flowsift.functions.services import DNS_PORTS, HTTPS_PORT, has_dst_port
from flowsift.functions.text import render_template
from flowsift.functions.times import format_utc
from flowsift.operators.inference import TextClassifier, classify_text
from flowsift.operators.ranking import top_k, with_distinct_counts
from flowsift.operators.rule_model import RuleBasedModel
from flowsift.operators.summaries import min_flow_time, flow_count, max_flow_time
from flowsift.schemas import CONVERSATION_KEY, RISK_LABELS
from flowsift.thresholds import DEFAULT_THRESHOLDS, Thresholds

# Text templates for analyst reports and model prompts.
FINDING_FORMAT = (
    "IP: {src_ip} ({ip_type}) - {unique_ports} unique ports, {unique_targets} targets, "
    "{total_mb} MB transferred, {flows} flows"
)
CONVERSATION_FORMAT = (
    "{src_type} IP {src_ip} sent {total_mb} MB to {dst_type} IP {dst_ip} "
    "on port {dst_port}/{protocol_name} across {flow_count} flows"
)
POSTURE_FORMAT = """\
TIME WINDOW: {first_seen} to {last_seen}
TOTAL FLOWS: {total_flows}
TOTAL BANDWIDTH: {total_gb} GB
UNIQUE SOURCE IPs: {unique_src_ips}
UNIQUE DEST IPs: {unique_dst_ips}
UNIQUE DEST PORTS: {unique_ports}
HTTPS FLOWS: {https_flows} ({https_pct}%)
DNS FLOWS: {dns_flows}
PORT SCAN CANDIDATES (>{port_limit} ports): {scan_candidates}
DNS HEAVY HITTERS (>{dns_limit} queries): {dns_heavy_hitters}"""

HANDOFF_INSTRUCTION = (
    "Brief the incoming security shift on the sources listed below. For each, say whether "
    "ordinary infrastructure would explain it or whether it looks hostile, and name the next "
    "thing to check. Keep it short.\n\n"
)
POSTURE_INSTRUCTION = (
    "Using only the figures below, tell management how the network's security stands. Open with "
    "a risk level of Low, Medium or High. Then give the evidence, what to do now, and what to "
    "keep watching.\n\n"
)


def top_threats(
    flows: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS, k: int = 10
) -> DataFrame:
    """Return the top `k` sources by distinct ports among those over the port or byte threshold."""
    sources = flows.groupBy("src_ip").agg(
        F.count_distinct("dst_port").alias("unique_ports"),
        flow_count(flows).alias("flows"),
        F.sum("in_bytes").alias("sent"),
    )
    candidates = sources.filter(
        (F.col("unique_ports") > thresholds.threat_ports)
        | (F.col("sent") > thresholds.threat_bytes)
    )
    top_candidates = top_k(candidates, k, "unique_ports", ["src_ip"])
    report = with_distinct_counts(
        top_candidates, flows, "src_ip", unique_targets="dst_ip"
    ).select(
        "src_ip",
        "unique_ports",
        "unique_targets",
        "flows",
        megabytes(F.col("sent"), 1).alias("total_mb"),
        ip_type("src_ip").alias("ip_type"),
    )
    return top_k(report, k, "unique_ports", ["src_ip"])


def collect_in_threat_order(line: Column) -> Column:
    """Aggregate non-null lines from the small `top_threats` result into an array in rank order."""
    entry = F.struct(-F.col("unique_ports"), "src_ip", line.alias("line"))
    return F.sort_array(F.collect_list(F.when(line.isNotNull(), entry)))["line"]


def build_handoff_prompt(threats: DataFrame) -> DataFrame:
    """Format `top_threats` output as one row with `findings` text and a shift handoff `prompt`."""
    lines = collect_in_threat_order(
        render_template(FINDING_FORMAT, total_mb=fixed_point("total_mb", 1))
    )
    return threats.agg(
        F.array_join(lines, "\n").alias("findings"), F.size(lines).alias("line_count")
    ).withColumn("prompt", F.concat(F.lit(HANDOFF_INSTRUCTION), "findings"))


def top_conversations(
    flows: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS, k: int = 25
) -> DataFrame:
    """Return the `k` largest conversations over the byte threshold, with endpoint IP types."""
    large_conversations = (
        flows.groupBy(*CONVERSATION_KEY)
        .agg(flow_count(flows).alias("flow_count"), F.sum("in_bytes").alias("sent"))
        .filter(F.col("sent") > thresholds.conversation_bytes)
        .select(
            *CONVERSATION_KEY,
            "flow_count",
            megabytes(F.col("sent")).alias("total_mb"),
            ip_type("src_ip").alias("src_type"),
            ip_type("dst_ip").alias("dst_type"),
        )
    )
    return top_k(large_conversations, k, "total_mb", CONVERSATION_KEY)


def classify_conversations(
    conversations: DataFrame, model: TextClassifier = RuleBasedModel()
) -> DataFrame:
    """Add a `description` and the model's risk label to each row of `top_conversations`."""
    description = render_template(
        CONVERSATION_FORMAT, total_mb=fixed_point("total_mb", 2)
    )
    model_input = conversations.withColumn("description", description)
    return classify_text(
        model_input, "description", RISK_LABELS, model, "risk_classification"
    )


def security_posture(
    flows: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row of network-wide traffic totals and counts of suspicious sources."""

    def count_flows_to(ports: tuple[int, ...]) -> Column:
        return F.sum(F.when(has_dst_port(ports), F.col("flows")))

    def sum_or_zero(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    def count_distinct_values(column: str) -> Column:
        return flows.select(column).distinct().agg(F.count(column)).scalar()

    first_seen = F.min("first_seen").alias("first_seen")
    last_seen = F.max("last_seen").alias("last_seen")
    sources = (
        flows.groupBy("src_ip", "dst_port")
        .agg(
            flow_count(flows).alias("flows"),
            F.sum("in_bytes").alias("bytes"),
            min_flow_time(flows).alias("first_seen"),
            max_flow_time(flows).alias("last_seen"),
        )
        .groupBy("src_ip")
        .agg(
            F.sum("flows").alias("flows"),
            F.sum("bytes").alias("bytes"),
            F.count("dst_port").alias("ports"),
            count_flows_to(DNS_PORTS).alias("dns"),
            count_flows_to((HTTPS_PORT,)).alias("https"),
            first_seen,
            last_seen,
        )
    )
    network_totals = sources.agg(
        sum_or_zero("flows").alias("total_flows"),
        gigabytes(F.sum("bytes")).alias("total_gb"),
        F.count("src_ip").alias("unique_src_ips"),
        sum_or_zero("dns").alias("dns_flows"),
        sum_or_zero("https").alias("https_flows"),
        first_seen,
        last_seen,
        F.count_if(F.col("ports") > thresholds.threat_ports).alias("scan_candidates"),
        F.count_if(F.col("dns") > thresholds.dns_flows_heavy).alias(
            "dns_heavy_hitters"
        ),
    )
    return network_totals.select(
        *network_totals.columns[:3],
        count_distinct_values("dst_ip").alias("unique_dst_ips"),
        count_distinct_values("dst_port").alias("unique_ports"),
        *network_totals.columns[3:],
    )


def build_posture_prompt(
    posture: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Format `security_posture` output as labelled `facts` and an executive summary `prompt`."""
    facts = render_template(
        POSTURE_FORMAT,
        first_seen=format_utc("first_seen"),
        last_seen=format_utc("last_seen"),
        total_gb=fixed_point("total_gb", 2),
        https_pct=fixed_point("https_pct", 1),
        port_limit=F.lit(thresholds.threat_ports),
        dns_limit=F.lit(thresholds.dns_flows_heavy),
    )
    https_pct = rounded_ratio(100 * F.col("https_flows"), F.col("total_flows"), 1)
    return (
        posture.withColumn("https_pct", https_pct)
        .select(facts.alias("facts"), "https_pct")
        .withColumn("prompt", F.concat(F.lit(POSTURE_INSTRUCTION), "facts"))
    )
