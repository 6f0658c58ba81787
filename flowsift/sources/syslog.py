"""Parse RFC 5424 syslog frames using only native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsift.functions.evaluation import evaluate_once, pushdown_barrier

# Syslog severity and facility keywords, indexed by numeric code.
SEVERITY_NAMES = "emerg alert crit err warning notice info debug".split()
FACILITY_NAMES = (
    "kern user mail daemon auth syslog lpr news uucp cron authpriv ftp ntp security console clock "
    "local0 local1 local2 local3 local4 local5 local6 local7"
).split()

# RFC 5424 grammar. Possessive quantifiers prevent backtracking and stack overflows on
# long lines.
_SD_NAME = r"[!#-<>-\\^-~]{1,32}+"
_SD_VALUE = r'[^"\\\]]*+(?:\\.[^"\\\]]*+)*+'
_SD_PARAMETER = rf'(?s) ({_SD_NAME})="({_SD_VALUE})"'
_SD_ELEMENT = rf'(?s)\[({_SD_NAME})(?: {_SD_NAME}="{_SD_VALUE}")*+\]'
_PRIORITY = "(?:19[01]|1[0-8][0-9]|0?[0-9]{1,2})"
_HEADER_PATTERN = (
    rf"\A(?:[0-9]++ )?<{_PRIORITY}>1(?: [^ ]++){{5}} (?:-|(?:{_SD_ELEMENT})++)(?= |\z)"
)
_HOUR_MINUTE = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TIMESTAMP_PATTERN = (
    rf"\A(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T{_HOUR_MINUTE}:[0-5][0-9](?:\.[0-9]{{1,6}})?"
    rf"(?:Z|[+-]{_HOUR_MINUTE})\z"
)


def parse_syslog(frames: DataFrame) -> DataFrame:
    """Parse each frame into an event log row, with `frame_id` and a `parsed` flag first.

    A leading octet count is skipped. Malformed lines are preserved in full as the message.
    """
    is_parsed = F.col("header") != ""
    trimmed_header = F.substr("header", F.instr("header", "<") + 1)
    tokenized_df = (
        frames.withColumn(
            "header", pushdown_barrier(F.regexp_extract("line", _HEADER_PATTERN, 0))
        )
        .withColumn("words", F.when(is_parsed, F.split(trimmed_header, " ", 7)))
        .withColumn(
            "priority", F.substring_index(F.col("words")[0], ">", 1).cast("int")
        )
    )
    timestamp, hostname, app_name, proc_id, msg_id, elements = (
        F.col("words")[i] for i in range(1, 7)
    )
    severity = F.col("priority") % 8
    facility = F.shiftright("priority", 3)
    message = F.regexp_replace(
        F.substr("line", F.length("header") + 2), r"\A\x{FEFF}", ""
    )
    return tokenized_df.select(
        "frame_id",
        F.coalesce(is_parsed, F.lit(False)).alias("parsed"),
        severity.alias("severity"),
        F.get(F.lit(SEVERITY_NAMES), severity).alias("severity_name"),
        facility.alias("facility"),
        F.get(F.lit(FACILITY_NAMES), facility).alias("facility_name"),
        _blank_if_nil(hostname).alias("hostname"),
        _blank_if_nil(app_name).alias("app_name"),
        _blank_if_nil(proc_id).alias("proc_id"),
        _blank_if_nil(msg_id).alias("msg_id"),
        F.when(is_parsed, message).otherwise(F.col("line")).alias("message"),
        F.when(elements != "-", _structured_data_to_json(elements)).alias(
            "structured_data"
        ),
        _parse_event_time(timestamp).alias("event_timestamp"),
        F.col("received_at").alias("ingestion_time"),
        "host",
        "source",
    )


def _blank_if_nil(field: Column) -> Column:
    return F.when(field == "-", "").otherwise(field)


def _parse_event_time(timestamp: Column) -> Column:
    """Parse a timestamp, applying its UTC offset manually as Spark rejects offsets over 18 hours."""
    normalized = F.replace(timestamp, F.lit("Z"), F.lit("+00:00"))
    local_time = F.concat(
        F.left(normalized, F.length(normalized) - 6), F.lit("Z")
    ).try_cast("timestamp")
    offset_minutes = (
        F.right(normalized, F.lit(6)).try_cast("interval hour to minute").cast("long")
    )
    utc_time = F.timestamp_micros(
        F.unix_micros(local_time) - offset_minutes * 60_000_000
    )
    # The offset can shift a timestamp outside years 1 to 9999, which most readers cannot handle.
    is_in_range = utc_time.between(
        "0001-01-01T00:00:00Z", "9999-12-31T23:59:59.999999Z"
    )
    return F.when(timestamp.rlike(_TIMESTAMP_PATTERN) & is_in_range, utc_time)


def _structured_data_to_json(elements: Column) -> Column:
    def parse_params(element: Column) -> Column:
        names = F.regexp_extract_all(element, F.lit(_SD_PARAMETER), 1)
        escaped = F.regexp_extract_all(element, F.lit(_SD_PARAMETER), 2)
        values = F.transform(
            escaped, lambda text: F.regexp_replace(text, r'\\(["\\\]])', "$1")
        )
        return _map_from_arrays_keep_last(names, values)

    sd_ids = F.regexp_extract_all(elements, F.lit(_SD_ELEMENT), 1)
    sd_params = F.transform(
        F.regexp_extract_all(elements, F.lit(_SD_ELEMENT), 0), parse_params
    )
    return F.to_json(_map_from_arrays_keep_last(sd_ids, sd_params))


def _map_from_arrays_keep_last(keys: Column, values: Column) -> Column:
    """Like `map_from_arrays`, but keep the last value for duplicate keys instead of raising."""

    def build_map(reversed_arrays: Column) -> Column:
        def get_last_value(key: Column) -> Column:
            position = F.array_position(reversed_arrays["keys"], key).cast("int")
            return F.element_at(reversed_arrays["values"], position)

        distinct_keys = F.array_distinct(F.reverse(reversed_arrays["keys"]))
        return F.map_from_arrays(
            distinct_keys, F.transform(distinct_keys, get_last_value)
        )

    return evaluate_once(
        F.struct(F.reverse(keys).alias("keys"), F.reverse(values).alias("values")),
        build_map,
    )
