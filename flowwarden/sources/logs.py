"""Security-log sources: the network sensor's JSON event log, SIEM signal lines and
SIEM response messages. Lines are read as text and parsed with built-in JSON and
regex expressions; unparseable lines are counted and set aside, never fatal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.functions.timeparse import iso_instant

# Sensor event fields are read as text first and typed afterwards, so one odd field
# never nulls out the whole event.
SENSOR_EVENT_SCHEMA = (
    "timestamp STRING, flow_id STRING, event_type STRING, src_ip STRING, src_port STRING, dest_ip STRING, "
    "dest_port STRING, proto STRING, flow STRUCT<pkts_toserver: STRING, pkts_toclient: STRING, start: STRING>, "
    "alert STRUCT<signature: STRING, category: STRING, severity: STRING, metadata: STRING>, "
    "tcp MAP<STRING, STRING>"
)

SIGNAL_FIELDS = ["dataset", "attack_type", "srcip", "dstip", "dstport", "confidence", "asset_criticality",
                 "flow_packets_s", "syn_count"]
SIGNAL_PREFIX = "FLOWTRIAGE"


_STRICT = {"allowSingleQuotes": "false"}


def json_fields(text: Column) -> Column:
    """Fields of a well-formed JSON object as text; null for anything else, such as arrays, scalars and fragments.

    The parser stops at the end of the first value, so the text is read inside an object and inside an
    array: whatever follows the first value breaks one of them.
    """
    inside = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v MAP<STRING, STRING>", _STRICT)["v"]
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "ARRAY<MAP<STRING, STRING>>", _STRICT)
    return F.when((F.size(listed) == 1) & F.get(listed, F.lit(0)).isNotNull(), inside)


def is_json_object(text: Column) -> Column:
    """True when the text is a well-formed JSON object."""
    return json_fields(text).isNotNull()


def parse_sensor_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the parsed event struct ``ev`` and ``parsed`` (line is a JSON object)."""
    ok = is_json_object(F.col(line_col))
    return lines.withColumn("parsed", ok).withColumn(
        "ev", F.when(ok, F.from_json(F.col(line_col), SENSOR_EVENT_SCHEMA)))


def sensor_events(parsed: DataFrame) -> DataFrame:
    """Typed sensor events from :func:`parse_sensor_lines` output (parsed rows only)."""
    e = F.col("ev")
    return parsed.filter("parsed").select(
        "line_id", "file_name",
        iso_instant(e["timestamp"]).alias("event_time"),
        e["event_type"].alias("event_type"), e["src_ip"].alias("src_ip"),
        e["src_port"].try_cast("int").alias("src_port"), e["dest_ip"].alias("dest_ip"),
        e["dest_port"].try_cast("int").alias("dest_port"), e["proto"].alias("proto"),
        e["flow"]["pkts_toserver"].try_cast("bigint").alias("pkts_toserver"),
        e["flow"]["pkts_toclient"].try_cast("bigint").alias("pkts_toclient"),
        iso_instant(e["flow"]["start"]).alias("flow_start"),
        e["alert"]["signature"].alias("signature"), e["alert"]["category"].alias("category"),
        e["alert"]["severity"].try_cast("int").alias("severity"),
        e["alert"]["metadata"].alias("metadata"), e["tcp"].alias("tcp"),
    )


def signal_pattern(prefix: str = SIGNAL_PREFIX) -> str:
    fields = r"\|".join(f"{name}=([^|]+)" for name in SIGNAL_FIELDS)
    return rf"^{prefix}\|{fields}\z"


def decode_signal_lines(lines: DataFrame, prefix: str = SIGNAL_PREFIX, line_col: str = "line") -> DataFrame:
    """Signal lines that match the nine-field format exactly, split into named text fields."""
    pattern = signal_pattern(prefix)
    matched = lines.filter(F.col(line_col).rlike(pattern))
    return matched.select("*", *[F.regexp_extract(F.col(line_col), pattern, i + 1).alias(name)
                                 for i, name in enumerate(SIGNAL_FIELDS)])


def unwrap_messages(messages: DataFrame, body_col: str = "body") -> DataFrame:
    """Status per SIEM message: 'error' (not a JSON object, or no alert object), 'ignored'
    (command other than add, any case) or 'ok', with the command and alert id."""
    body = F.col(body_col)
    is_obj = is_json_object(body)
    command = F.when(is_obj, F.get_json_object(body, "$.command"))
    alert_text = F.get_json_object(body, "$.parameters.alert")
    has_alert = F.from_json(body, "parameters STRUCT<alert: MAP<STRING, STRING>>", _STRICT)["parameters"]["alert"].isNotNull()
    status = (F.when(~is_obj, F.lit("error"))
              .when(F.coalesce(F.lower(command) != "add", F.lit(True)), F.lit("ignored"))
              .when(~has_alert, F.lit("error"))
              .otherwise(F.lit("ok")))
    return messages.withColumns({
        "status": status, "command": command,
        "alert_id": F.when(status == "ok", F.get_json_object(body, "$.parameters.alert.id")),
        "alert_json": F.when(status == "ok", alert_text),
    })
