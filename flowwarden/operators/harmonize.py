"""Map capture-tool (CIC) and IoT-testbed flows onto the 15 shared flow features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwarden.functions.labels import five_class_label
from flowwarden.functions.protocol import protocol_number
from flowwarden.functions.text import once

SHARED_FEATURES = [
    "duration_seconds", "protocol_number", "source_packets", "destination_packets", "source_bytes",
    "destination_bytes", "total_packets", "total_bytes", "packet_rate", "source_packet_rate",
    "destination_packet_rate", "byte_rate", "average_packet_bytes", "average_source_packet_bytes",
    "average_destination_packet_bytes",
]

IOT_SOURCE_NAMES = ["bot-iot", "bot_iot", "botiot"]
CIC_DATASET = "CICIDS2017"
IOT_DATASET = "BoT-IoT"


def _d(c: Column) -> Column:
    return c.cast("double")


def _finite_or_null(c: Column) -> Column:
    return once(_d(c), lambda d: F.when(~F.isnan(d) & (F.abs(d) != float("inf")), d))


def ratio(num: Column, den: Column) -> Column:
    """num / den, null unless den > 0; a non-finite result is null."""
    return _finite_or_null(F.when(_d(den) > 0, _d(num) / _d(den)))


def reported_or_ratio(reported: Column, num: Column, den: Column) -> Column:
    """A reported rate when finite; recomputed when null or NaN; null when infinite."""
    r = _d(reported)
    return (F.when(r.isNull() | F.isnan(r), ratio(num, den))
            .when(F.abs(r) == float("inf"), F.lit(None).cast("double"))
            .otherwise(r))


def shared_features(duration: Column, protocol: Column, sp: Column, dp: Column, sb: Column, db: Column,
                    packet_rate: Column, source_rate: Column, destination_rate: Column, byte_rate: Column) -> dict:
    """The 15 features as Columns; every null becomes 0 at the end."""
    total_p = F.coalesce(_d(sp), F.lit(0.0)) + F.coalesce(_d(dp), F.lit(0.0))
    total_b = F.coalesce(_d(sb), F.lit(0.0)) + F.coalesce(_d(db), F.lit(0.0))
    cols = {
        "duration_seconds": _finite_or_null(duration),
        "protocol_number": _finite_or_null(protocol),
        "source_packets": _finite_or_null(sp),
        "destination_packets": _finite_or_null(dp),
        "source_bytes": _finite_or_null(sb),
        "destination_bytes": _finite_or_null(db),
        "total_packets": total_p,
        "total_bytes": total_b,
        "packet_rate": packet_rate,
        "source_packet_rate": source_rate,
        "destination_packet_rate": destination_rate,
        "byte_rate": byte_rate,
        "average_packet_bytes": ratio(total_b, total_p),
        "average_source_packet_bytes": ratio(sb, sp),
        "average_destination_packet_bytes": ratio(db, dp),
    }
    return {k: F.coalesce(_finite_or_null(v), F.lit(0.0)) for k, v in cols.items()}


def cic_feature_columns(duration_us: Column, protocol: Column, sp, dp, sb, db, flow_pkts_s, fwd_pkts_s,
                        bwd_pkts_s, flow_bytes_s) -> dict:
    dur = _d(duration_us) / 1e6
    total_p = F.coalesce(_d(sp), F.lit(0.0)) + F.coalesce(_d(dp), F.lit(0.0))
    total_b = F.coalesce(_d(sb), F.lit(0.0)) + F.coalesce(_d(db), F.lit(0.0))
    return shared_features(
        dur, protocol, sp, dp, sb, db,
        reported_or_ratio(flow_pkts_s, total_p, dur), reported_or_ratio(fwd_pkts_s, sp, dur),
        reported_or_ratio(bwd_pkts_s, dp, dur), reported_or_ratio(flow_bytes_s, total_b, dur))


def iot_feature_columns(dur: Column, proto: Column, sp, dp, sb, db, rate, srate, drate, bytes_) -> dict:
    total_p = F.coalesce(_d(sp), F.lit(0.0)) + F.coalesce(_d(dp), F.lit(0.0))
    total_b = F.coalesce(_d(sb), F.lit(0.0)) + F.coalesce(_d(db), F.lit(0.0))
    return shared_features(
        dur, protocol_number(proto), sp, dp, sb, db,
        reported_or_ratio(rate, total_p, dur), reported_or_ratio(srate, sp, dur),
        reported_or_ratio(drate, dp, dur), ratio(F.coalesce(_d(bytes_), total_b), dur))


def harmonize_cic(flows: DataFrame) -> DataFrame:
    """CIC flows -> 15 shared features + common_label + source_dataset (all other columns kept)."""
    c = F.col
    feats = cic_feature_columns(c("flow_duration"), c("protocol"), c("total_fwd_packets"),
                                c("total_backward_packets"), c("fwd_packets_length_total"),
                                c("bwd_packets_length_total"), c("flow_packets_s"), c("fwd_packets_s"),
                                c("bwd_packets_s"), c("flow_bytes_s"))
    return flows.withColumns({**feats, "common_label": five_class_label(c("label")),
                              "source_dataset": F.lit(CIC_DATASET)})


def harmonize_iot(flows: DataFrame) -> DataFrame:
    """IoT flows -> 15 shared features + common_label + source_dataset (all other columns kept)."""
    c = F.col
    feats = iot_feature_columns(c("dur"), c("proto"), c("spkts"), c("dpkts"), c("sbytes"), c("dbytes"),
                                c("rate"), c("srate"), c("drate"), c("bytes"))
    return flows.withColumns({**feats, "common_label": five_class_label(c("category")),
                              "source_dataset": F.lit(IOT_DATASET)})


def harmonize_live(flows: DataFrame) -> DataFrame:
    """Unlabelled flows of either family: IoT rules when ``dataset`` names the IoT source."""
    c = F.col
    is_iot = F.coalesce(F.lower(c("dataset")).isin(IOT_SOURCE_NAMES), F.lit(False))
    dur_cic = _d(c("flow_duration")) / 1e6
    cic = {
        "dur": dur_cic, "sp": c("total_fwd_packets"), "dp": c("total_backward_packets"),
        "sb": c("fwd_packets_length_total"), "db": c("bwd_packets_length_total")}
    iot = {"dur": _d(c("dur")), "sp": c("spkts"), "dp": c("dpkts"), "sb": c("sbytes"), "db": c("dbytes")}
    pick = {k: F.when(is_iot, iot[k]).otherwise(cic[k]) for k in cic}
    total_p = F.coalesce(_d(pick["sp"]), F.lit(0.0)) + F.coalesce(_d(pick["dp"]), F.lit(0.0))
    total_b = F.coalesce(_d(pick["sb"]), F.lit(0.0)) + F.coalesce(_d(pick["db"]), F.lit(0.0))
    packet_rate = F.when(is_iot, ratio(total_p, pick["dur"])).otherwise(
        reported_or_ratio(c("flow_packets_s"), total_p, pick["dur"]))
    feats = shared_features(
        pick["dur"], protocol_number(c("protocol")), pick["sp"], pick["dp"], pick["sb"], pick["db"],
        packet_rate, ratio(pick["sp"], pick["dur"]), ratio(pick["dp"], pick["dur"]), ratio(total_b, pick["dur"]))
    return flows.withColumns(feats)
