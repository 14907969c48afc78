"""Per-flow traffic features as column expressions (no UDF, all inside codegen)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# TCP flag letters of the six-position flags text (e.g. ``.AP.S.``) and the feature names.
FLAG_LETTERS = (("flag_syn", "S"), ("flag_ack", "A"), ("flag_fin", "F"), ("flag_rst", "R"),
                ("flag_psh", "P"), ("flag_urg", "U"))

# Port classes of the IANA ranges.
WELL_KNOWN, REGISTERED, DYNAMIC = "well-known", "registered", "dynamic"


def rate(amount: Column, duration: Column, zero_duration: str = "zero") -> Column:
    """``amount`` per second over ``max(duration, 0.001)``.

    With ``zero_duration="zero"`` a zero (or negative) duration gives 0; with
    ``"floor"`` it divides by the 0.001 s floor. The row is kept either way.
    """
    per_second = F.try_divide(amount.cast("double"), F.greatest(duration, F.lit(0.001)))
    if zero_duration == "floor":
        return F.when(duration.isNotNull(), per_second)
    return F.when(duration > 0, per_second).when(duration.isNotNull(), F.lit(0.0))


def bytes_per_packet(nbytes: Column, packets: Column) -> Column:
    return F.try_divide(nbytes.cast("double"), F.greatest(packets, F.lit(1)).cast("double"))


def flag_bit(flags: Column, letter: str) -> Column:
    """1 if the flags text holds ``letter``, else 0; null flags give 0."""
    return F.coalesce(flags.contains(letter).cast("int"), F.lit(0))


def port_category(port: Column) -> Column:
    return (
        F.when((port >= 0) & (port <= 1023), F.lit(WELL_KNOWN))
        .when((port >= 1024) & (port <= 49151), F.lit(REGISTERED))
        .when((port >= 49152) & (port <= 65535), F.lit(DYNAMIC))
    )


def duration_class(duration: Column) -> Column:
    """Six buckets; an edge value goes to the higher bucket and exactly 600 s is ``long``."""
    return (
        F.when(duration < 0.001, F.lit("instant"))
        .when(duration < 1, F.lit("sub-second"))
        .when(duration < 10, F.lit("short"))
        .when(duration < 60, F.lit("medium"))
        .when(duration <= 600, F.lit("long"))
        .when(duration.isNotNull(), F.lit("persistent"))
    )


def feature_columns(zero_duration: str = "zero") -> list[Column]:
    """The twelve derived feature columns of a flow, in their published order."""
    duration = F.col("duration_s")
    cols = [
        rate(F.col("bytes"), duration, zero_duration).alias("bytes_per_sec"),
        rate(F.col("packets"), duration, zero_duration).alias("packets_per_sec"),
        bytes_per_packet(F.col("bytes"), F.col("packets")).alias("bytes_per_packet"),
    ]
    cols += [flag_bit(F.col("tcp_flags"), letter).alias(name) for name, letter in FLAG_LETTERS]
    cols += [
        port_category(F.col("src_port")).alias("src_port_category"),
        port_category(F.col("dst_port")).alias("dst_port_category"),
        duration_class(duration).alias("flow_duration_class"),
    ]
    return cols


def with_flow_features(flows: DataFrame, zero_duration: str = "zero") -> DataFrame:
    """``flows`` with the twelve feature columns appended (a projection; no shuffle)."""
    return flows.select("*", *feature_columns(zero_duration))
